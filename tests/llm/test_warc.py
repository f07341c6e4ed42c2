"""Tests for derived WARC records, verified with standard library parsers. All pages and headers are synthetic."""

import base64
import email
import gzip
import hashlib
import json
import uuid

import pytest
import zstandard

from starplate.llm.warc import build_derived_records, read_records, write_records
from starplate.llm.web_pages import parse_html, parse_response
from tests.compare import assert_same_rows
from tests.llm.corpus import random_text, with_clashing_columns

PAGE = b"""<!DOCTYPE html><title>A &amp; B</title><script>var t = "</p>";</script><!-- <p>hidden</p> -->
<h1>Caf\xc3\xa9</h1><p title="a > b">One <b>bold</b>\nline<br><A HREF='/next?a=1&amp;b=2'>1 < 2</A>"""


def sha1_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def http(body: bytes, *headers: str) -> bytes:
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body


def record(
    number: int, block: bytes, kind: str = "response", digest: str | None = None
) -> tuple[str, bytes]:
    header = (
        f"WARC/1.0\r\nwarc-type: {kind}\r\nWARC-Record-ID: <urn:test:{number}>\r\nWARC-Date: 2025-03-04T05:06:07Z\r\n"
        f"WARC-Target-URI: http://example.com/{number}\r\nNote: one\r\n folded\r\nNote: two\r\n"
        f"WARC-Block-Digest: {digest or sha1_digest(block)}\r\nContent-Length: {len(block)}\r\n"
    )
    return header, block


def make_records_df(spark, records):
    return spark.createDataFrame(records, "header string, block binary")


def fields(row) -> dict[str, str]:
    return dict(email.message_from_string(row.header.partition("\r\n")[2]))


def test_derived_records_reference_source_and_preserve_headers_and_digests(spark):
    block = http(PAGE, "Content-Type: text/html", "Set-Cookie: a", "Set-Cookie: b")
    conversion, metadata = (
        build_derived_records(make_records_df(spark, [record(1, block)]))
        .orderBy("warc_type")
        .collect()
    )
    for row in (conversion, metadata):
        expected = {
            "WARC-Type": row.warc_type,
            "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'<urn:test:1>#{row.warc_type}').urn}>",
            "WARC-Refers-To": "<urn:test:1>",
            "WARC-Date": "2025-03-04T05:06:07Z",
            "WARC-Target-URI": "http://example.com/1",
            "Source-Block-Digest": sha1_digest(block),
            "Source-Payload-Digest": sha1_digest(PAGE),
            "WARC-Block-Digest": sha1_digest(row.block),
            "Content-Length": str(len(row.block)),
        }
        assert expected.items() <= fields(row).items() and row.digest_ok
    assert fields(metadata)["WARC-Concurrent-To"] == conversion.record_id
    assert conversion.block.decode() == "Café\nOne bold line\n1 < 2"

    envelope = json.loads(metadata.block)
    assert [
        header["value"]
        for header in envelope["warc_headers"]
        if header["name"] == "Note"
    ] == ["one folded", "two"]
    assert [header["value"] for header in envelope["http"]["headers"]] == [
        "text/html",
        "a",
        "b",
    ]
    assert envelope["html"] == {"title": "A & B", "links": ["/next?a=1&b=2"]}


def test_derived_records_handle_edge_cases(spark):
    long_text = random_text(1, 200_000)
    records = [
        *[record(1, http(b"twice"))] * 2,
        record(2, http(b"")),
        record(3, http(b"\x89PNG", "Content-Type: image/png")),
        record(4, b"no status line"),
        (record(5, b"")[0], None),
        record(6, http(b"changed"), digest=sha1_digest(b"original")),
        record(7, b"GET / HTTP/1.1", kind="request"),
        record(8, http(long_text.encode())),
        ("WARC/1.0\r\nWARC-Type: response\r\n", http(b"nameless")),
        (None, None),
    ]
    derived_df = build_derived_records(
        with_clashing_columns(make_records_df(spark, records))
    )
    assert {row.response for row in derived_df.select("response").collect()} == {"mine"}
    derived_df = derived_df.selectExpr(
        "*", "try_cast(substr(refers_to, 11, 1) AS INT) AS number"
    )
    assert_same_rows(
        derived_df.filter("warc_type = 'metadata'").select(
            "number", "problem", "digest_ok"
        ),
        [
            *[(number, None, True) for number in (1, 1, 2, 8)],
            (3, "not_text", True),
            (4, "not_http", True),
            (5, "not_http", None),
            (6, None, False),
            (None, None, None),
        ],
    )
    assert_same_rows(
        derived_df.filter("warc_type = 'conversion'").selectExpr(
            "number", "string(block)"
        ),
        [
            (1, "twice"),
            (1, "twice"),
            (2, ""),
            (6, "changed"),
            (8, long_text),
            (None, "nameless"),
        ],
    )
    assert build_derived_records(make_records_df(spark, [])).collect() == []


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_records_round_trip_through_files(spark, tmp_path, compression):
    blocks = [
        PAGE,
        bytes(range(256)),
        b"\r\n\r\nWARC/1.0\r\nContent-Length: 3\r\n\r\n",
        b"",
    ]
    responses_df = make_records_df(
        spark, [record(number, http(block)) for number, block in enumerate(blocks)]
    )
    records_df = responses_df.unionByName(
        build_derived_records(responses_df).select("header", "block")
    )
    write_records(records_df, str(tmp_path / "out"), compression)
    assert_same_rows(
        read_records(spark, str(tmp_path / "out")).select("header", "block"), records_df
    )


def test_corrupt_file_returns_valid_records_and_error_row(spark, tmp_path):
    records = [
        record(number, http(random_text(number, 500).encode())) for number in range(3)
    ]
    members = [
        gzip.compress(f"{header}\r\n".encode() + block + b"\r\n\r\n")
        for header, block in records
    ]
    (tmp_path / "cut.warc.gz").write_bytes(b"".join(members)[:-200])
    (tmp_path / "other.txt").write_text("not an archive")
    result_df = read_records(spark, str(tmp_path))
    assert_same_rows(
        result_df.filter("error IS NULL").select("header", "block"), records[:2]
    )
    assert result_df.filter("error IS NOT NULL").count() == 2


@pytest.mark.parametrize(
    ("block", "expected"),
    [
        (http(gzip.compress(b"text"), "Content-Encoding: gzip"), {"text": "text"}),
        (http(zstandard.compress(b"text"), "Content-Encoding: zstd"), {"text": "text"}),
        (
            http(b"2\r\nte\r\n2;x=y\r\nxt\r\n0\r\n\r\n", "Transfer-Encoding: chunked"),
            {"text": "text"},
        ),
        (
            http(b"caf\xe9", "Content-Type: text/html; charset=ISO-8859-1"),
            {"text": "café"},
        ),
        (http(b'<meta charset="cp1251">\xe4\xe0'), {"text": "да"}),
        (
            http(b"caf\xe9", "Content-Type: text/html; charset=unheard-of"),
            {"text": "caf�"},
        ),
        (http(b"<b>  kept", "Content-Type: text/plain"), {"text": "<b>  kept"}),
        (http(b"garbage", "Content-Encoding: gzip"), {"problem": "bad_encoding"}),
        (
            http(gzip.compress(b"0" * 5000), "Content-Encoding: gzip"),
            {"problem": "too_large"},
        ),
    ],
    ids=range(9),
)
def test_body_is_decoded_according_to_headers(block, expected):
    assert expected.items() <= parse_response(block, max_bytes=1000).items()


@pytest.mark.parametrize(
    "block",
    [
        http(b"0" * 5000),
        http(
            b"1388\r\n" + b"0" * 5000 + b"\r\n0\r\n\r\n", "Transfer-Encoding: chunked"
        ),
        http(gzip.compress(b"0" * 5000, compresslevel=0), "Content-Encoding: gzip"),
    ],
    ids=["plain", "chunked", "stored"],
)
def test_max_bytes_does_not_limit_uncompressed_body(block):
    assert parse_response(block, max_bytes=1000).get("text") == "0" * 5000


@pytest.mark.parametrize(
    ("name", "compress"), [("gzip", gzip.compress), ("zstd", zstandard.compress)]
)
def test_max_bytes_limits_only_decompression_growth(name, compress):
    body = compress(b"0" * 5000)
    block = http(body, f"Content-Encoding: {name}")
    growth_bytes = 5000 - len(body)
    assert parse_response(block, max_bytes=growth_bytes).get("text") == "0" * 5000
    assert parse_response(block, max_bytes=growth_bytes - 1)["problem"] == "too_large"


@pytest.mark.parametrize(
    "opening", ["<a ", "<!--", "<script>", "<script ", '<a b="', "<!"]
)
def test_unclosed_markup_parses_in_linear_time(opening):
    assert parse_html("seen" + opening * 200_000)["text"] == "seen"
