"""Read and write WARC records, and derive metadata (WAT) and plain-text (WET) records from responses.

Each record has a ``header`` (the version line and fields, including line endings) and a binary ``block``.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    length,
    lit,
    lower,
    lpad,
    nullif,
    overlay,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha1,
    stack,
    struct,
    substring,
    substring_index,
    to_json,
    transform,
    translate,
    trim,
    upper,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from starplate.llm.documents import pack_row, unpack_row
from starplate.llm.web_pages import parse_response

# The base-32 alphabets used by Spark's conv() and by RFC 4648.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
# The RFC 4122 namespace for URLs.
_URL_NAMESPACE = bytes.fromhex("6ba7b8119dad11d180b400c04fd430c8")

_BATCH_BYTES = 8 << 20
_CONTENT_LENGTH = re.compile(rb"\nContent-Length:[ \t]*(\d{1,10})\s", re.IGNORECASE)
_RESPONSE_SCHEMA = """struct<status: int, headers: array<struct<name: string, value: string>>, payload_start: int,
    title: string, text: string, links: array<string>, problem: string>"""


def build_derived_records(
    records_df: DataFrame, max_page_bytes: int = 256 << 20
) -> DataFrame:
    """Build a ``metadata`` record for every response, and a ``conversion`` record for each response with text.

    Both reference their response in ``WARC-Refers-To`` and copy its declared URI, date and digests. The metadata
    block is JSON containing the page's title and links and all of the response's WARC and HTTP headers, preserving
    order and duplicates. The metadata record links to its conversion in ``WARC-Concurrent-To``. IDs and dates are
    derived from the response, so task retries produce identical bytes. No shuffle is required.

    In addition to ``header`` and ``block``, each row has ``warc_type``, ``record_id``, ``refers_to``,
    ``target_uri``, ``digest_ok`` (null unless the response declared a SHA-1 block digest) and ``problem``. Other
    input columns are passed through unless their names collide with these.

    A response that is null, not HTTP, not text, badly encoded or grows by more than ``max_page_bytes`` when
    decompressed produces only a metadata record, with ``problem`` set. An empty page produces an empty conversion.
    Missing fields are omitted, responses are not deduplicated, and non-response rows are dropped.
    """
    result_type = DataType.fromDDL(_RESPONSE_SCHEMA)
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def parse_blocks(blocks: pa.Array) -> pa.Array:
        return pa.array(
            (parse_response(block.as_py(), max_page_bytes) for block in blocks),
            arrow_type,
        )

    header = col("header")
    block = col("block")
    response = col("response")
    df = records_df.where(lower(get_header_field(header, "WARC-Type")) == "response")
    df = df.select(
        pack_row(df.drop("block")),
        "header",
        "block",
        parse_blocks("block").alias("response"),
    )
    payload = substring(block, response["payload_start"] + 1, length(block))
    df = df.withColumns(
        {
            "source_id": get_header_field(header, "WARC-Record-ID"),
            "uri": get_header_field(header, "WARC-Target-URI"),
            "date": get_header_field(header, "WARC-Date"),
            "declared_digest": get_header_field(header, "WARC-Block-Digest"),
            "actual_digest": format_sha1_digest(block),
            "payload_digest": coalesce(
                get_header_field(header, "WARC-Payload-Digest"),
                format_sha1_digest(payload),
            ),
        }
    )
    source_key = coalesce("source_id", concat_ws(" ", header, "actual_digest"))
    record_ids = {
        kind: record_id(concat(source_key, lit(f"#{kind}")))
        for kind in ("metadata", "conversion")
    }
    # Pass only top-level columns to the generator below: given struct fields, Catalyst prunes the wrong ones.
    df = df.withColumns(
        {
            "metadata_id": record_ids["metadata"],
            "conversion_id": when(
                response["text"].isNotNull(), record_ids["conversion"]
            ),
            "envelope": _build_metadata_json(),
            "text": response["text"],
            "problem": response["problem"],
        }
    )
    metadata = (
        lit("metadata"),
        "metadata_id",
        "conversion_id",
        lit("application/json"),
        "envelope",
    )
    conversion = (
        lit("conversion"),
        "conversion_id",
        lit(None),
        lit("text/plain; charset=utf-8"),
        "text",
    )
    stack_expr = stack(lit(2), *metadata, *conversion).alias(
        "kind", "id", "sibling", "content_type", "content"
    )
    derived_df = df.select("*", stack_expr).where("id IS NOT NULL")
    content = col("content").cast("binary")
    fields = {
        "WARC-Type": col("kind"),
        "WARC-Record-ID": col("id"),
        "WARC-Date": col("date"),
        "WARC-Target-URI": col("uri"),
        "WARC-Refers-To": col("source_id"),
        "WARC-Concurrent-To": col("sibling"),
        "Source-Block-Digest": coalesce("declared_digest", "actual_digest"),
        "Source-Payload-Digest": col("payload_digest"),
        "Content-Type": col("content_type"),
    }
    declared_digest = upper("declared_digest")
    return unpack_row(
        derived_df,
        warc_type=col("kind"),
        record_id=col("id"),
        refers_to=col("source_id"),
        target_uri=col("uri"),
        digest_ok=when(
            declared_digest.rlike("^SHA1:[A-Z2-7]{32}$"),
            declared_digest == upper("actual_digest"),
        ),
        problem=col("problem"),
        header=build_header(fields, content),
        block=content,
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files of up to 2 GB each into one (``file``, ``header``, ``block``) row per record.

    Each task holds one raw file and a few megabytes of parsed records in memory. If a file is truncated or
    corrupt, its last row has a null header and block, with ``error`` set.
    """
    schema = pa.schema(
        {
            "file": pa.string(),
            "header": pa.string(),
            "block": pa.binary(),
            "error": pa.string(),
        }
    )

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file_path, content in (
            file for batch in batches for file in zip(batch["path"], batch["content"])
        ):
            for record in _iter_records(content.as_py()):
                rows.append({"file": file_path.as_py(), **record})
                buffered_bytes += sum(map(len, record.values()))
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return files_df.mapInArrow(
        parse_files, "file string, header string, block binary, error string"
    )


def write_records(df: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write records to a new directory of WARC files, one per task, using Spark's commit protocol."""
    serialized = concat(concat("header", lit("\r\n")).cast("binary"), "block").cast(
        "string"
    )
    df.select(serialized.alias("record")).dropna().write.text(
        path, compression=compression, lineSep="\r\n\r\n"
    )


def get_header_field(header: Column, name: str) -> Column:
    """Return the value of the first field matching ``name`` (case-insensitive), or null if it is missing or empty."""
    return nullif(
        trim(
            regexp_extract(_unfold_header(header), rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1)
        ),
        lit(""),
    )


def build_header(fields: Mapping[str, Column], block: Column) -> Column:
    """Build a header from the non-null ``fields`` plus the block's digest and length.

    Line breaks in values are replaced with spaces to prevent header injection.
    """
    fields = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": length(block).cast("string"),
    }
    lines = (
        concat(lit(f"{name}: "), translate(value, "\r\n", "  "))
        for name, value in fields.items()
    )
    return concat_ws("\r\n", lit("WARC/1.1"), *lines, lit(""))


def format_sha1_digest(content: Column) -> Column:
    """Return a WARC-format digest: ``sha1:`` followed by 32 base-32 digits, eight for every ten hex digits."""
    hex_groups = regexp_extract_all(sha1(content), lit(".{10}"), 0)
    digits = array_join(
        transform(hex_groups, lambda group: lpad(conv(group, 16, 32), 8, "0")), ""
    )
    return concat(lit("sha1:"), translate(digits, _CONV_DIGITS, _BASE32_DIGITS))


def record_id(name: Column) -> Column:
    """Return a deterministic record ID: the version 5 UUID of ``name``."""
    hex_digest = sha1(concat(lit(_URL_NAMESPACE), name.cast("binary")))
    variant = translate(hex_digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    uuid_hex = overlay(hex_digest, variant, 17)
    return regexp_replace(
        uuid_hex, "(.{8})(.{4}).(.{3})(.{4})(.{12}).*", "<urn:uuid:$1-$2-5$3-$4-$5>"
    )


def _unfold_header(header: Column) -> Column:
    return regexp_replace(header, r"\r?\n[ \t]+", " ")


def _build_metadata_json() -> Column:
    """Build the JSON block of a metadata record."""

    def parse_header_line(line: Column) -> Column:
        value = trim(regexp_replace(line, r"^[^:]*:[ \t]*", ""))
        return struct(substring_index(line, ":", 1).alias("name"), value.alias("value"))

    lines = regexp_extract_all(
        _unfold_header(col("header")), lit(r"\n([^:\r\n]+:[^\r\n]*)"), 1
    )
    return to_json(
        struct(
            transform(lines, parse_header_line).alias("warc_headers"),
            length("block").alias("block_length"),
            col("actual_digest").alias("block_digest"),
            struct("response.status", "response.headers").alias("http"),
            struct("response.title", "response.links").alias("html"),
            "response.problem",
        )
    )


def _iter_records(content: bytes) -> Iterator[dict]:
    stream = (
        gzip.open(io.BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else io.BytesIO(content)
    )
    try:
        for line in filter(bytes.strip, stream):
            lines = [line]
            while (
                line.startswith(b"WARC/") and (next_line := stream.readline()).strip()
            ):
                lines.append(next_line)
            header = b"".join(lines)
            length_match = _CONTENT_LENGTH.search(header)
            if not length_match:
                raise EOFError("No record with a length starts here")
            block = stream.read(int(length_match[1]))
            if len(block) < int(length_match[1]):
                raise EOFError("The file ends inside a record")
            yield {"header": header.decode(errors="replace"), "block": block}
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {"error": str(error)}
