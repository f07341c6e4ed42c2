"""Executor-side parsing of a single HTTP response and its HTML."""

import codecs
import html
import re
import zlib

import zstandard

# Elements that start a new line of text.
BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote br caption dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table td th tr ul".split()
)

# Every alternative can end at the end of input, so unclosed markup is scanned once rather than once per "<".
_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(?P<hidden>script|style|template|noscript|title)(?=[\s/>])[^>]*+>?(?P<content>.*?)(?:</(?P=hidden)\s*>|\Z)
        |/?(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
        |[!?][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_HREF = re.compile(
    r"""\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+))""", re.IGNORECASE
)
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_HEAD_END = re.compile(rb"\r?\n\r?\n|\Z")
_STATUS = re.compile(rb"HTTP/[\d.]+ +(\d{3})")
_CHUNK = re.compile(rb"\s*([0-9a-fA-F]{1,12})[^\n]*\n")
# Python refuses to parse integers with thousands of digits, and no valid code point is that large.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


def parse_response(block: bytes | None, max_bytes: int) -> dict:
    """Parse an HTTP response into ``status``, ``headers``, ``payload_start``, ``title``, ``text`` and ``links``.

    If no text can be extracted, ``problem`` gives the reason. ``max_bytes`` limits only how much the body may grow
    during decompression.
    """
    status_match = _STATUS.match(block or b"")
    if not status_match:
        return {"payload_start": 0, "problem": "not_http"}
    header_end = _HEAD_END.search(block)
    lines = re.sub(
        r"\r?\n[ \t]+", " ", block[: header_end.start()].decode("latin-1")
    ).split("\n")[1:]
    headers = [
        (name.strip(), value.strip())
        for name, colon, value in (x.partition(":") for x in lines)
        if colon
    ]
    response = {
        "status": int(status_match[1]),
        "headers": headers,
        "payload_start": header_end.end(),
    }

    header_map = {name.lower(): value.lower() for name, value in headers}
    content_type = header_map.get("content-type", "text/html")
    if not content_type.startswith(("text/html", "application/xhtml", "text/plain")):
        return response | {"problem": "not_text"}
    max_body_bytes = len(block) - header_end.end() + max_bytes
    try:
        body = _extract_body(block[header_end.end() :], header_map, max_body_bytes)
    except (ValueError, zlib.error, zstandard.ZstdError):
        return response | {"problem": "bad_encoding"}
    if len(body) > max_body_bytes:
        return response | {"problem": "too_large"}
    page = _decode_text(body, content_type)
    return response | (
        {"text": page, "links": []}
        if content_type.startswith("text/plain")
        else parse_html(page)
    )


def parse_html(page: str) -> dict:
    """Extract a page's ``title``, visible ``text`` (one line per block element) and ``links`` (href values)."""
    titles, links = [], []

    def replace_markup(markup: re.Match) -> str:
        tag = (markup["tag"] or markup["hidden"] or "").lower()
        if tag == "title" and markup["content"]:
            titles.append(" ".join(html.unescape(markup["content"]).split()))
        elif tag == "a" and (href_match := _HREF.search(markup["attributes"])):
            links.append(html.unescape(href_match[href_match.lastindex]))
        return "\n" if tag in BLOCK_ELEMENTS else ""

    page = _OVERLONG_REFERENCE.sub("�", page.replace("\n", " "))
    lines = (
        " ".join(line.split())
        for line in html.unescape(_MARKUP.sub(replace_markup, page)).split("\n")
    )
    return {
        "title": titles[0] if titles else None,
        "text": "\n".join(filter(None, lines)),
        "links": links,
    }


def _extract_body(payload: bytes, headers: dict[str, str], max_bytes: int) -> bytes:
    """Decode chunked transfer encoding and decompress the payload. Decompression stops one byte past ``max_bytes``."""
    if "chunked" in headers.get("transfer-encoding", "") and _CHUNK.match(payload):
        chunks, offset = [], 0
        while (chunk_header := _CHUNK.match(payload, offset)) and (
            size := int(chunk_header[1], 16)
        ):
            offset = chunk_header.end() + size
            chunks.append(payload[chunk_header.end() : offset])
        payload = b"".join(chunks)
    match headers.get("content-encoding") or "identity":
        case "identity":
            return payload
        case "gzip" | "x-gzip" | "deflate":
            return zlib.decompressobj(zlib.MAX_WBITS | 32).decompress(
                payload, max_bytes + 1
            )
        case "zstd":
            return (
                zstandard.ZstdDecompressor().stream_reader(payload).read(max_bytes + 1)
            )
        case unknown:
            raise ValueError(f"Unknown content encoding {unknown}")


def _decode_text(body: bytes, content_type: str) -> str:
    """Decode the body using the charset from its BOM, the Content-Type header or its first kilobyte, in that order."""
    if body.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return body.decode("utf-16", "replace")
    charset_match = _CHARSET.search(content_type.encode()) or _CHARSET.search(
        body[:1024]
    )
    if charset_match and not body.startswith(codecs.BOM_UTF8):
        try:
            # Some codecs produce lone surrogates, which cannot be stored in a UTF-8 column.
            return (
                body.decode(charset_match[1].decode(), "replace")
                .encode(errors="replace")
                .decode()
            )
        except (LookupError, UnicodeError):
            pass
    return body.decode("utf-8-sig", "replace")
