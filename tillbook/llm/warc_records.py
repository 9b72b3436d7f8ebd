"""Serialize and parse WARC 1.1 records (ISO 28500), one per gzip member. Runs on executors."""

import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP = zlib.MAX_WBITS | 16
_GZIP_LEVEL = 3
_READ_BYTES = 2**13
_HEADER_TERMINATOR = b"\r\n\r\n"
_UNSAFE_URI_CHARS = re.compile(r"[\x00-\x20\x7f<>]")
_URL = re.compile(
    r"(?:([a-z][a-z0-9+.-]*)://)?(?:[^/?#]*@)?([^/?#]*)([^?#]*)\??([^#]*)"
)
_DEFAULT_PORTS = {"http": ":80", "https": ":443"}


def url_key(url: str) -> str:
    """Canonicalize a URL into a sortable SURT-style key, such as `org,example)/a?b=1&c=2`.

    Lowercases the URL, strips the scheme, user info, `www.`, default port, trailing slash and
    fragment, reverses the host labels and sorts the query parameters.
    """
    scheme, authority, path, query = _URL.match(url.lower()).groups()
    authority = authority.removeprefix("www.").removesuffix(
        _DEFAULT_PORTS.get(scheme, "")
    )
    host, colon, port = authority.partition(":")
    host_key = ",".join(reversed(host.rstrip(".").split("."))) + colon + port
    sorted_query = "&".join(sorted(filter(None, query.split("&"))))
    return f"{host_key}){path.rstrip('/') or '/'}{sorted_query and '?'}{sorted_query}"


def write_record(page: Mapping) -> bytes:
    """Serialize a page as a gzipped response record, or as a revisit if it has an `original`."""
    original = page["original"]
    block = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(page['payload'])}\r\n\r\n"
    ).encode()
    block += b"" if original else page["payload"]
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": page["date"],
        "WARC-Target-URI": _escape_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Date": original["date"],
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    header_lines = "".join(
        f"\r\n{name}: {value}" for name, value in headers.items() if value is not None
    )
    return compress_gzip_member(
        f"WARC/1.1{header_lines}".encode()
        + _HEADER_TERMINATOR
        + block
        + _HEADER_TERMINATOR
    )


def compress_gzip_member(content: bytes) -> bytes:
    """Compress to one gzip member, whose last four bytes are the little-endian content size."""
    return zlib.compress(content, _GZIP_LEVEL, _GZIP)


def read_captures(archive: memoryview) -> Iterator[dict]:
    """Yield an archive's response and revisit records, each with its `offset` and `length`.

    Raises `ValueError` if the archive is truncated or a payload does not match its SHA-256 digest.
    """
    offset = 0
    while offset < len(archive):
        record, length = _decompress_first_member(archive[offset:])
        if capture := record and _parse_record(record):
            yield capture | {"offset": offset, "length": length}
        offset += length


def _escape_uri(url: str | None) -> str:
    """Percent-encode URL characters that are unsafe in a header."""
    return _UNSAFE_URI_CHARS.sub(lambda match: quote(match[0]), url or "about:blank")


def _decompress_first_member(members: memoryview) -> tuple[bytes, int]:
    """Return the decompressed content and compressed size of the first gzip member."""
    decompressor = zlib.decompressobj(_GZIP)
    parts = []
    for start in range(0, len(members), _READ_BYTES):
        chunk = members[start : start + _READ_BYTES]
        try:
            parts.append(decompressor.decompress(chunk))
        except zlib.error as error:
            raise ValueError(f"a record is not valid gzip: {error}") from error
        if decompressor.eof:
            return b"".join(parts), start + len(chunk) - len(decompressor.unused_data)
    raise ValueError("the last record is cut off")


def _split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into headers, keyed by lowercase name, and body. Skips the start line."""
    head, _, body = message.partition(_HEADER_TERMINATOR)
    fields = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def _parse_record(record: bytes) -> dict | None:
    headers, body = _split_message(record)
    content_length = int(headers.get("content-length", len(body)))
    if not record.startswith(b"WARC/1.") or body[content_length:] != _HEADER_TERMINATOR:
        raise ValueError("a gzip member does not hold exactly one WARC record")
    if (record_type := headers["warc-type"]) not in (RESPONSE, REVISIT):
        return None
    http_headers, payload = _split_message(body[:content_length])
    algorithm, _, digest = headers.get("warc-payload-digest", "").lower().partition(":")
    digest = digest if algorithm == "sha256" and len(digest) == 64 else None
    if record_type == RESPONSE:
        expected_digest = digest
        digest = hashlib.sha256(payload).hexdigest()
        if expected_digest not in (None, digest):
            raise ValueError(
                f"the payload of {headers['warc-record-id']} has another digest"
            )
    url = headers["warc-target-uri"].strip("<>")
    return {
        "url_key": url_key(url),
        "timestamp": re.sub(r"\D", "", headers["warc-date"])[:14],
        "page_id": _parse_int(headers.get("warc-page-id")),
        "url": url,
        "record_type": record_type,
        "record_id": headers["warc-record-id"],
        "original_id": headers.get("warc-refers-to"),
        "refers_to": _parse_int(headers.get("warc-refers-to-page-id")),
        "payload": payload if record_type == RESPONSE else None,
        "payload_bytes": (
            len(payload)
            if record_type == RESPONSE
            else _parse_int(http_headers.get("content-length"))
        ),
        "payload_digest": digest,
    }


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None
