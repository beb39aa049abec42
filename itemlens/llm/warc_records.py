"""Build and parse WARC 1.1 records (ISO 28500). Each record is a separate gzip member, so it can be read by offset."""

import gzip
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

from itemlens.errors import InvalidInputError

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 14
_URL_PATTERN = re.compile(
    r"(?s)[^:/?#]+://(?:[^/?#]*@)?(?:www\d*\.)?([^/?#]*?)\.?(:\d+)?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?"
)


def escape_header_url(url: str) -> str:
    """Percent-encode spaces and control characters in a URL, or return ``about:blank`` if it is empty."""
    return (
        re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
        if url
        else "about:blank"
    )


def url_key(url: str) -> str:
    """Convert a URL to a SURT-style key, such as ``org,example)/a?b=1``, so that a site's pages sort together.

    Lowercases the URL, drops the scheme, user info, ``www``, default port and fragment, and sorts query parameters.
    """
    match = _URL_PATTERN.fullmatch(url.lower())
    if not match:
        return url.lower()
    host, port, path, query = match.groups("")
    sorted_query = "?" + "&".join(sorted(query.split("&"))) if query else ""
    return f"{','.join(reversed(host.split('.')))}{'' if port in (':80', ':443') else port}){path or '/'}{sorted_query}"


def build_http_headers(payload_bytes: int) -> bytes:
    """Build the HTTP status line and headers for an HTML payload of the given size."""
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % payload_bytes
    )


def build_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Build a gzip-compressed WARC record, omitting headers whose value is None."""
    lines = (
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    raw_headers = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}".encode()
    return gzip.compress(
        b"".join((raw_headers, _BLANK_LINE, block, _BLANK_LINE)),
        compresslevel=3,
        mtime=0,
    )


def parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC record or HTTP message into its headers, keyed by lowercase name, and its body."""
    raw_headers, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in raw_headers.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, body


def records(stream: BinaryIO) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Yield each record's offset, compressed length, headers and content block, buffering one record at a time."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(wbits=31)
        chunks = []
        length = 0
        try:
            while not decompressor.eof and (
                buffer := buffer or stream.read(_READ_BYTES)
            ):
                chunks.append(decompressor.decompress(buffer))
                length += len(buffer) - len(decompressor.unused_data)
                buffer = decompressor.unused_data
            headers, body = parse_headers(b"".join(chunks))
            content_length = int(headers["content-length"])
        except (zlib.error, KeyError, ValueError) as error:
            raise InvalidInputError(f"No WARC record at offset {offset}.") from error
        if not decompressor.eof or body[content_length:] != _BLANK_LINE:
            raise InvalidInputError(
                f"The WARC record at offset {offset} is cut short or not compressed by itself."
            )
        yield offset, length, headers, body[:content_length]
        offset += length
