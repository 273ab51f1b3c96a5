"""Encoding and decoding of WARC 1.1 files with one gzip member per record."""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

# WARC header field names; all but the page id are standard.
TYPE = "WARC-Type"
RECORD_ID = "WARC-Record-ID"
DATE = "WARC-Date"
TARGET_URI = "WARC-Target-URI"
PAYLOAD_DIGEST = "WARC-Payload-Digest"
BLOCK_DIGEST = "WARC-Block-Digest"
CONTENT_LENGTH = "Content-Length"
REFERS_TO = "WARC-Refers-To"
CONCURRENT_TO = "WARC-Concurrent-To"
WARCINFO_ID = "WARC-Warcinfo-ID"
PAGE_ID = "WARC-Page-ID"

IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_DOUBLE_CRLF = b"\r\n\r\n"
_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 4
_READ_BYTES = 2**16
_URI_CHARACTERS = "%/:?#[]@!$&'()*+,;="


@dataclass(frozen=True)
class Record:
    """A WARC record: ordered header fields and a content block."""

    fields: list[tuple[str, str]]
    block: bytes

    def get(self, name: str) -> str | None:
        name = name.lower()
        return next(
            (value for field, value in self.fields if field.lower() == name), None
        )

    def changed(
        self, changes: dict[str, str | None], block: bytes | None = None
    ) -> "Record":
        """Return a copy with the given fields set, or removed where the value is None."""
        replaced = {name.lower() for name in changes}
        fields = [field for field in self.fields if field[0].lower() not in replaced]
        fields += [
            (name, value) for name, value in changes.items() if value is not None
        ]
        return Record(fields, self.block if block is None else block)

    def split(self) -> tuple[bytes, bytes]:
        """Split the block into HTTP header and payload. A non-HTTP block is returned entirely as payload."""
        if not (self.get("Content-Type") or "").startswith("application/http"):
            return b"", self.block
        header, separator, payload = self.block.partition(_DOUBLE_CRLF)
        return header + separator, payload

    def encode(self) -> bytes:
        """Serialize the record as a gzip member, recomputing the content length and block digest."""
        updated = self.changed(
            {
                BLOCK_DIGEST: f"sha1:{digest(self.block)}",
                CONTENT_LENGTH: str(len(self.block)),
            }
        )
        header = "\r\n".join(
            ["WARC/1.1", *(f"{name}: {value}" for name, value in updated.fields)]
        )
        return zlib.compress(
            header.encode() + _DOUBLE_CRLF + self.block + _DOUBLE_CRLF,
            _COMPRESSION_LEVEL,
            _GZIP_WBITS,
        )


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def record_id(seed: str) -> str:
    """Return a deterministic record id derived from `seed`."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, seed).urn}>"


def response(
    identifier: str, page_id: int | None, url: str | None, date: str, payload: bytes
) -> Record:
    """Build a response record for an HTML page. Without a URL, the target URI is a URN based on the page id."""
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    fields = {
        TYPE: "response",
        RECORD_ID: identifier,
        DATE: date,
        TARGET_URI: (
            quote(url, _URI_CHARACTERS)
            if url
            else f"urn:page:{'unknown' if page_id is None else page_id}"
        ),
        PAGE_ID: None if page_id is None else str(page_id),
        PAYLOAD_DIGEST: f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    return Record([], http_header.encode() + _DOUBLE_CRLF + payload).changed(fields)


def to_revisit(
    record: Record,
    payload_digest: str,
    original_id: str,
    uri: str | None,
    date: str | None,
) -> Record:
    """Convert to a revisit record, replacing the payload with a reference to the original record."""
    fields = {
        TYPE: "revisit",
        "WARC-Profile": IDENTICAL_PAYLOAD,
        "WARC-Truncated": "length",
        PAYLOAD_DIGEST: f"sha1:{payload_digest}",
        REFERS_TO: original_id,
        "WARC-Refers-To-Target-URI": uri,
        "WARC-Refers-To-Date": date,
    }
    return record.changed(fields, block=record.split()[0])


def decode(member: bytes) -> Record:
    """Decompress and parse the record in one gzip member."""
    return _parse_record(zlib.decompress(member, _GZIP_WBITS))


def read_records(stream: BinaryIO) -> Iterator[tuple[int, int, Record]]:
    """Yield (offset, compressed length, record) for each record. A corrupt or truncated file raises an error."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        inflater = zlib.decompressobj(_GZIP_WBITS)
        parts = [inflater.decompress(buffer)]
        length = len(buffer)
        while not inflater.eof:
            if not (chunk := stream.read(_READ_BYTES)):
                raise ValueError(
                    f"the archive ends inside the record at offset {offset}"
                )
            parts.append(inflater.decompress(chunk))
            length += len(chunk)
        buffer = inflater.unused_data
        length -= len(buffer)
        yield offset, length, _parse_record(b"".join(parts))
        offset += length


def _parse_record(content: bytes) -> Record:
    header, _, body = content.partition(_DOUBLE_CRLF)
    version, *lines = (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    fields = [
        (name, value.strip())
        for name, _, value in (line.partition(":") for line in lines)
    ]
    record = Record(fields, body.removesuffix(_DOUBLE_CRLF))
    if not version.startswith("WARC/") or record.get(CONTENT_LENGTH) != str(
        len(record.block)
    ):
        raise ValueError("a gzip member does not hold exactly one WARC record")
    return record
