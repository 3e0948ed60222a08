"""Serialize and parse WARC 1.1 records (ISO 28500:2017)."""

from __future__ import annotations

from base64 import b32decode, b32encode
from collections.abc import Iterator, Mapping
from hashlib import sha1
from typing import BinaryIO

_VERSION = b"WARC/1.1\r\n"
_RECORD_TERMINATOR = b"\r\n\r\n"


def format_digest(digest: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return "sha1:" + b32encode(digest).decode()


def parse_digest(field: str | None) -> bytes | None:
    """Decode a base32 or hex digest header. Return None if it is missing or not SHA-1."""
    algorithm, _, value = (field or "").partition(":")
    if algorithm.lower() != "sha1":
        return None
    return bytes.fromhex(value) if len(value) == 40 else b32decode(value, casefold=True)


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding its content length and block digest and omitting null fields."""
    digest = format_digest(sha1(block).digest())
    derived_fields = {"WARC-Block-Digest": digest, "Content-Length": len(block)}
    non_null_fields = (
        (name, value)
        for name, value in {**fields, **derived_fields}.items()
        if value is not None
    )
    header = "".join(f"{name}: {value}\r\n" for name, value in non_null_fields)
    return b"".join([_VERSION, header.encode(), b"\r\n", block, _RECORD_TERMINATOR])


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and content block of each record.

    Raises:
        ValueError: If a record is malformed or truncated, or its block does not match its digest.
    """
    while line := stream.readline():
        fields = read_fields(stream)
        if not line.startswith(b"WARC/") or "content-length" not in fields:
            raise ValueError("a record has no proper header")
        block = stream.read(int(fields["content-length"]))
        if stream.read(len(_RECORD_TERMINATOR)) != _RECORD_TERMINATOR:
            raise ValueError("a record is cut off")
        if parse_digest(fields.get("warc-block-digest")) not in (
            None,
            sha1(block).digest(),
        ):
            raise ValueError(
                f"record {fields.get('warc-record-id')} does not match its digest"
            )
        yield fields, block


def read_fields(stream: BinaryIO) -> dict[str, str]:
    """Read WARC or HTTP headers up to the first blank line, keyed by lowercase name."""
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields
