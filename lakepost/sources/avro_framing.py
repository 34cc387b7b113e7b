"""Parse and build Avro container framing (headers and blocks) without decoding records."""

from __future__ import annotations

import bz2
import lzma
import zlib
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa

from lakepost.session import register_module_by_value

register_module_by_value(__name__)

MAGIC = b"Obj\x01"
SYNC_BYTES = 16


class Container(NamedTuple):
    """A file's schema, codec and leading intact blocks, as (record count, bytes) pairs.

    ``damage`` holds the parse error if any bytes remain after the last intact block.
    """

    schema: str
    codec: bytes
    blocks: list[tuple[int, bytes]]
    damage: str | None


def split(content: bytes) -> Container:
    """Split a file into blocks. Raises ``ValueError`` if the header is invalid or truncated."""
    cursor = _Cursor(content)
    metadata = {}
    blocks = []
    error = None
    if cursor.take(len(MAGIC)) != MAGIC:
        raise ValueError("not an Avro container")
    while n_entries := cursor.number():
        if n_entries < 0:
            cursor.number()
        for _ in range(abs(n_entries)):
            key = cursor.sized()
            metadata[key] = cursor.sized()
    sync_marker = cursor.take(SYNC_BYTES)
    try:
        while cursor.at < len(content):
            n_records, block = cursor.number(), cursor.sized()
            if n_records < 0 or cursor.take(SYNC_BYTES) != sync_marker:
                raise ValueError("a block is damaged")
            blocks.append((n_records, block))
    except ValueError as exc:
        error = str(exc)
    schema = metadata.get(b"avro.schema", b"")
    codec = metadata.get(b"avro.codec", b"null")
    return Container(schema.decode(), codec, blocks, error)


def decompress_block(block: bytes, codec: bytes) -> bytes | None:
    """Decompress a block, returning None if the codec is unknown or decompression fails."""
    try:
        return _CODECS[codec](block)
    except (KeyError, ValueError, OSError, zlib.error, lzma.LZMAError):
        return None


def number(value: int) -> bytes:
    """Encode an integer as an Avro zigzag varint."""
    remaining = (value << 1) ^ (value >> 63)
    encoded = bytearray()
    while remaining > 0x7F:
        encoded.append(remaining & 0x7F | 0x80)
        remaining >>= 7
    return bytes([*encoded, remaining])


def sized(content: bytes) -> bytes:
    return number(len(content)) + content


def build_header(schema: str) -> bytes:
    """Build the header of an uncompressed container, excluding the sync marker."""
    return (
        MAGIC + number(1) + sized(b"avro.schema") + sized(schema.encode()) + number(0)
    )


class _Cursor:
    def __init__(self, data: bytes):
        self.data, self.at = data, 0

    def take(self, size: int) -> bytes:
        start, self.at = self.at, self.at + size
        if size < 0 or self.at > len(self.data):
            raise ValueError("the file is cut off")
        return self.data[start : self.at]

    def unsigned(self) -> int:
        value = 0
        for shift in range(0, 63, 7):
            byte = self.take(1)[0]
            value |= (byte & 0x7F) << shift
            if byte < 0x80:
                return value
        raise ValueError("a number is too long")

    def number(self) -> int:
        zigzag = self.unsigned()
        return (zigzag >> 1) ^ -(zigzag & 1)

    def sized(self) -> bytes:
        return self.take(self.number())


_CODECS: dict[bytes, Callable[[bytes], bytes]] = {
    b"null": lambda block: block,
    b"deflate": lambda block: zlib.decompress(block, wbits=-15),
    b"bzip2": bz2.decompress,
    b"xz": lzma.decompress,
    b"zstandard": lambda block: pa.input_stream(pa.py_buffer(block), "zstd").read(),
    b"snappy": lambda block: pa.decompress(
        block[:-4], _Cursor(block).unsigned(), "snappy", asbytes=True
    ),
}
