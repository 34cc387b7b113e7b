"""Strict decoding of binary columns whose charset varies by row."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    translate,
    try_validate_utf8,
    when,
)

DEFAULT_CHARSET = "utf-8"

# Byte-level patterns for well-formed UTF-16: non-surrogate code units or high-low surrogate pairs.
_UTF_16BE_PATTERN = r"(?s)\A(?:[^\xD8-\xDF].|[\xD8-\xDB].[\xDC-\xDF].)*+\z"
_UTF_16LE_PATTERN = r"(?s)\A(?:.[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF])*+\z"


def _decode_latin_1(body: Column) -> Column:
    return F.decode(body, "iso-8859-1")


def _decode_utf_8(body: Column) -> Column:
    return try_validate_utf8(body.cast("string"))


def _decode_utf_16(charset: str, well_formed: str, body: Column) -> Column:
    return when(_decode_latin_1(body).rlike(well_formed), F.decode(body, charset))


def _decode_code_page(charset: str, body: Column) -> Column:
    """Decode a single-byte charset that Spark lacks: read as Latin-1 and remap bytes 128-255."""
    high_byte_map = {
        chr(code): bytes([code]).decode(charset, "ignore") for code in range(128, 256)
    }
    assigned = {
        byte: character for byte, character in high_byte_map.items() if character
    }
    is_valid = lit(True)
    for byte in high_byte_map.keys() - assigned.keys():
        is_valid &= ~_decode_latin_1(body).contains(byte)
    return when(
        is_valid,
        translate(_decode_latin_1(body), "".join(assigned), "".join(assigned.values())),
    )


DECODERS = {
    "utf-8": _decode_utf_8,
    "utf-16le": partial(_decode_utf_16, "utf-16le", _UTF_16LE_PATTERN),
    "utf-16be": partial(_decode_utf_16, "utf-16be", _UTF_16BE_PATTERN),
    "iso-8859-1": _decode_latin_1,
    "windows-1251": partial(_decode_code_page, "windows-1251"),
}


def is_supported_charset(charset: Column) -> Column:
    """Return whether the charset is supported (case-insensitive). Null defaults to UTF-8."""
    return _normalise_charset(charset).isin(*DECODERS)


def decode(body: Column, charset: Column) -> Column:
    """Decode bytes to text, returning null for an unsupported charset or invalid bytes."""
    charset_name = _normalise_charset(charset)
    text = when(body.isNull(), lit(None).cast("string"))
    for supported_name, decoder in DECODERS.items():
        text = text.when(charset_name == supported_name, decoder(body))
    return text


def _normalise_charset(charset: Column) -> Column:
    return lower(coalesce(charset, lit(DEFAULT_CHARSET)))
