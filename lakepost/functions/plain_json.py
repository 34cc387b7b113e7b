"""Regex fast path for validating typical JSON messages without parsing them.

Nearly all messages are compact objects with fields in the producer's schema order. A single regex
match proves that such a message is well-formed, correctly typed and free of duplicate keys, at a
tenth of the cost of :mod:`lakepost.functions.strict_json`, which validates the rest. The pattern
may therefore miss a valid message, but must never match an invalid one.
"""

from __future__ import annotations

import re

from pyspark.sql import Column

from lakepost.schemas import RecordSchema

_UNESCAPED = r'[^"\\\x00-\x1F]*'
_SHORT_NUMBER = r"-?+(?:0|[1-9][0-9]{0,17}+)(?:\.[0-9]{1,17}+)?+"

# JSON value patterns by Avro type. Digit counts are capped so that numbers cannot overflow.
_VALUE_PATTERNS = {
    "boolean": "true|false",
    "float": _SHORT_NUMBER,
    "double": _SHORT_NUMBER,
    "int": "-?+[1-9][0-9]{0,8}+|0",
    "long": "-?+[1-9][0-9]{0,17}+|0",
    "string": rf'"{_UNESCAPED}(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{{4}}){_UNESCAPED})*+"',
}


def is_plain(payload: Column, schema: RecordSchema) -> Column:
    """Return whether the payload is compact JSON with only ``usually_sent`` fields, in order."""
    fields_pattern = "".join(
        rf'(?:"{re.escape(field.name)}":(?:{_VALUE_PATTERNS[field.avro_type]}|null)(?:,|\}}\z))?+'
        for field in schema.usually_sent
        if field.avro_type in _VALUE_PATTERNS
    )
    return payload.rlike(rf"\A\{{{fields_pattern}(?<=\}})\z")
