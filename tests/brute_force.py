"""Pure Python reference implementations for verifying job output."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Sequence
from xml.sax.saxutils import escape

from lakepost.schemas import RecordSchema

_AVRO_BIT_WIDTHS = {"int": 32, "long": 64}


def element(tag: str, text: str | None) -> str:
    if text == "":
        return f"<{tag}/>"
    escaped = escape("null" if text is None else text, {'"': "&quot;", "'": "&apos;"})
    characters = (
        (
            f"&#x{ord(c):x};"
            if unicodedata.category(c) == "Cc" and c not in "\t\n\r"
            else c
        )
        for c in escaped
    )
    return f"<{tag}>{''.join(characters)}</{tag}>"


def render_scores_xml(texts: Sequence[str]) -> str:
    return (
        f"<scores>{''.join(element('score', text) for text in texts)}</scores>".replace(
            ",", ";"
        )
    )


def chunks(items: Sequence, size: int) -> list[Sequence]:
    return [items[start : start + size] for start in range(0, len(items), size)]


class _JsonObjectPairs(list):
    """The key-value pairs of a JSON object, including duplicate keys."""


def _reject_json_constant(name: str) -> None:
    raise ValueError(name)


def parse_strict_json_object(payload: str | None) -> dict | None:
    """Parse a payload as a strict JSON object. Return None if it is invalid or has duplicate keys."""
    try:
        pairs = json.loads(
            payload,
            object_pairs_hook=_JsonObjectPairs,
            parse_constant=_reject_json_constant,
        )
    except (TypeError, ValueError):
        return None
    return (
        dict(pairs)
        if isinstance(pairs, _JsonObjectPairs) and len(dict(pairs)) == len(pairs)
        else None
    )


def decode(payload: str | None, schema: RecordSchema) -> tuple:
    """Decode a payload into a tuple of rejection reason, invalid fields and record."""
    if not (payload or "").strip(" \t\r\n"):
        return "no_payload", None, None
    parsed = parse_strict_json_object(payload)
    if parsed is None:
        return "not_object", None, None
    values = {field: parsed.get(field.name) for field in schema.fields}
    mistyped = [
        f.name
        for f, value in values.items()
        if not _is_null_or_matches_type(f.avro_type, value)
    ]
    missing = [field.name for field in schema.required if values[field] is None]
    if mistyped or missing:
        return (
            "wrong_type" if mistyped else "missing_field",
            ",".join(mistyped or missing),
            None,
        )
    return None, None, tuple(values.values())


def _is_null_or_matches_type(avro_type: str, value: object) -> bool:
    if value is None or avro_type == "string":
        return value is None or type(value) is str
    limit = 2 ** (_AVRO_BIT_WIDTHS[avro_type] - 1)
    return type(value) is int and -limit <= value < limit
