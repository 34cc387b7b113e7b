"""Strict JSON validation on top of Spark's lenient ``from_json``.

``from_json`` ignores trailing text after the first value, accepts duplicate keys and coerces any
value to text when the schema expects a string. Two small rewrites of the payload make all three
cases detectable in a single parse:

* A marker space is inserted after the opening quote of every string that is not a key. String
  values then start with a space, which a serialized number, boolean, object or array never does.
* The payload is wrapped in an array, followed by a sentinel object with a random key that no sender
  can know. The sentinel is the second element only if the payload is exactly one JSON value.

Spark's parser has limits, as JSON allows: 1,000 digits per number, 50,000 characters per key and,
allowing for the wrapper, 998 nesting levels. A payload exceeding them is not a valid JSON object.

The functions in this module take and return SQL expression strings.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from lakepost.functions.sql_text import all_of, is_in, let, literal
from lakepost.schemas import Field, RecordSchema

_WRAPPER_FIELD = f"frame_{secrets.token_hex(8)}"
_WRAPPER_SCHEMA = f"'{_WRAPPER_FIELD} array<map<string, string>>, parse_fault string'"
_PARSER_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                  'columnNameOfCorruptRecord', 'parse_fault')"""

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_NAME_OR_STRING = rf'("{_STRING_CONTENT}"\s*+:)|(")({_STRING_CONTENT}"?)'

# Avro types that have a direct JSON representation.
SUPPORTED_TYPES = {
    *("boolean", "int", "long", "float", "double", "string"),
    *("enum", "array", "map", "record"),
}


def parse_members(payload: str) -> str:
    """Parse the payload into a map from each top-level key to the marked text of its value.

    The map is null unless the payload is exactly one JSON object with no duplicate keys.
    """
    marked = f"regexp_replace({payload}, r'{_NAME_OR_STRING}', '$1$2 $3')"
    wrapped = f"""concat('{{"{_WRAPPER_FIELD}":[', {marked}, ',{{"{_WRAPPER_FIELD}":""}}]}}')"""
    members = f"get(_parsed.{_WRAPPER_FIELD}, 0)"
    is_valid_object = all_of(
        [
            "_parsed.parse_fault IS NULL",
            f"get(_parsed.{_WRAPPER_FIELD}, 1)['{_WRAPPER_FIELD}'] IS NOT NULL",
            f"size(array_distinct(map_keys({members}))) = size({members})",
        ]
    )
    parsed = f"from_json({wrapped}, {_WRAPPER_SCHEMA}, {_PARSER_OPTIONS})"
    return let("_parsed", parsed, f"if({is_valid_object}, {members}, NULL)")


def is_string(text: str) -> str:
    """Check whether the marked text represents a JSON string."""
    return f"startswith({text}, ' ')"


def add_string_marker(text: str) -> str:
    """Prefix a string with the marker space."""
    return f"concat(' ', {text})"


def strip_string_marker(text: str) -> str:
    """Remove the leading marker space from a marked string."""
    return f"substring({text}, 2)"


def is_integer_text(text: str) -> str:
    """Check whether the text consists of ASCII digits with an optional minus sign."""
    return rf"({text} RLIKE r'\A-?[0-9]++\z')"


def kind(text: str) -> str:
    """Return the JSON type of a member's marked text."""
    return f"""
        CASE WHEN {text} IS NULL THEN 'null'
             WHEN {is_string(text)} THEN 'string'
             WHEN startswith({text}, '{{') THEN 'object'
             WHEN startswith({text}, '[') THEN 'array'
             WHEN {text} IN ('true', 'false') THEN 'boolean'
             ELSE 'number' END"""


def declared_type(field_name: str, schema: RecordSchema) -> str:
    """Return the Avro type of ``field_name``, or null if the schema has no such field."""
    return _case_by_field(field_name, schema, lambda field: literal(field.avro_type))


def matches_field_type(text: str, field_name: str, schema: RecordSchema) -> str:
    """Check the marked text against the field's type; null for null text or an unknown field."""
    return f"if({text} IS NULL, NULL, {_case_by_field(field_name, schema, lambda field: _matches_type(text, field))})"


def _matches_type(text: str, field: Field, depth: int = 0) -> str:
    """Check whether non-null marked text is a valid value of the field's type."""
    value = f"_value{depth}"

    def all_match(values: str, child: Field) -> str:
        is_valid = f"if({value} IS NULL, {child.nullable}, {_matches_type(value, child, depth + 1)})"
        return f"forall({values}, {value} -> {is_valid})"

    def matches_object(build_conditions: Callable[[str], list[str]]) -> str:
        members = f"_members{depth}"
        parsed = f"from_json({text}, 'map<string, string>')"
        return f"(startswith({text}, '{{') AND {let(members, parsed, all_of(build_conditions(members)))})"

    def build_map_conditions(members: str) -> list[str]:
        has_unique_keys = f"size(array_distinct(map_keys({members}))) = size({members})"
        return [has_unique_keys, all_match(f"map_values({members})", field.parts[0])]

    def build_record_conditions(members: str) -> list[str]:
        return [
            f"size({members}) - size(array_remove(map_keys({members}), {literal(child.name)})) <= 1"
            f" AND {all_match(f'array({members}[{literal(child.name)}])', child)}"
            for child in field.parts
        ]

    match field.avro_type:
        case "string":
            return is_string(text)
        case "int" | "long":
            return f"({is_integer_text(text)} AND try_cast({text} AS {field.avro_type}) IS NOT NULL)"
        case "float" | "double":
            is_finite = f"abs(try_cast({text} AS {field.avro_type})) < double('inf')"
            return rf"({text} RLIKE r'\A-?[0-9]' AND {is_finite})"
        case "boolean":
            return is_in(text, ("true", "false"))
        case "enum":
            return is_in(text, (f" {symbol}" for symbol in field.symbols))
        case "array":
            items = f"from_json({text}, 'array<string>')"
            return f"(startswith({text}, '[') AND {all_match(items, field.parts[0])})"
        case "map":
            return matches_object(build_map_conditions)
        case _:
            return matches_object(build_record_conditions)


def _case_by_field(
    field_name: str, schema: RecordSchema, build_sql: Callable[[Field], str]
) -> str:
    names_by_sql: dict[str, list[str]] = {}
    for field in schema.fields:
        names_by_sql.setdefault(build_sql(field), []).append(field.name)
    branches = (
        f"WHEN {is_in(field_name, names)} THEN {sql}"
        for sql, names in names_by_sql.items()
    )
    return f"CASE {' '.join(branches)} END"
