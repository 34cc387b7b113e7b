"""XML serialization in the dialect that export consumers expect."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    conv,
    expr,
    instr,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from lakepost.errors import OptionError, require_one_of
from lakepost.functions.sql_text import identifier, literal
from lakepost.schemas.records import get_message_field_name

# XML's predefined entities. The ampersand comes first to avoid double-escaping the others.
ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&apos;"}

# How a null is serialized in each null mode.
NULL_FORMS = {"literal": "<{tag}>null</{tag}>", "empty": "<{tag}/>", "skip": ""}

# Unicode's control characters, except tab, LF and CR. Java matches a list faster than ranges.
_CONTROL_CHARS = "".join(
    f"\\x{code:02x}"
    for code in (*range(0x20), *range(0x7F, 0xA0))
    if chr(code) not in "\t\n\r"
)
_NO_ESCAPE_PATTERN = rf"\A[^{''.join(ENTITIES)}{_CONTROL_CHARS}]*\z"
_TO_NUMERIC_SQL = {
    "date": "unix_date({})",
    "timestamp": "unix_micros({})",
    "timestamp_ntz": "({} - TIMESTAMP_NTZ '1970-01-01') div INTERVAL 1 MICROSECOND",
}
_XML_NAME_PATTERN = re.compile(r"(?:[^\W\d]|:)[\w.:-]*")


def require_xml_name(tag: str | None) -> str:
    """Return the tag, raising ``OptionError`` if it is not a valid XML name."""
    if tag is None or not _XML_NAME_PATTERN.fullmatch(tag):
        raise OptionError(f"{tag!r} is not an XML name")
    return tag


def element(
    field: StructField, tag: str | None = None, null_mode: str = "literal"
) -> Column:
    """Serialize a column as XML under ``tag``, or under its own name if the tag is null or empty.

    Text is escaped, and an empty string becomes ``<tag/>``. Bytes are decoded as ISO-8859-1
    (U+0000 to U+00FF). Timestamps are microseconds since the epoch in UTC, and dates are epoch
    days. Struct fields become nested elements; an array repeats the tag for each item.
    """
    return expr(_column_sql(field, tag or get_message_field_name(field), null_mode))


def record(schema: StructType, root_tag: str, null_mode: str = "literal") -> Column:
    """Serialize the columns of ``schema`` as one XML document, with an element per column."""
    elements = ", ".join(
        _column_sql(field, get_message_field_name(field), null_mode) for field in schema
    )
    return wrap_in_tag(expr(f"concat({elements})"), require_xml_name(root_tag))


def wrap_in_tag(content: Column, tag: str) -> Column:
    """Wrap the content in an opening and a closing tag."""
    return concat(lit(f"<{tag}>"), content, lit(f"</{tag}>"))


def replace_commas(text: Column) -> Column:
    """Replace each comma with a semicolon."""
    return replace(text, lit(","), lit(";"))


def sanitize(markup: Column) -> Column:
    """Strip ``bytes`` wrapper tags and replace commas with semicolons, as consumers require."""
    unwrapped = replace(replace(markup, lit("<bytes>")), lit("</bytes>"))
    return replace_commas(unwrapped)


def needs_escape(text: Column) -> Column:
    """Check whether the text contains characters that must be escaped."""
    return ~text.rlike(_NO_ESCAPE_PATTERN)


def has_line_break(text: Column) -> Column:
    """Check whether the text contains a CR or an LF."""
    return text.contains("\n") | text.contains("\r")


def first_line(text: Column) -> Column:
    """Return the text before the first CR or LF."""
    return substring_index(substring_index(text, "\n", 1), "\r", 1)


def on_one_line(text: Column) -> Column:
    """Replace each CR, LF or CRLF with a single space."""
    return regexp_replace(text, r"\r\n?|\n", " ")


def unescape(text: Column) -> Column:
    """Decode entities and short hex escapes in one pass: ``&amp;amp;`` becomes ``&amp;``."""

    def decode_leading_entity(token: Column) -> Column:
        hex_code = regexp_extract(token, r"\A&#x([0-9a-fA-F]{1,2});", 1)
        decoded_char = when(hex_code != "", F.char(conv(hex_code, 16, 10).cast("int")))
        for char, entity in ENTITIES.items():
            decoded_char = decoded_char.when(token.startswith(entity), char)
        return coalesce(
            concat(decoded_char, substr(token, instr(token, ";") + 1)), token
        )

    tokens = regexp_extract_all(text, lit("&[^&]*+|[^&]++"), 0)
    unescaped = array_join(transform(tokens, decode_leading_entity), "")
    return when(text.contains("&"), unescaped).otherwise(text)


def _column_sql(field: StructField, tag: str, null_mode: str) -> str:
    require_one_of("null mode", null_mode, NULL_FORMS)
    return _element_sql(
        identifier(field.name), field.dataType, tag, NULL_FORMS[null_mode]
    )


def _element_sql(
    value: str, data_type: DataType, tag: str, null_template: str, depth: int = 0
) -> str:
    open_tag = literal(f"<{tag}>")
    close_tag = literal(f"</{tag}>")
    if isinstance(data_type, ArrayType):
        item = f"_item{depth}"
        item_sql = _element_sql(
            item, data_type.elementType, tag, null_template, depth + 1
        )
        markup = f"array_join(transform({value}, {item} -> {item_sql}), '')"
    elif isinstance(data_type, StructType):
        children = [
            _element_sql(
                f"{value}.{identifier(f.name)}",
                f.dataType,
                f.name,
                null_template,
                depth,
            )
            for f in data_type
        ]
        markup = f"concat({', '.join([open_tag, *children, close_tag])})"
    elif isinstance(data_type, (StringType, BinaryType)):
        text = (
            value
            if isinstance(data_type, StringType)
            else f"decode({value}, 'iso-8859-1')"
        )
        non_empty_sql = f"concat({open_tag}, {_escaped_sql(text)}, {close_tag})"
        markup = (
            f"if(octet_length({value}) = 0, {literal(f'<{tag}/>')}, {non_empty_sql})"
        )
    elif isinstance(data_type, MapType):
        raise OptionError(f"field {tag} is a map, which has no XML form")
    else:
        scalar_sql = _TO_NUMERIC_SQL.get(data_type.typeName(), "{}").format(value)
        markup = f"concat({open_tag}, cast({scalar_sql} AS string), {close_tag})"
    return f"if({value} IS NULL, {literal(null_template.format(tag=tag))}, {markup})"


def _escaped_sql(text: str) -> str:
    """Build SQL that XML-escapes the text. Most values need no escaping and cost one regex match."""
    with_entities = text
    for char, entity in ENTITIES.items():
        with_entities = f"replace({with_entities}, {literal(char)}, {literal(entity)})"
    tokens = f"regexp_extract_all({with_entities}, r'[{_CONTROL_CHARS}]|[^{_CONTROL_CHARS}]++', 0)"
    hex_escape = "concat('&#x', lower(hex(ascii(_piece))), ';')"
    token_sql = rf"if(_piece RLIKE r'\A[{_CONTROL_CHARS}]', {hex_escape}, _piece)"
    escaped = f"array_join(transform({tokens}, _piece -> {token_sql}), '')"
    return f"if({text} RLIKE {literal(_NO_ESCAPE_PATTERN)}, {text}, {escaped})"
