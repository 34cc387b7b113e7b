"""Decode XML messages (``body`` bytes and a ``charset_name``) to text, JSON or typed records."""

from __future__ import annotations

from collections.abc import Iterable
from xml.etree import ElementTree
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, arrow_udf, col, expr, size, when

from lakepost.functions import charsets
from lakepost.functions.sql_text import is_in, literal, string_array
from lakepost.operators.decoding import (
    WRONG_TYPE,
    check_required_fields,
    validate_flat_schema,
)
from lakepost.operators.evaluation import with_columns_evaluated_once
from lakepost.schemas import RecordSchema
from lakepost.session import register_module_by_value

register_module_by_value(__name__)

UNREADABLE = "unreadable"

_INTEGER_PATTERN = r"\A-?+[0-9]++\z"


def with_body_text(messages_df: DataFrame) -> DataFrame:
    """Add the decoded ``body_text`` and a ``status`` column giving the reason when it is null."""
    body = col("body")
    charset = col("charset_name")
    status = (
        when(body.isNull(), "no_body")
        .when(~charsets.is_supported_charset(charset), "unknown_charset")
        .when(col("body_text").isNull(), "malformed")
        .otherwise("ok")
    )
    decoded_df = messages_df.withColumn("body_text", charsets.decode(body, charset))
    return decoded_df.withColumn("status", status)


def to_json(messages_df: DataFrame, schema: RecordSchema, root_tag: str) -> DataFrame:
    """Add ``payload``, a JSON object of the root's child elements that match schema fields.

    Fields are in schema order, all values are strings, and the last occurrence of a repeated tag
    is used. The payload is null unless the body decodes without errors to well-formed XML rooted
    at ``root_tag``.

    Spark's built-in XML functions trim text and either accept some malformed documents or fail the
    job on them, so the parsing step alone runs in an Arrow UDF using expat.
    """
    names_sql = _present_names_sql(schema.names)
    field_map = expr(
        f"map_from_arrays({names_sql}, transform({names_sql}, _name -> _children[_name]))"
    )
    parsed_df = messages_df.withColumn("_children", _parse_children(root_tag))
    return parsed_df.withColumn("payload", F.to_json(field_map)).drop("_children")


def decode(messages_df: DataFrame, schema: RecordSchema, root_tag: str) -> DataFrame:
    """Parse each body once and add ``reason``, ``bad_fields`` and ``record``, as in JSON decoding.

    Missing child elements and empty integer fields decode to null. Other integer values must be
    ASCII digits with an optional minus sign, and within the type's range. A body for which
    :func:`to_json` returns null is marked ``unreadable``.
    """
    validate_flat_schema(schema)
    integer_fields = [f.name for f in schema.fields if f.is_integer]
    is_int_sql = is_in("_name", [f.name for f in schema.fields if f.avro_type == "int"])
    text_sql = "_children[_name]"
    cast_sql = (
        f"if({is_int_sql}, try_cast({text_sql} AS int), try_cast({text_sql} AS long))"
    )
    is_valid_sql = f"{text_sql} = '' OR {text_sql} RLIKE {literal(_INTEGER_PATTERN)} AND {cast_sql} IS NOT NULL"
    invalid_fields = expr(
        f"filter({_present_names_sql(integer_fields)}, _name -> NOT ({is_valid_sql}))"
    )
    struct_args_sql = ", ".join(
        f"{literal(f.column)}, "
        f"try_cast(_children[{literal(f.name)}] AS {f.spark_type.simpleString()})"
        for f in schema.fields
    )

    parsed_df = with_columns_evaluated_once(
        messages_df.withColumn("_children", _parse_children(root_tag)),
        _wrong=invalid_fields,
    )
    has_invalid_fields = size("_wrong") > 0
    reason = when(col("_children").isNull(), UNREADABLE).when(
        has_invalid_fields, WRONG_TYPE
    )
    decoded_df = with_columns_evaluated_once(
        parsed_df,
        reason=reason,
        bad_fields=when(has_invalid_fields, array_join("_wrong", ",")),
        record=when(reason.isNull(), expr(f"named_struct({struct_args_sql})")),
    )
    return check_required_fields(decoded_df.drop("_children", "_wrong"), schema)


def _parse_children(root_tag: str) -> Column:
    """Map each child tag of the root to its last occurrence's text; null for an unreadable body."""

    @arrow_udf("map<string,string>")
    def parse(texts: pa.Array) -> pa.Array:
        child_texts = [
            _extract_child_texts(_parse_xml(text, root_tag))
            for text in texts.to_pylist()
        ]
        return pa.array(child_texts, pa.map_(pa.string(), pa.string()))

    # Mark the UDF nondeterministic so that predicate pushdown does not duplicate its evaluation.
    return parse.asNondeterministic()(charsets.decode(col("body"), col("charset_name")))


def _present_names_sql(names: Iterable[str]) -> str:
    """Build SQL that selects the ``names`` present in ``_children``, preserving their order."""
    return f"array_intersect({string_array(names)}, map_keys(_children))"


def _parse_xml(text: str | None, root_tag: str) -> ElementTree.Element | None:
    """Return the root element if the text is safe, well-formed XML with that root, else None.

    DOCTYPE declarations are rejected to prevent unbounded entity expansion. NUL characters are
    never valid XML, but would make the parser infer UTF-16 and override the message's charset.
    """
    if text is None or "\0" in text:
        return None
    parser = expat.ParserCreate()
    builder = ElementTree.TreeBuilder()
    parser.StartElementHandler, parser.EndElementHandler = builder.start, builder.end
    parser.CharacterDataHandler, parser.StartDoctypeDeclHandler = (
        builder.data,
        _reject_doctype,
    )
    try:
        parser.Parse(text, True)
    except expat.ExpatError:
        return None
    root = builder.close()
    return root if root.tag == root_tag else None


def _reject_doctype(*declaration: object) -> None:
    raise expat.ExpatError("a message must not declare a document type")


def _extract_child_texts(root: ElementTree.Element | None) -> dict[str, str] | None:
    if root is None:
        return None
    return {
        child.tag: "".join(child.itertext()) if len(child) else child.text or ""
        for child in root
    }
