"""Decode JSON payloads into typed records and report validation errors.

Every decoder adds the same three columns: ``reason`` (why the message is invalid), ``bad_fields``
(the fields that failed validation) and the ``record`` struct (meaningful only if reason is null).
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    json_object_keys,
    map_filter,
    map_keys,
    when,
)
from pyspark.sql.types import StructField, StructType

from lakepost.errors import SchemaError
from lakepost.functions import strict_json
from lakepost.functions.plain_json import is_plain
from lakepost.functions.records import missing_required_fields
from lakepost.functions.sql_text import let, string_array
from lakepost.operators.evaluation import with_columns_evaluated_once
from lakepost.schemas import Field, RecordSchema

# Validation failure reasons, in order of precedence. Only the first that applies is reported.
NO_PAYLOAD = "no_payload"
NOT_OBJECT = "not_object"
WRONG_TYPE = "wrong_type"
MISSING_FIELD = "missing_field"


def validate_decodable_schema(schema: RecordSchema) -> None:
    """Raise ``SchemaError`` if the schema has a type with no plain JSON representation."""

    def is_supported(field: Field) -> bool:
        is_plain_json = (
            field.has_column and field.avro_type in strict_json.SUPPORTED_TYPES
        )
        return is_plain_json and all(map(is_supported, field.parts))

    if unsupported := [
        field.name for field in schema.fields if not is_supported(field)
    ]:
        raise SchemaError(
            f"bytes, logical types and unions have no plain JSON form: {unsupported}"
        )


def validate_flat_schema(schema: RecordSchema) -> None:
    """Raise ``SchemaError`` unless every field is an integer or a string."""
    if unsupported := [
        f.name for f in schema.fields if not (f.is_string or f.is_integer)
    ]:
        raise SchemaError(
            f"this job takes only int, long and string fields, not {unsupported}"
        )


def decode(
    messages: DataFrame, schema: RecordSchema, only: Collection[str] | None = None
) -> DataFrame:
    """Add ``reason``, ``bad_fields`` and ``record`` to messages with a JSON ``payload``.

    A valid payload is a single strict JSON object with no duplicate keys. Each schema field must
    match its type or, if nullable, be null or absent. No types are coerced: an integer must be an
    in-range integer literal, a double any finite number, a boolean ``true`` or ``false``, and an
    enum one of its symbols. The same rules apply inside lists, maps and records. Field names are
    case-sensitive, and fields outside the schema are ignored.

    ``only`` lists the fields the caller needs. Other nullable fields are validated but not read.
    """
    validate_decodable_schema(schema)
    fields = [
        f for f in schema.fields if only is None or f.name in only or not f.nullable
    ]
    payload_schema = StructType(
        [StructField(field.name, field.spark_type) for field in fields]
    )
    storage_schema = StructType(
        [StructField(field.column, field.spark_type) for field in fields]
    )

    error = when(is_plain(col("payload"), schema), None).otherwise(
        _validation_error(schema)
    )
    reason = col("_fault.reason")
    decoded_df = with_columns_evaluated_once(
        messages.withColumn("_fault", error),
        reason=reason,
        bad_fields=col("_fault.bad_fields"),
        record=when(reason.isNull(), from_json("payload", payload_schema)).cast(
            storage_schema
        ),
    )
    return check_required_fields(decoded_df.drop("_fault"), schema)


def check_required_fields(decoded_df: DataFrame, schema: RecordSchema) -> DataFrame:
    """Set ``reason`` and ``bad_fields`` on otherwise valid records with missing required fields."""
    if not schema.required:
        return decoded_df
    missing_fields = when(
        col("reason").isNull(), missing_required_fields(schema, "record")
    )
    has_missing = col("_lacking") != ""
    error_columns = {
        "reason": when(has_missing, MISSING_FIELD).otherwise(col("reason")),
        "bad_fields": when(has_missing, col("_lacking")).otherwise(col("bad_fields")),
    }
    return (
        decoded_df.withColumn("_lacking", missing_fields)
        .withColumns(error_columns)
        .drop("_lacking")
    )


def decode_valid_records(
    messages: DataFrame, schema: RecordSchema, only: Collection[str] | None = None
) -> DataFrame:
    """Return the valid deliveries, replacing the payload with the decoded record's columns."""
    envelope_cols = [name for name in messages.columns if name != "payload"]
    return (
        decode(messages, schema, only)
        .filter("reason IS NULL")
        .select(*envelope_cols, "record.*")
    )


def non_null_field_names(schema: RecordSchema) -> Column:
    """Return the top-level keys of ``payload`` that have a non-null value of any type.

    The result is null unless the payload is a single strict JSON object with no duplicate keys.
    """
    payload = col("payload")
    non_null_members = map_filter(
        expr(strict_json.parse_members("payload")), lambda _, value: value.isNotNull()
    )
    is_plain_without_nulls = is_plain(payload, schema) & ~payload.contains("null")
    return when(is_plain_without_nulls, json_object_keys(payload)).otherwise(
        map_keys(non_null_members)
    )


def type_mismatches_sql(members: str, schema: RecordSchema) -> str:
    """Build SQL that selects the JSON members whose values do not match their schema field's type."""
    matches_type = strict_json.matches_field_type("_text", "_name", schema)
    return f"map_filter({members}, (_name, _text) -> NOT {matches_type})"


def _validation_error(schema: RecordSchema) -> Column:
    """Return a payload's ``reason`` and ``bad_fields``, or null if its syntax and types are valid."""

    def error_struct_sql(reason: str, bad_fields: str = "NULL") -> str:
        return f"named_struct('reason', '{reason}', 'bad_fields', {bad_fields})"

    ordered_bad_fields = (
        f"array_join(array_intersect({string_array(schema.names)}, _wrong), ',')"
    )
    payload_error = let(
        "_wrong",
        f"map_keys({type_mismatches_sql(strict_json.parse_members('payload'), schema)})",
        f"""CASE WHEN _wrong IS NULL THEN {error_struct_sql(NOT_OBJECT)}
                 WHEN size(_wrong) > 0 THEN {error_struct_sql(WRONG_TYPE, ordered_bad_fields)} END""",
    )
    is_blank = r"payload IS NULL OR payload RLIKE r'\A[ \t\r\n]*+\z'"
    return expr(f"if({is_blank}, {error_struct_sql(NO_PAYLOAD)}, {payload_error})")
