"""Recover messages that were rejected only for type mismatches that coercion can fix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    expr,
    map_filter,
    map_keys,
    size,
    when,
)

from lakepost.functions import strict_json
from lakepost.functions.sql_text import let, literal
from lakepost.operators.decoding import (
    NOT_OBJECT,
    WRONG_TYPE,
    check_required_fields,
    validate_flat_schema,
    type_mismatches_sql,
)
from lakepost.operators.evaluation import with_columns_evaluated_once
from lakepost.schemas import RecordSchema


def decode_with_repairs(messages_df: DataFrame, schema: RecordSchema) -> DataFrame:
    """Like :func:`~lakepost.operators.decoding.decode`, but coerce types and add ``n_repaired``.

    At most one coercion is applied to each field with a type mismatch:

    * ``{"long": 5}``, a value tagged with the field's type, is unwrapped;
    * ``"007"``, a string of digits, is cast to a number for an integer field;
    * ``7``, an integer literal, is cast to a string for a string field.

    This is slower than regular decoding, so use it only on quarantined rows.
    """
    validate_flat_schema(schema)
    parsed_df = messages_df.withColumn(
        "_members", expr(strict_json.parse_members("payload"))
    )
    unrepairable_fields = map_keys(
        map_filter("_repairs", lambda _, text: text.isNull())
    )
    has_type_mismatch = size(unrepairable_fields) > 0
    decoded_df = with_columns_evaluated_once(
        parsed_df.withColumn("_repairs", _repair_fields(schema)),
        n_repaired=array_size(map_keys("_repairs")),
        reason=when(col("_members").isNull(), NOT_OBJECT).when(
            has_type_mismatch, WRONG_TYPE
        ),
        bad_fields=when(has_type_mismatch, array_join(unrepairable_fields, ",")),
        record=_record(schema),
    )
    return check_required_fields(decoded_df.drop("_members", "_repairs"), schema)


def _repair_fields(schema: RecordSchema) -> Column:
    """Map each mismatched field to its coerced text, with any string marker; null if coercion fails."""
    unwrapped_sql = let(
        "_tagged",
        "from_json(_text, 'map<string, string>')",
        f"if(size(_tagged) = 1, _tagged[{strict_json.declared_type('_name', schema)}], NULL)",
    )
    # The parser drops the sign of -0, so detect it by reparsing the payload with -0 replaced by -1.
    signed_members_sql = strict_json.parse_members(
        r"regexp_replace(payload, r':\s*+-0', ':-1')"
    )
    original_literal_sql = (
        f"if(_text = '0' AND ({signed_members_sql})[_name] = '-1', '-0', _text)"
    )
    coercion_sql = f"""
        CASE WHEN startswith(_text, '{{') THEN {unwrapped_sql}
             WHEN {strict_json.is_string("_text")} THEN {strict_json.strip_string_marker("_text")}
             WHEN {strict_json.is_integer_text("_text")} THEN {strict_json.add_string_marker(original_literal_sql)}
        END"""
    matches_type_sql = strict_json.matches_field_type("_attempt", "_name", schema)
    repair_sql = let(
        "_attempt", coercion_sql, f"if({matches_type_sql}, _attempt, NULL)"
    )
    mismatches_sql = type_mismatches_sql("_members", schema)
    return expr(f"transform_values({mismatches_sql}, (_name, _text) -> {repair_sql})")


def _record(schema: RecordSchema) -> Column:
    struct_args = []
    for field in schema.fields:
        name_sql = literal(field.name)
        text_sql = f"coalesce(_repairs[{name_sql}], _members[{name_sql}])"
        number_sql = f"try_cast({text_sql} AS {field.avro_type})"
        struct_args += [
            literal(field.column),
            (
                strict_json.strip_string_marker(text_sql)
                if field.is_string
                else number_sql
            ),
        ]
    return expr(f"named_struct({', '.join(struct_args)})")
