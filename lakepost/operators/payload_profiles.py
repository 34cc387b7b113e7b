"""Profile producer payloads against a schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    format_string,
    posexplode,
    size,
    sort_array,
    struct,
    substring,
    when,
)

from lakepost.functions import strict_json
from lakepost.functions.plain_json import is_plain
from lakepost.functions.sql_text import identifier, is_in, string_array
from lakepost.operators import decoding
from lakepost.operators.evaluation import with_columns_evaluated_once
from lakepost.schemas import Field, RecordSchema

# One-letter codes for the state of a field in a valid delivery.
_NULL, _EMPTY, _BLANK, _FILLED = "nebf"


def find_missing_fields(messages_df: DataFrame, schema: RecordSchema) -> DataFrame:
    """Return the deliveries that are JSON objects but lack required fields, listing those fields."""
    required_fields = expr(string_array(field.name for field in schema.required))
    missing_fields = array_except(
        required_fields, decoding.non_null_field_names(schema)
    )
    return (
        with_columns_evaluated_once(messages_df, missing=missing_fields)
        .filter(size("missing") > 0)
        .select(
            "delivery_id",
            "queue_name",
            size("missing").alias("n_missing"),
            array_join("missing", ",").alias("missing_fields"),
        )
    )


def profile_unknown_fields(messages_df: DataFrame, schema: RecordSchema) -> DataFrame:
    """Report how often and when fields outside the schema appear, per queue, name and JSON type."""
    is_known = is_in("_name", schema.names)
    unknown_fields_sql = f"map_filter({strict_json.parse_members('payload')}, (_name, _text) -> NOT {is_known})"
    candidates_df = messages_df.filter(~is_plain(col("payload"), schema.within(schema)))
    unknown_fields_df = candidates_df.select(
        "queue_name",
        "received_ts",
        explode(expr(unknown_fields_sql)).alias("field_name", "text"),
    )
    json_kind = expr(strict_json.kind("text")).alias("json_kind")
    return unknown_fields_df.groupBy("queue_name", "field_name", json_kind).agg(
        count("*").alias("n_messages"),
        F.min("received_ts").alias("first_seen"),
        F.max("received_ts").alias("last_seen"),
    )


def profile_key_filters(messages_df: DataFrame, schema: RecordSchema) -> DataFrame:
    """Count, per queue, the valid deliveries each field would reject, drop and keep as the key field.

    ``n_blank`` counts the kept deliveries whose value contains only spaces.
    """
    records_df = decoding.decode_valid_records(
        messages_df.select("queue_name", "payload"), schema
    )
    # Field-state patterns have low cardinality, so aggregate by pattern before exploding by field.
    pattern = expr(f"concat({', '.join(map(_field_state_sql, schema.fields))})")
    pattern_counts_df = records_df.groupBy(
        "queue_name", pattern.alias("pattern")
    ).count()
    fields_df = pattern_counts_df.select(
        "*", posexplode(expr(string_array(schema.names)))
    )
    field_state = substring("pattern", col("pos") + 1, 1)

    def count_deliveries(*states: str) -> Column:
        return F.sum(when(field_state.isin(*states), col("count")).otherwise(0))

    return fields_df.groupBy("queue_name", col("col").alias("field_name")).agg(
        count_deliveries(_NULL).alias("n_null"),
        count_deliveries(_EMPTY).alias("n_empty"),
        count_deliveries(_BLANK, _FILLED).alias("n_kept"),
        count_deliveries(_BLANK).alias("n_blank"),
    )


def infer_narrowest_schemas(messages_df: DataFrame, schema: RecordSchema) -> DataFrame:
    """Infer the narrowest Avro schema per queue that fits all valid deliveries without data loss.

    Fields that are never null in a queue are required, and fields that are always null are omitted.
    """
    n_non_null = col("n_empty") + col("n_kept")
    is_required = col("n_null") == 0
    is_used = n_non_null > 0
    field_position = array_position(expr(string_array(schema.names)), col("field_name"))
    name_and_type = (
        "field_name",
        expr(strict_json.declared_type("field_name", schema)),
    )
    required_json = format_string('{"name":"%s","type":"%s"}', *name_and_type)
    nullable_json = format_string(
        '{"name":"%s","type":["null","%s"],"default":null}', *name_and_type
    )
    field_json = (
        when(is_required, required_json).when(is_used, nullable_json).alias("text")
    )
    sorted_fields = sort_array(collect_list(struct(field_position, field_json)))
    declarations = array_join(sorted_fields["text"], ",")
    schema_json = format_string(
        '{"type":"record","name":"message","fields":[%s]}', declarations
    )
    field_profiles_df = profile_key_filters(messages_df, schema)
    return field_profiles_df.groupBy("queue_name").agg(
        F.max(col("n_null") + n_non_null).alias("n_messages"),
        count_if(is_required).alias("n_required"),
        count_if(is_used & ~is_required).alias("n_nullable"),
        schema_json.alias("schema_document"),
    )


def _field_state_sql(field: Field) -> str:
    column_sql = identifier(field.column)
    branches = [f"WHEN {column_sql} IS NULL THEN '{_NULL}'"]
    if field.is_string:
        branches.append(f"WHEN {column_sql} = '' THEN '{_EMPTY}'")
        branches.append(f"WHEN ltrim({column_sql}) = '' THEN '{_BLANK}'")
    return f"CASE {' '.join(branches)} ELSE '{_FILLED}' END"
