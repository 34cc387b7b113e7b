"""Profile a data lake table to help choose its record keys, shard keys and partition columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    posexplode,
    spark_partition_id,
)

from lakepost.functions import sketches
from lakepost.functions.sql_text import identifier, string_array

# Pre-aggregate sketches into this many groups so no single task merges a sketch from every task.
MERGE_GROUPS = 256


def estimate_cardinalities(df: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count for each column."""
    column_stats_sql = ", ".join(
        f"struct(count({identifier(name)}) AS n_filled, {sketches.distinct(name)} AS sketch)"
        for name in df.columns
    )
    grouped = df.select(_merge_group(), "*").groupBy("merge_group")
    partial_df = grouped.agg(expr(f"array({column_stats_sql})").alias("all")).select(
        posexplode("all")
    )
    stats_df = partial_df.groupBy("pos").agg(
        F.sum("col.n_filled").alias("n_filled"),
        hll_sketch_estimate(hll_union_agg("col.sketch")).alias("n_distinct"),
    )
    fields_df = df.sparkSession.range(1).select(
        posexplode(expr(string_array(df.columns))).alias("pos", "field_name")
    )
    return fields_df.join(stats_df, "pos", "left").drop("pos").fillna(0)


def find_hot_keys(df: DataFrame, fields: Sequence[str], share: float) -> DataFrame:
    """Find values of the string ``fields`` that occur in at least ``share`` of all rows.

    Each merge group computes an approximate top-k per field, so only the sketches are shuffled.
    The count error is less than ``share / 4`` of all rows: every value that reaches ``share`` is
    reported, and no value below ``share / 2`` is.
    """
    max_tracked = int(16 / share)
    top_k = int(8 / share)
    n_total = df.count()
    top_k_exprs = [
        expr(f"approx_top_k({identifier(f)}, {top_k}, {max_tracked})") for f in fields
    ]
    grouped = df.select(_merge_group(), *fields).groupBy("merge_group")
    top_k_df = grouped.agg(
        map_from_arrays(lit(list(fields)), array(*top_k_exprs)).alias("found")
    )
    return (
        top_k_df.select(explode("found").alias("field_name", "items"))
        .select("field_name", inline("items").alias("key_value", "n_rows"))
        .groupBy("field_name", "key_value")
        .agg(
            F.sum("n_rows").alias("n_rows"), lit(n_total).cast("long").alias("n_total")
        )
        .filter(
            col("key_value").isNotNull() & (col("n_rows") >= 0.75 * share * n_total)
        )
    )


def _merge_group() -> Column:
    return (spark_partition_id() % MERGE_GROUPS).alias("merge_group")
