"""Completeness checks that verify sent records have reached the data lake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from lakepost.functions.records import record_digest
from lakepost.operators.ordered import max_before, with_running_aggregates
from lakepost.operators.salting import HotKeys
from lakepost.schemas import RecordSchema
from lakepost.sources.datasets import SAMPLING_COLUMN
from lakepost.workspace import materialize


def find_counter_gaps(records: DataFrame, key: str, counter_col: str) -> DataFrame:
    """Return the ranges of missing counter values between each key's minimum and maximum.

    Rows without a key or counter are ignored. Records must include the sampling column ``draw``,
    which allows any number of duplicates of a value to be split across tasks.
    """
    value = col(counter_col).cast("long")
    previous = col("previous")
    valid_df = records.filter((col(key) != "") & value.isNotNull()).select(
        key, counter_col, SAMPLING_COLUMN
    )
    lagged_df = with_running_aggregates(
        valid_df, [key], [counter_col, SAMPLING_COLUMN], previous=max_before(value)
    )
    return lagged_df.filter(value - previous > 1).select(
        key,
        (previous + 1).alias("first_missing"),
        (value - 1).alias("last_missing"),
        (value - previous - 1).alias("n_missing"),
    )


def compare_with_lake(
    records: DataFrame, lake_df: DataFrame, schema: RecordSchema
) -> DataFrame:
    """Return, per ``delivery_id``, the number of lake rows with its ``utrnno`` and a match status.

    The lake is scanned once and counted by transaction number, version and digest. Counts are rolled
    up to one row per join key, so a transaction that is frequent on both sides causes no fan-out.
    """
    # Wrap the version in a struct for null-safe equality.
    version = struct("utrnno_mq").alias("version")
    digest = record_digest(schema).alias("digest")
    lake_counts = (
        lake_df.filter("utrnno IS NOT NULL").groupBy("utrnno", version, digest).count()
    )
    stored_counts = materialize(lake_counts, "stored-digests")
    comparison_df = materialize(
        records.select("delivery_id", "utrnno", version, digest), "digests"
    )
    hot_keys = HotKeys(comparison_df, "utrnno")
    for count_col, extra_keys in {
        "n_stored": [],
        "n_of_version": ["version"],
        "n_equal": ["digest"],
    }.items():
        counts = stored_counts.groupBy("utrnno", *extra_keys).agg(
            F.sum("count").alias(count_col)
        )
        comparison_df = hot_keys.join(
            comparison_df, counts, ["utrnno", *extra_keys], "left"
        )
    status = (
        when(col("utrnno").isNull(), "no_number")
        .when(col("n_stored").isNull(), "missing")
        .when(col("n_equal").isNotNull(), "same")
        .when(col("n_of_version").isNotNull(), "conflict")
        .otherwise("other_version")
    )
    n_stored = coalesce("n_stored", lit(0)).alias("n_stored")
    return comparison_df.select(
        "delivery_id", "utrnno", n_stored, status.alias("status")
    )
