"""Audit messages sent by export runs: extract records, reconcile totals and find duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    concat,
    count_if,
    max_by,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from lakepost.functions import protocol, xml
from lakepost.functions.protocol import BatchGrammar

SENT_ORDER = ("sent_ts", "outbound_id")


def classify_messages(sent_df: DataFrame, grammar: BatchGrammar) -> DataFrame:
    """Parse each message into ``n_records``, its ``declared`` count and ``is_final``.

    A message with no records, declared count or final marker is considered damaged.
    """
    payload = col("payload")
    return sent_df.select(
        "run_id",
        *SENT_ORDER,
        grammar.n_records(payload).cast("long").alias("n_records"),
        protocol.parse_declared_count(payload).alias("declared"),
        protocol.is_final_marker(payload).alias("is_final"),
    )


def unpack_records(sent_df: DataFrame, grammar: BatchGrammar, field: str) -> DataFrame:
    """Return one row per complete record, even in truncated messages, with unescaped text in ``field``."""
    payload = col("payload")
    records_df = sent_df.withColumn("intact", grammar.is_closed(payload)).select(
        "outbound_id", "run_id", "intact", posexplode(grammar.elements(payload))
    )
    return records_df.select(
        "outbound_id",
        (col("pos") + 1).alias("ordinal"),
        "run_id",
        xml.unescape(grammar.content(col("col"))).alias(field),
        "intact",
    )


def reconcile_runs(sent_df: DataFrame, grammar: BatchGrammar) -> DataFrame:
    """Return each run's totals and status: the first failed check, or ``complete`` if all pass."""
    is_data = col("n_records") > 0
    is_final = col("is_final")
    messages_df = classify_messages(sent_df, grammar)
    runs_df = messages_df.groupBy("run_id").agg(
        count_if(is_data).alias("n_data"),
        count_if(~is_data & ~is_final & col("declared").isNull()).alias("n_damaged"),
        F.sum("n_records").alias("n_records"),
        F.max("declared").alias("declared_count"),
        F.min("declared").alias("least_declared"),
        bool_or(is_final).alias("has_final"),
        max_by(is_final, struct(*SENT_ORDER)).alias("ends_in_final"),
    )
    declared_count = col("declared_count")
    status = (
        when(col("n_damaged") > 0, "damaged")
        .when(declared_count.isNull(), "no_count")
        .when(declared_count != col("least_declared"), "count_conflict")
        .when(~col("has_final"), "no_final")
        .when(~col("ends_in_final"), "early_final")
        .when(col("n_records") < declared_count, "too_few")
        .when(col("n_records") > declared_count, "too_many")
        .otherwise("complete")
    )
    total_cols = ["n_data", "n_damaged", "n_records", "declared_count"]
    return runs_df.select("run_id", *total_cols, status.alias("status"))


def find_resent_records(sent_df: DataFrame, grammar: BatchGrammar) -> DataFrame:
    """Return the records a run sent in multiple messages, and whether those payloads differ.

    Each message's distinct records are prepended to its full record list before exploding. One
    aggregation can then count both messages and copies, avoiding a second shuffle for a distinct count.
    """
    payload = col("payload")
    messages_df = sent_df.filter(grammar.is_data(payload)).select(
        "run_id",
        "outbound_id",
        xxhash64(payload).alias("digest"),
        grammar.elements(payload).alias("all"),
    )
    exploded_df = (
        messages_df.withColumn("once", array_distinct("all"))
        .withColumn("n_once", size("once"))
        .select("*", posexplode(concat("once", "all")).alias("pos", "element"))
    )
    return (
        exploded_df.groupBy("run_id", "element")
        .agg(
            count_if(col("pos") < col("n_once")).alias("n_messages"),
            count_if(col("pos") >= col("n_once")).alias("n_copies"),
            F.min("outbound_id").alias("first_outbound_id"),
            (F.min("digest") != F.max("digest")).alias("regrouped"),
        )
        .filter(col("n_messages") > 1)
    )
