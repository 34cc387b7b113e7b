"""Queue traffic metrics computed from message envelopes, without decoding payloads."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    posexplode,
    struct,
    xxhash64,
)

from lakepost.functions import clock
from lakepost.sources.queues import ARRIVAL_ORDER

# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 10_000


def first_deliveries(messages_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first delivery in arrival order.

    Uses an aggregation, so each task collapses a key's duplicates to one row before the shuffle.
    """
    other_cols = [
        name for name in messages_df.columns if name not in (*keys, *ARRIVAL_ORDER)
    ]
    first_delivery = F.min(struct(*ARRIVAL_ORDER, *other_cols)).alias("first")
    return messages_df.groupBy(*keys).agg(first_delivery).select(*keys, "first.*")


def summarize_redeliveries(messages_df: DataFrame) -> DataFrame:
    """Summarize each redelivered message: delivery count, time span and whether copies differ.

    ``span_ms`` shows how long IDs must be retained to detect a redelivery. If the payloads differ,
    keeping only the first delivery loses data. Payloads are hashed to avoid shuffling them.
    """

    def has_multiple_values(column: str) -> Column:
        return F.min(xxhash64(column)) != F.max(xxhash64(column))

    summary_df = messages_df.groupBy("message_id").agg(
        count("*").alias("n_deliveries"),
        count_if("redelivered").alias("n_flagged"),
        clock.millis_between(F.min("received_ts"), F.max("received_ts")).alias(
            "span_ms"
        ),
        has_multiple_values("payload").alias("payloads_differ"),
        has_multiple_values("queue_name").alias("queues_differ"),
    )
    return summary_df.filter(col("n_deliveries") > 1)


def compute_backlog(messages_df: DataFrame) -> DataFrame:
    """Return enqueue counts, dequeue counts and end-of-minute backlog per queue and minute.

    The running total is computed over one row per minute, regardless of a queue's message volume.
    """
    keys = ["queue_name", "message_id"]
    deduped_df = first_deliveries(
        messages_df.select(*keys, *ARRIVAL_ORDER, "sent_ts"), keys
    )
    events_df = deduped_df.select(
        "queue_name", posexplode(array(least("sent_ts", "received_ts"), "received_ts"))
    )
    minute_start = clock.window_start(col("col"), timedelta(minutes=1)).alias(
        "minute_start"
    )
    counts_df = events_df.groupBy("queue_name", minute_start).agg(
        count_if(col("pos") == 0).alias("n_entered"),
        count_if(col("pos") == 1).alias("n_left"),
    )
    cumulative_window = Window.partitionBy("queue_name").orderBy("minute_start")
    return counts_df.withColumn(
        "n_waiting", F.sum(col("n_entered") - col("n_left")).over(cumulative_window)
    )


def estimate_lag_quantiles(
    messages_df: DataFrame, per_mille: Sequence[int]
) -> DataFrame:
    """Estimate quantiles of send-to-receive latency for each queue, in milliseconds."""
    lag_ms = clock.millis_between(col("sent_ts"), col("received_ts"))
    probabilities = [quantile / 1000 for quantile in per_mille]
    timestamped_df = messages_df.filter(col("sent_ts").isNotNull())
    stats_df = timestamped_df.groupBy("queue_name").agg(
        count("*").alias("n_lags"),
        percentile_approx(lag_ms, probabilities, QUANTILE_ACCURACY).alias("lags"),
    )
    lag_by_quantile = map_from_arrays(lit(list(per_mille)), "lags")
    quantiles_df = stats_df.select(
        "*", explode(lag_by_quantile).alias("per_mille", "lag_ms")
    )
    return quantiles_df.select("queue_name", "per_mille", "n_lags", "lag_ms")
