"""Streaming aggregate tables for queue traffic, active terminals and card status.

Each micro-batch is pre-aggregated to one row per key before any shuffle, so hot keys cause no skew,
and is merged into only the affected partitions. The table is the only state. The result does not
depend on arrival order, and late deliveries are never dropped.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    octet_length,
    struct,
    when,
)

from lakepost.functions import clock, sketches
from lakepost.operators.decoding import decode_valid_records
from lakepost.schemas import CARD_NULLABLE
from lakepost.sinks.store import Store, Transaction
from lakepost.sources.queues import message_time
from lakepost.streaming.job import PARTITION_COLUMN, StreamJob, key_partition


class AggregateMonitor(StreamJob):
    """Maintains ``table`` as an incremental aggregate of the whole stream, grouped by ``keys``."""

    table: str
    keys: Sequence[str]

    @abstractmethod
    def summarize(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate a single micro-batch and add the ``part`` partition column."""

    @abstractmethod
    def totals(self) -> list[Column]:
        """Return the expressions that merge the partial aggregates of a key."""

    def process(self, batch_df: DataFrame, txn: Transaction) -> None:
        def merge(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return (
                new_df.unionByName(existing_df)
                .groupBy(*self.keys, PARTITION_COLUMN)
                .agg(*self.totals())
            )

        self.update(txn, self.table, self.summarize(batch_df), merge)

    def read(self) -> DataFrame:
        """Read the table as of the last micro-batch."""
        return self.store.read(self.table).drop(PARTITION_COLUMN)


class QueueTrafficMonitor(AggregateMonitor):
    """Counts messages, redeliveries and bytes per queue and message-time window, partitioned by day."""

    table, keys = "traffic", ("queue_name", "window_start")

    def __init__(self, store: Store, width: timedelta):
        super().__init__(store)
        self.width = width

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "queue_name",
            clock.window_start(message_time(), self.width).alias("window_start"),
            lit(1).alias("n_messages"),
            col("redelivered").cast("int").alias("n_redelivered"),
            coalesce(octet_length("payload"), lit(0)).alias("n_bytes"),
        )

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        return _with_day_partition(batch_df.groupBy(*self.keys).agg(*self.totals()))

    def totals(self) -> list[Column]:
        return [
            F.sum(name).alias(name)
            for name in ("n_messages", "n_redelivered", "n_bytes")
        ]


class ActiveTerminalsMonitor(AggregateMonitor):
    """Estimates the distinct terminal count per ``received_ts`` window, partitioned by day."""

    table, keys = "terminals", ("window_start",)

    def __init__(self, store: Store, width: timedelta):
        super().__init__(store)
        self.width = width

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        window_start = clock.window_start(col("received_ts"), self.width)
        return stream_df.select(window_start.alias("window_start"), "terminal_id")

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        sketch = expr(sketches.distinct("terminal_id")).alias("sketch")
        return _with_day_partition(
            batch_df.groupBy(*self.keys).agg(count("*").alias("n_messages"), sketch)
        )

    def totals(self) -> list[Column]:
        return [
            F.sum("n_messages").alias("n_messages"),
            hll_union_agg("sketch").alias("sketch"),
        ]

    def read(self) -> DataFrame:
        """Return per-window and cumulative estimates of the distinct terminal count.

        HLL sketches are merged cumulatively within each day. Only one sketch per day is merged
        across days.
        """
        windows_df = super().read().withColumn("day", col("window_start").cast("date"))
        prior_days_window = Window.orderBy("day").rowsBetween(
            Window.unboundedPreceding, -1
        )
        merged_sketch = hll_union_agg("sketch")
        daily_df = windows_df.groupBy("day").agg(merged_sketch.alias("sketch"))
        prior_days_df = daily_df.select(
            "day",
            merged_sketch.over(prior_days_window).alias("before"),
            count("*").over(prior_days_window).alias("n_days"),
        )
        intraday = merged_sketch.over(Window.partitionBy("day").orderBy("window_start"))
        cumulative = when(col("n_days") == 0, intraday).otherwise(
            hll_union(intraday, "before")
        )
        return windows_df.join(prior_days_df, "day").select(
            "window_start",
            "n_messages",
            hll_sketch_estimate("sketch").alias("n_terminals"),
            hll_sketch_estimate(cumulative).alias("n_terminals_so_far"),
        )


class CardStatusMonitor(AggregateMonitor):
    """Tracks the latest status change per card, ordered by message time and then ``delivery_id``."""

    table, keys = "card_status", ("plastic_id",)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Pre-filter to avoid parsing: a status change contains a literal "CARD" or a Unicode escape.
        payload = col("payload")
        candidates_df = stream_df.filter(
            payload.contains('"CARD"') | payload.contains("\\u")
        )
        timestamped_df = candidates_df.select(
            message_time().alias("changed_ts"), "delivery_id", payload
        )
        fields = ["TRANS_CLASS", "PLASTIC_ID", "CD_CAPT_OLD", "CD_CAPT_NEW"]
        return decode_valid_records(timestamped_df, CARD_NULLABLE, only=fields).filter(
            "trans_class = 'CARD' AND plastic_id IS NOT NULL AND cd_capt_new IS NOT NULL"
        )

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(*self.keys, key_partition(*self.keys)).agg(
            *self.totals()
        )

    def totals(self) -> list[Column]:
        columns = ("changed_ts", "delivery_id", "cd_capt_old", "cd_capt_new")
        return [F.max(struct(*columns))[name].alias(name) for name in columns]


def _with_day_partition(windows_df: DataFrame) -> DataFrame:
    start_micros = clock.to_micros(col("window_start"))
    return windows_df.withColumn(
        PARTITION_COLUMN,
        clock.floor_div(start_micros, clock.duration_to_micros(timedelta(days=1))),
    )
