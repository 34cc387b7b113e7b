"""Streaming jobs that filter out duplicate deliveries or those past the allowed lateness.

Both jobs require their input in arrival order.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, struct, when

from lakepost.functions import clock
from lakepost.operators.lateness import DROPPED, LATE, ON_TIME, with_timeliness
from lakepost.sinks.store import TableOutput, Store, Transaction
from lakepost.sources.queues import ARRIVAL_ORDER, message_time
from lakepost.streaming.job import StreamJob
from lakepost.workspace import materialized


class RedeliveryFilter(StreamJob):
    """Deduplicates messages, appending the first delivery of each to ``first_deliveries``.

    Seen IDs are kept in Spark's RocksDB state store, so a redelivery is detected however late it
    arrives, without scanning earlier output. ``dropDuplicates`` is only used to find new IDs,
    because it keeps an arbitrary delivery within a micro-batch rather than the first.
    """

    has_keyed_state = True

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        new_ids_df = stream_df.select("message_id").dropDuplicates()
        return stream_df.unionByName(new_ids_df, allowMissingColumns=True)

    def process(self, batch_df: DataFrame, txn: Transaction) -> None:
        is_new_id = col("delivery_id").isNull()
        other_cols = [
            name
            for name in batch_df.columns
            if name not in ("message_id", *ARRIVAL_ORDER)
        ]
        first_delivery = F.min(
            when(~is_new_id, struct(*ARRIVAL_ORDER, *other_cols))
        ).alias("first")
        messages_df = batch_df.groupBy("message_id").agg(
            first_delivery, F.max(is_new_id).alias("is_new")
        )
        txn.write(
            first_deliveries=messages_df.filter("is_new").select(
                "message_id", "first.*"
            )
        )


class LateDeliveryRouter(StreamJob):
    """Routes deliveries to ``accepted``, partitioned by window, or to ``dropped`` if too late."""

    def __init__(
        self, store: Store, window_size: timedelta, allowed_lateness: timedelta
    ):
        super().__init__(store)
        self.width = window_size
        self.allowed_lateness = allowed_lateness

    def process(self, batch_df: DataFrame, txn: Transaction) -> None:
        saved_watermark = self.store.noted("watermark")
        watermark = saved_watermark and datetime.fromisoformat(saved_watermark)
        with materialized(batch_df) as deliveries_df:
            max_event_time = greatest(
                F.max(message_time()), clock.timestamp_literal(watermark)
            )
            next_watermark = deliveries_df.agg(max_event_time).first()[0]
            txn.note["watermark"] = next_watermark and next_watermark.isoformat()
            classified_df = with_timeliness(
                deliveries_df, self.width, self.allowed_lateness, watermark
            )
            is_dropped = col("timeliness") == DROPPED
            txn.write(
                accepted=TableOutput(
                    classified_df.filter(~is_dropped), ["window_start"]
                ),
                dropped=classified_df.filter(is_dropped),
            )

    def counts(self) -> DataFrame:
        """Count the on-time, late but accepted, and dropped deliveries per window."""
        deliveries_df = self.store.read("accepted").unionByName(
            self.store.read("dropped")
        )
        statuses = (ON_TIME, LATE, DROPPED)
        counts = (
            count_if(col("timeliness") == status).alias(f"n_{status}")
            for status in statuses
        )
        return deliveries_df.groupBy("window_start").agg(*counts)
