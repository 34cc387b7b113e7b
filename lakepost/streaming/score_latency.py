"""Match inbound deliveries with the score stream to measure scoring latency."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, sequence

from lakepost.functions import clock
from lakepost.jobs.intake import ImportSpec, is_kept
from lakepost.operators.matching import match_scores
from lakepost.operators.salting import HotKeys
from lakepost.session import ensure_min_partitions
from lakepost.sinks.store import TableOutput, Store, Transaction, get_partition_paths
from lakepost.streaming.job import PARTITION_COLUMN, StreamJob, make_upsert
from lakepost.workspace import materialized

LATENCIES_TABLE = "latencies"
HOUR = timedelta(hours=1)


def side_by_side(messages: DataFrame, scores: DataFrame) -> DataFrame:
    """Union deliveries and scores into the event stream that :class:`ScoreLatencyTracker` reads."""
    delivery_events_df = messages.select(
        lit(False), "delivery_id", lit(None), "received_ts", "payload"
    )
    score_events_df = scores.select(
        lit(True), "summary_id", "utrnno", "scored_ts", lit(None)
    )
    return delivery_events_df.union(score_events_df).toDF(
        "is_score", "event_id", "utrnno", "event_ts", "payload"
    )


class ScoreLatencyTracker(StreamJob):
    """Tracks each delivery's score count within the time limit and the latency of its first score.

    Either side may arrive first, by an unbounded margin, which rules out a watermarked stream-stream
    join. Events and results are partitioned by hour, and each micro-batch rereads only the partitions
    around its own events.
    """

    def __init__(self, store: Store, spec: ImportSpec, max_latency: timedelta):
        super().__init__(store)
        self.spec, self.within = spec, max_latency

    def process(self, batch_df: DataFrame, txn: Transaction) -> None:
        with materialized(self._events(batch_df)) as new_events_df:
            txn.write(
                events=TableOutput(
                    new_events_df.withColumn(PARTITION_COLUMN, _hour_bucket()),
                    [PARTITION_COLUMN],
                )
            )
            matched_df = match_scores(self._with_related(new_events_df), self.within)
            updates_df = matched_df.withColumn(PARTITION_COLUMN, _hour_bucket()).drop(
                "event_ts"
            )
            self.update(txn, LATENCIES_TABLE, updates_df, make_upsert(["delivery_id"]))

    def read(self) -> DataFrame:
        """Return one row per accepted delivery, as of the last micro-batch."""
        return self.store.read(LATENCIES_TABLE).drop(PARTITION_COLUMN)

    def _events(self, batch_df: DataFrame) -> DataFrame:
        """Return scores and accepted deliveries with their transaction number (``utrnno``)."""
        validated_df = self.spec.screen(
            ensure_min_partitions(batch_df), only=["UTRNNO"]
        ).deliveries
        utrnno = coalesce("utrnno", "record.utrnno").alias("utrnno")
        events_df = validated_df.filter(col("is_score") | is_kept())
        return events_df.select("is_score", "event_id", utrnno, "event_ts")

    def _with_related(self, new_events_df: DataFrame) -> DataFrame:
        """Add stored deliveries that may match a new score, and the stored scores any delivery needs."""
        if not self.store.has_table("events"):
            return new_events_df

        def read_stored_events(
            start_offset: timedelta, end_offset: timedelta
        ) -> DataFrame:
            hours = explode(
                sequence(_hour_bucket(start_offset), _hour_bucket(end_offset))
            ).alias(PARTITION_COLUMN)
            return self.store.read(
                "events",
                get_partition_paths(new_events_df.select(hours), [PARTITION_COLUMN]),
            ).drop(PARTITION_COLUMN)

        deliveries_df = read_stored_events(-self.within, timedelta(0)).filter(
            "NOT is_score"
        )
        stored_df = deliveries_df.union(
            read_stored_events(-self.within, HOUR + self.within).filter("is_score")
        )
        affected_keys_df = new_events_df.select("utrnno").distinct()
        related_df = HotKeys(stored_df, "utrnno").join(
            stored_df, affected_keys_df, ["utrnno"], "left_semi"
        )
        return new_events_df.unionByName(related_df)


def _hour_bucket(offset: timedelta = timedelta(0)) -> Column:
    micros = clock.to_micros(col("event_ts")) + clock.duration_to_micros(offset)
    return clock.floor_div(micros, clock.duration_to_micros(HOUR))
