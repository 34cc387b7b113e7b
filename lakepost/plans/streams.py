"""Streaming jobs that each run until all available input has been processed."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from lakepost.brokers.credentials import Connection
from lakepost.brokers.endpoints import Endpoint
from lakepost.jobs import exporting
from lakepost.jobs.exchange import relay_outbox
from lakepost.jobs.exporting import ExportSpec
from lakepost.plans import tables
from lakepost.plans.audits import SCORE_BATCH_GRAMMAR
from lakepost.plans.exports import SCORE_EXPORT
from lakepost.plans.imports import CARD_IMPORT
from lakepost.sinks.outbox import OUTBOX_TABLE
from lakepost.sources.queues import stream_path
from lakepost.streaming.batching import ForwardingJob, ContinuousExport
from lakepost.streaming.deliveries import LateDeliveryRouter, RedeliveryFilter
from lakepost.streaming.imports import LedgerImport
from lakepost.streaming.monitors import (
    ActiveTerminalsMonitor,
    CardStatusMonitor,
    QueueTrafficMonitor,
)
from lakepost.streaming.run_completion import RUNS_TABLE, RunCompletionTracker
from lakepost.streaming.score_latency import ScoreLatencyTracker, side_by_side
from lakepost.workspace import make_unique_path

QUARTER_HOUR = timedelta(minutes=15)


def stream_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a batch whenever a shard has ten scores, buffering the rest until more arrive.

    This exports scores soon after they are produced, without waiting for a nightly run. Returns
    the sent messages, each with the IDs of its first and last record.
    """
    store = tables.new_store(spark, "stream-batches")
    job = ContinuousExport(store, replace(SCORE_EXPORT, batch_size=10))
    job.drain(tables.read_ordered_stream(spark, data_dir, "score_summaries"))
    outbox_df = store.read(OUTBOX_TABLE)
    return outbox_df.select(
        "shard", "batch", "first_summary_id", "last_summary_id", "payload"
    )


def stream_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward each inbound message's place name in XML batches, per queue and 15-minute window.

    Records bypass the data lake. A partial batch is flushed when its window closes, so records
    on a low-traffic queue are not delayed.
    """
    export_spec = ExportSpec(
        source_field="address_name",
        target_field="place",
        root_tag="places",
        shards=1,
        batch_size=50,
        queue="OUT.PLACES",
    )
    job = ForwardingJob(
        tables.new_store(spark, "bridge"), CARD_IMPORT, export_spec, QUARTER_HOUR
    )
    job.drain(tables.read_ordered_stream(spark, data_dir, "queue_messages"))
    job.flush()
    outbox_df = job.store.read(OUTBOX_TABLE)
    return outbox_df.select(
        "queue_name", "window_start", "batch", "n_records", "payload"
    )


def stream_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain message, redelivery and byte counts per queue and 50-second window.

    Malformed and late deliveries are included, so the metrics reflect the actual load.
    """
    job = QueueTrafficMonitor(tables.new_store(spark, "traffic"), timedelta(seconds=50))
    job.drain(tables.stream(spark, data_dir, "queue_messages"))
    return job.read()


def stream_active_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active terminals per 15-minute window and cumulatively.

    A drop in the per-window count reveals inactive producers even when traffic looks normal.
    """
    job = ActiveTerminalsMonitor(tables.new_store(spark, "terminals"), QUARTER_HOUR)
    job.drain(tables.stream(spark, data_dir, "queue_messages"))
    return job.read()


def stream_upsert_card_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each card's current status, handling late and duplicate updates.

    The latest update is chosen by send time, not arrival time.
    """
    job = CardStatusMonitor(tables.new_store(spark, "card-status"))
    job.drain(tables.stream(spark, data_dir, "queue_messages"))
    status_df = job.read()
    return status_df.select(
        "plastic_id", "cd_capt_old", "cd_capt_new", "changed_ts", "delivery_id"
    )


def stream_allowed_lateness(
    spark: SparkSession, data_dir: str, allowed_lateness: timedelta = timedelta(days=1)
) -> DataFrame:
    """Assign deliveries to 15-minute windows and count the on-time, late and dropped ones.

    Deliveries beyond the allowed lateness are routed separately, so an expired window never changes.
    """
    job = LateDeliveryRouter(
        tables.new_store(spark, "lateness"), QUARTER_HOUR, allowed_lateness
    )
    job.drain(tables.read_ordered_stream(spark, data_dir, "queue_messages"))
    return job.counts()


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages, keeping the first delivery of each.

    The key is the message ID, because the broker also flags some first deliveries as redelivered.
    """
    store = tables.new_store(spark, "redeliveries")
    RedeliveryFilter(store).drain(
        tables.read_ordered_stream(spark, data_dir, "queue_messages")
    )
    deduplicated_df = store.read("first_deliveries")
    return deduplicated_df.select(
        "message_id", "delivery_id", "queue_name", "received_ts", "payload"
    )


def stream_score_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which imported transactions were scored within ten minutes, and their latency.

    Returns one row per accepted delivery with its score count, first score and latency.
    """
    messages_df = tables.stream(spark, data_dir, "queue_messages")
    scores_df = tables.stream(spark, data_dir, "score_summaries")
    job = ScoreLatencyTracker(
        tables.new_store(spark, "score-latency"), CARD_IMPORT, timedelta(minutes=10)
    )
    job.drain(side_by_side(messages_df, scores_df))
    return job.read()


def stream_run_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the message that completes each export run.

    The final marker alone does not prove completion, as it can arrive before the data. Returns one
    row per run, with nulls if the run never reconciles with its declared record count.
    """
    job = RunCompletionTracker(
        tables.new_store(spark, "run-completion"), SCORE_BATCH_GRAMMAR
    )
    job.drain(tables.read_ordered_stream(spark, data_dir, "outbound_messages"))
    return job.store.read(RUNS_TABLE).select(
        "run_id", "completed_id", "completed_ts", "n_after"
    )


def broker_exchange(
    spark: SparkSession,
    data_dir: str,
    inbound: Endpoint | None = None,
    outbound: Endpoint | None = None,
) -> DataFrame:
    """Import from one broker endpoint and export a full score run to another.

    Pass endpoints to use a real broker. By default, the deliveries table acts as the inbound queue
    and a directory as the outbound queue. Returns message and record counts per queue.
    """
    deliveries_path = stream_path(
        spark, tables.dataset(data_dir, "queue_messages").path
    )
    inbound = inbound or Endpoint("parquet", Connection({"path": deliveries_path}))
    outbound = outbound or Endpoint(
        "parquet", Connection({"path": make_unique_path(spark, "outbound")})
    )

    import_job = LedgerImport(tables.new_store(spark, "broker-in"), CARD_IMPORT)
    import_job.drain(inbound.receive(spark))
    export_store = tables.new_store(spark, "broker-out")
    scores_df = tables.read(spark, data_dir, "score_summaries")
    sent_df = exporting.export_run(scores_df, SCORE_EXPORT, export_store)
    relay_outbox(export_store, outbound)

    inbound_counts_df = import_job.ledger("queue_name").select(
        lit("in"), "queue_name", "n_received", "n_kept"
    )
    outbound_counts_df = sent_df.groupBy(lit("out"), "destination").agg(
        count("*"), F.sum("n_records")
    )
    return inbound_counts_df.union(outbound_counts_df).toDF(
        "direction", "queue_name", "n_messages", "n_records"
    )
