"""Audit jobs for pending exports, sent exports and queue deliveries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from lakepost.functions.protocol import BatchGrammar
from lakepost.operators import (
    chains,
    export_checks,
    lateness,
    sent_runs,
    table_profiles,
    traffic,
)
from lakepost.plans import tables
from lakepost.plans.exports import SCORE_EXPORT

SCORE_BATCH_GRAMMAR = BatchGrammar(SCORE_EXPORT.root_tag, SCORE_EXPORT.target_field)


def export_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the score texts an export would modify and the bytes it would send, per product.

    Run this before an export to choose the batch size and how to handle commas and line breaks.
    """
    scores_df = tables.read(spark, data_dir, "score_summaries")
    return export_checks.audit_texts(
        scores_df, "transaction_scores", "score", by="product"
    )


def export_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report scores a single-line export alters, truncates or drops, and store those to resend.

    A single line break drops the rest of its batch, which the receiver cannot detect on its own.
    """
    batched_df = SCORE_EXPORT.place(tables.read(spark, data_dir, "score_summaries"))
    losses_df = export_checks.find_one_line_losses(batched_df, "transaction_scores")
    report_cols = ["summary_id", "shard", "batch", "fate", "received_text"]
    store = tables.new_store(spark, "loss-report")
    with store.transaction("report") as txn:
        needs_resend = col("fate") != "altered"
        original_text = when(needs_resend, col("transaction_scores")).alias(
            "transaction_scores"
        )
        txn.write(report=losses_df.select(*report_cols, original_text))
        resend_df = txn.written("report").filter(needs_resend)
        txn.write(resend=resend_df.select("summary_id", "transaction_scores"))
    return store.read("report").select(*report_cols)


def unpack_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sent batches back into records, recovering complete records from truncated documents.

    Use this to reconstruct exported data when the source rows are no longer available. ``intact``
    indicates whether a record's message was complete.
    """
    outbound_df = tables.read(spark, data_dir, "outbound_messages")
    return sent_runs.unpack_records(
        outbound_df, SCORE_BATCH_GRAMMAR, "transaction_scores"
    )


def reconcile_export_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run matches its declared record count and ends with the final marker.

    Returns each run's totals, with the first failed check reported in ``status``.
    """
    return sent_runs.reconcile_runs(
        tables.read(spark, data_dir, "outbound_messages"), SCORE_BATCH_GRAMMAR
    )


def resent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records sent in multiple messages within the same run.

    If a retry batched them differently (``regrouped``), the receiver cannot detect the duplicates
    by comparing messages.
    """
    return sent_runs.find_resent_records(
        tables.read(spark, data_dir, "outbound_messages"), SCORE_BATCH_GRAMMAR
    )


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the late messages that 30-second windows with no allowed lateness would drop.

    Returns each message with the watermark at its arrival and its lateness, to show how much data
    strict windows would lose.
    """
    messages_df = tables.read(spark, data_dir, "queue_messages")
    store = tables.new_store(spark, "late-messages")
    with store.transaction("late") as txn:
        txn.write(
            late=lateness.find_late_deliveries(messages_df, timedelta(seconds=30))
        )
    late_df = store.read("late")
    return late_df.select(
        "delivery_id", "queue_name", "window_start", "watermark_ts", "late_ms"
    )


def redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List redelivered messages, the time span of their deliveries and whether the copies differ.

    Shows how long IDs must be retained for deduplication, and whether deduplicating loses data.
    """
    return traffic.summarize_redeliveries(
        tables.read(spark, data_dir, "queue_messages")
    )


def queue_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the per-minute depth of each queue.

    A steadily growing depth means the import is falling behind.
    """
    return traffic.compute_backlog(tables.read(spark, data_dir, "queue_messages"))


def delivery_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delivery latency quantiles per queue, to help choose the allowed lateness."""
    messages_df = tables.read(spark, data_dir, "queue_messages")
    return traffic.estimate_lag_quantiles(messages_df, per_mille=[500, 900, 990, 999])


def message_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each message to the root of its correlation chain.

    This lets a chain be replayed as a unit. A chain whose root is missing is marked ``orphaned``.
    """
    return chains.find_roots(tables.read(spark, data_dir, "queue_messages"))


def field_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every card field.

    Shard keys need high cardinality, while partition columns need low cardinality.
    """
    return table_profiles.estimate_cardinalities(
        tables.read(spark, data_dir, "card_transactions")
    )


def hot_batch_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that account for at least 1% of all rows, enough to overload a shard."""
    transactions_df = tables.read(spark, data_dir, "card_transactions")
    return table_profiles.find_hot_keys(
        transactions_df, ["atmid", "hpan", "cardaccidc", "inst_id"], share=0.01
    )
