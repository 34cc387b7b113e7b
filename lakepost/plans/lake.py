"""Plans for scanning, maintaining and validating lake tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from lakepost.functions.globs import matches_glob
from lakepost.functions.records import record_text
from lakepost.jobs import scanning
from lakepost.jobs.lake import TransactionTable
from lakepost.operators import completeness
from lakepost.plans import tables
from lakepost.plans.imports import CARD_IMPORT
from lakepost.schemas import CARD_NULLABLE, CARD_REQUIRED, SCORE
from lakepost.session import ensure_min_partitions
from lakepost.sinks.shards import write_shards
from lakepost.sources.avro_containers import inspect_containers


def scan_declared_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the wide lake table with the non-nullable schema and quarantine invalid rows.

    The result is compatible with readers of the older schema. Incompatible files are rejected.
    """
    path = tables.dataset(data_dir, "card_transactions").path
    return scanning.scan_valid_records(
        path, CARD_REQUIRED, tables.new_store(spark, "scan")
    )


def scan_file_pattern(
    spark: SparkSession, data_dir: str, pattern: str = "scores/dt=2024-03-{1?,2[0-7]}/*"
) -> DataFrame:
    """Count the records in each Avro file matching a glob to detect empty or truncated files.

    Run this before an export, since exports skip unreadable files.
    """
    files = tables.read(spark, data_dir, "score_files")
    return inspect_containers(files.filter(matches_glob(col("file_path"), pattern)))


def scan_mixed_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the union of the archive and the lake table using the wide schema.

    Readers then only need one schema. Fields missing from the archive are null, and ``origin``
    identifies each row's source table.
    """
    paths = {
        name: tables.dataset(data_dir, name).path
        for name in ("card_archive", "card_transactions")
    }
    unified = scanning.merge_schema_versions(
        paths, CARD_NULLABLE, tables.new_store(spark, "unify")
    )
    return _select_card_summary(unified, col("origin"))


def migrate_avro_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a directory tree of small Avro score files to one Parquet table for faster reads.

    Files are identified by content rather than name. Complete blocks are recovered from truncated
    files and flagged as ``salvaged``. Any file that could not be fully read is reported.
    """
    files = tables.read(spark, data_dir, "score_files")
    return scanning.migrate_containers(files, SCORE, tables.new_store(spark, "migrate"))


def write_labelled_shards(
    spark: SparkSession,
    data_dir: str,
    shards: int = 32,
    prefix: str = "cards",
    suffix: str = ".parquet",
) -> DataFrame:
    """Write the archive as labelled shards and return the shard manifest.

    It lists each shard's count and key range, even if empty, so consumers can verify completeness.
    """
    archive = tables.read(spark, data_dir, "card_archive")
    store = tables.new_store(spark, "shards")
    return write_shards(archive, "utrnno", shards, prefix, suffix, store)


def merge_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the queued records into a copy of the lake table, and return the merged table.

    A newer version replaces all stored rows for its transaction. ``outcome`` indicates whether a
    row was inserted, updated or left unchanged.
    """
    lake = _copy_lake(spark, data_dir)
    lake.merge(tables.read(spark, data_dir, "queue_messages"))
    merged = lake.read().replace("loaded", "unchanged", subset="last_change")
    return _select_card_summary(merged, col("last_change").alias("outcome"))


def append_new_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new record versions to a copy of the lake table and return the appended rows.

    The table retains every version, while replays and redeliveries are deduplicated.
    """
    new_versions = _copy_lake(spark, data_dir).append_new(
        tables.read(spark, data_dir, "queue_messages")
    )
    return new_versions.select(
        "utrnno", "utrnno_mq", "delivery_id", "hpan", "reqamt", "reversal"
    )


def compact_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lake table by business date and drop exact duplicates.

    Frequent imports leave many small files, which are slow to read. Returns each date's files and
    its row counts before and after compaction.
    """
    lake = TransactionTable(tables.new_store(spark, "lake"), CARD_IMPORT)
    return lake.compact(tables.read(spark, data_dir, "card_transactions"))


def reconcile_queue_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each queued record matches, differs from or is missing from the lake.

    Distinguishes harmless duplicates from conflicts, where the same version has different content.
    """
    queued = CARD_IMPORT.screen(
        ensure_min_partitions(tables.read(spark, data_dir, "queue_messages"))
    )
    stored = tables.read(spark, data_dir, "card_transactions")
    return completeness.compare_with_lake(
        queued.kept("delivery_id"), stored, CARD_NULLABLE
    )


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect messages missing from the lake using gaps in each terminal's sequence numbers.

    Returns the first and last number of each gap, so a resend can be requested from the terminal.
    """
    cards = tables.read_with_draw(spark, data_dir, "card_transactions")
    return completeness.find_counter_gaps(cards, "atmid", "seqno")


def _copy_lake(spark: SparkSession, data_dir: str) -> TransactionTable:
    lake = TransactionTable(tables.new_store(spark, "lake"), CARD_IMPORT)
    lake.load(tables.read(spark, data_dir, "card_transactions"))
    return lake


def _select_card_summary(cards: DataFrame, label_column: Column) -> DataFrame:
    text_column = record_text(CARD_NULLABLE).alias("record_text")
    return cards.select(
        label_column, "hpan", "utrnno", "utrnno_mq", "reqamt", text_column
    )
