"""Import plans that ingest queue messages into the lake."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    when,
)

from lakepost.functions.records import record_text
from lakepost.jobs import configured, importing
from lakepost.jobs.intake import RECORDS, ImportSpec
from lakepost.plans import tables
from lakepost.schemas import CARD_NULLABLE, CARD_REQUIRED, CARD_TAP, SCORE
from lakepost.sinks.store import Store, sanitize_partition_value
from lakepost.sources.queues import read_stoppable_stream
from lakepost.streaming.imports import LedgerImport, RawImport, WindowImport
from lakepost.streaming.panes import (
    PANE_DELAY,
    ProcessingTimePaneImport,
    EventTimePaneImport,
)
from lakepost.workspace import make_unique_path

CARD_IMPORT = ImportSpec(CARD_NULLABLE, key_field="HPAN")


def import_parquet_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import each queue in event-time panes that close ten minutes after their first record.

    Panes bound both write latency and the number of output files. Returns one row per stored
    record, read back from its pane's Parquet file.
    """
    job = EventTimePaneImport(tables.new_store(spark, "import-panes"), CARD_IMPORT)
    job.drain(tables.read_ordered_stream(spark, data_dir, "queue_messages"))
    job.flush()
    return job.store.read(RECORDS).select(
        "delivery_id", "queue_name", "pane_no", "pane_start", "hpan", "utrnno", "reqamt"
    )


def import_clock_panes(
    spark: SparkSession, data_dir: str, delay: timedelta = PANE_DELAY
) -> DataFrame:
    """Import a stream in processing-time panes that close ``delay`` after their first record.

    The last pane of a bounded stream is flushed at the end of input. On a live stream, the
    :class:`ProcessingTimePaneImport` timer closes it even if the source is idle. Pane assignment
    depends on timing and is nondeterministic.
    """
    job = ProcessingTimePaneImport(
        tables.new_store(spark, "import-clock-panes"), CARD_IMPORT, delay
    )
    job.drain(tables.stream(spark, data_dir, "queue_messages"))
    job.flush()
    return job.store.read(RECORDS).select(
        "delivery_id",
        "queue_name",
        "pane_no",
        "pane_start",
        "arrived_ts",
        "hpan",
        "utrnno",
    )


def import_avro_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import into Avro files by 30-second event-time window and return per-window aggregates.

    Late records are appended to their original window alongside its existing files.
    """
    spec = ImportSpec(CARD_NULLABLE, key_field="HPAN", file_format="avro")
    job = WindowImport(
        tables.new_store(spark, "import-avro-windows"), spec, timedelta(seconds=30)
    )
    job.drain(tables.stream(spark, data_dir, "queue_messages"))
    return (
        job.store.read(RECORDS)
        .groupBy("window_start")
        .agg(
            count("*").alias("n_records"),
            count_distinct("HPAN").alias("n_cards"),
            F.sum(col("REQAMT").cast("decimal(38, 0)")).alias("total_reqamt"),
        )
    )


def import_parquet_windows(
    spark: SparkSession, data_dir: str, width: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Import into Parquet, partitioned by queue and event-time window.

    This enables partition pruning for queries on a queue or time range. Returns one row per
    stored record.
    """
    store = tables.new_store(spark, "import-windows")
    WindowImport(store, CARD_IMPORT, width, per_queue=True).drain(
        tables.stream(spark, data_dir, "queue_messages")
    )
    return store.read(RECORDS).select(
        "delivery_id",
        "queue_name",
        "window_start",
        "hpan",
        "utrnno",
        "reqamt",
        "address_name",
    )


def import_raw_strings(
    spark: SparkSession, data_dir: str, target_field: str = "transaction_scores"
) -> DataFrame:
    """Import each raw payload as the single field of a score record.

    This avoids data loss from schema mismatches, and the messages can be decoded later.
    """
    job = RawImport(tables.new_store(spark, "import-raw"), SCORE, target_field)
    job.drain(tables.stream(spark, data_dir, "queue_messages"))
    return job.store.read(RECORDS)


def import_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop an import after one micro-batch, resume from its checkpoint, and return its ledger.

    The ledger counts stored, dropped and quarantined deliveries per queue and hour, to verify that
    the restart caused no data loss or duplicates.
    """
    stream = read_stoppable_stream(spark, tables.dataset(data_dir, "queue_messages"))
    store_dir = make_unique_path(spark, "import-restart")
    LedgerImport(Store(spark, store_dir), CARD_IMPORT).run_for(stream, timedelta(0))
    restarted_job = LedgerImport(Store(spark, store_dir), CARD_IMPORT)
    restarted_job.drain(stream)
    return restarted_job.ledger("queue_name", "hour_start")


def import_timed_run(
    spark: SparkSession, data_dir: str, minutes: int = 5, batch_bytes: int | None = None
) -> DataFrame:
    """Import in time-limited runs, each resuming from the last, until the source is drained.

    Returns the ledger by run and queue. A run exceeds ``minutes`` by at most the in-flight
    micro-batch, which is sized for the cluster unless ``batch_bytes`` sets a lower limit.
    """
    stream = tables.stream(spark, data_dir, "queue_messages", batch_bytes)
    duration = timedelta(minutes=minutes)
    store_dir = make_unique_path(spark, "import-timed")
    while not (job := LedgerImport(Store(spark, store_dir), CARD_IMPORT)).run_for(
        stream, duration
    ):
        pass
    return job.ledger("run_no", "queue_name")


def import_required_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import only messages that have all 56 required fields and a non-empty key.

    The output contains no nulls. Quarantine entries list each message's missing fields.
    """
    messages = tables.read(spark, data_dir, "queue_messages")
    spec = ImportSpec(CARD_REQUIRED, key_field="HPAN")
    return importing.import_all(
        messages, spec, tables.new_store(spark, "import-required")
    )


def import_any_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import using a schema with double, boolean, enum, array and nested record fields.

    Demonstrates importing with a user-defined schema. Types are not coerced, and the files preserve
    arrays and structs. Returns the stored records with those two fields flattened for readability.
    """
    messages = tables.read(spark, data_dir, "queue_messages")
    spec = ImportSpec(CARD_TAP, key_field="HPAN")
    records = importing.import_all(
        messages, spec, tables.new_store(spark, "import-taps")
    )
    flattened_columns = {
        "rules_text": array_join("rules", ","),
        "device_os": col("device.OS"),
    }
    return records.withColumns(flattened_columns).drop("rules", "device")


def import_avro_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import every decodable message, with no key filter, into one Avro dataset.

    The files embed their schema, so other tools can read them directly. Returns the records read
    back from storage, with all fields concatenated in ``record_text``.
    """
    messages = tables.read(spark, data_dir, "queue_messages")
    spec = ImportSpec(CARD_NULLABLE, key_field=None, file_format="avro")
    records = importing.import_all(
        messages, spec, tables.new_store(spark, "import-avro")
    )
    return records.toDF(*CARD_NULLABLE.columns).select(
        "hpan",
        "utrnno",
        "utrnno_mq",
        "reqamt",
        record_text(CARD_NULLABLE).alias("record_text"),
    )


def import_bounded_runs(
    spark: SparkSession, data_dir: str, limit: int = importing.DEFAULT_LIMIT
) -> DataFrame:
    """Run the import twice with a message limit and return each consumed message's outcome.

    The limit keeps scheduled runs short. The two runs share state only through the store.
    """
    messages = tables.read(spark, data_dir, "queue_messages")
    store_dir = make_unique_path(spark, "import-runs")
    for _ in range(2):
        store = Store(spark, store_dir)
        ledger = importing.import_next(messages, CARD_IMPORT, store, limit)
    return ledger.join(
        store.read(RECORDS).select("delivery_id", "utrnno"), "delivery_id", "left"
    )


def import_drain_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the backlog of all queues in a single pass.

    After an outage, this replaces thousands of bounded runs while assigning the same run numbers
    they would have. Returns each run's counts and its first and last delivery.
    """
    messages = tables.read(spark, data_dir, "queue_messages")
    store = tables.new_store(spark, "import-backlog")
    return importing.import_backlog(messages, CARD_IMPORT, store)


def import_fail_fast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import in strict mode: any undecodable message or null key rejects the entire queue.

    Use this when partial loads are unacceptable. Returns each queue's status and its first
    invalid delivery.
    """
    messages = tables.read(spark, data_dir, "queue_messages")
    store = tables.new_store(spark, "import-strict")
    return importing.import_valid_queues(messages, CARD_IMPORT, store)


def import_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import records partitioned by institution and business date, and summarize each partition.

    Each institution can then be given its own directory. A missing institution defaults to
    ``none`` and a missing date to 0.
    """
    messages = tables.read(spark, data_dir, "queue_messages")
    store = tables.new_store(spark, "import-partitioned")
    institution = when(col("inst_id") != "", col("inst_id")).otherwise("none")
    partition_columns = {
        "institution": sanitize_partition_value(institution),
        "business_date": coalesce("switch_date", lit(0)),
    }
    records = importing.import_to_destinations(
        messages, CARD_IMPORT, partition_columns, store
    )
    group_columns = institution.alias("inst_id"), col("business_date").alias(
        "switch_date"
    )
    return records.groupBy(*group_columns).agg(
        count("*").alias("n_records"),
        F.min("utrnno").alias("min_utrnno"),
        F.max("utrnno").alias("max_utrnno"),
    )


def import_xml_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the card events that arrive as XML bytes.

    They are parsed into the same typed records as JSON messages. Rejects retain their raw bytes.
    """
    messages = tables.read(spark, data_dir, "xml_messages")
    store = tables.new_store(spark, "import-xml")
    fields = (
        "hpan utrnno switch_date inst_id reqamt address_name address_street".split()
    )
    records = importing.import_xml(messages, CARD_IMPORT, "transaction", store)
    return records.select("message_no", "received_ts", *fields)


def run_import_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all configured import jobs and return each job's status and record counts.

    Each job has its own queue, schema, key field, limit, format and output directory.
    """
    return configured.run_imports(
        options=tables.read(spark, data_dir, "job_options"),
        messages=tables.read(spark, data_dir, "queue_messages"),
        schemas={"nullable": CARD_NULLABLE, "required": CARD_REQUIRED},
        folder=make_unique_path(spark, "import-jobs"),
    )
