"""Export plans that publish lake data to message queues."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from lakepost.functions import xml
from lakepost.functions.globs import matches_glob
from lakepost.functions.records import record_json
from lakepost.jobs import configured, exporting
from lakepost.jobs.exporting import ExportSpec
from lakepost.plans import tables
from lakepost.schemas import CARD_NULLABLE, SCORE
from lakepost.session import ensure_min_partitions
from lakepost.sources.avro_containers import read_containers
from lakepost.sources.datasets import SAMPLING_COLUMN
from lakepost.workspace import make_unique_path

SCORE_EXPORT = ExportSpec(
    source_field="transaction_scores",
    target_field="score",
    root_tag="scores",
    shards=16,
    batch_size=50,
    order_by=["summary_id"],
    queue="OUT.SCORES",
)

_MESSAGE_COLUMNS = ("shard", "batch", "n_records", "payload")


def export_data(
    spark: SparkSession, data_dir: str, spec: ExportSpec = SCORE_EXPORT
) -> DataFrame:
    """Export scores as XML batches, sharded and ordered by ID so reruns are deterministic.

    Batching gives much higher queue throughput than sending many small messages. Returns the
    outbox: one row per message, with its shard, batch number within the shard and record count.
    """
    scores = spec.read(spark, tables.dataset(data_dir, "score_summaries"))
    return exporting.export_data(
        scores, spec, tables.new_store(spark, "export")
    ).select(*_MESSAGE_COLUMNS)


def export_data_avro(
    spark: SparkSession, data_dir: str, pattern: str = "scores/dt=*/part-*.avro"
) -> DataFrame:
    """Export scores from Avro files matching a glob pattern and record any unreadable files.

    A truncated file is skipped entirely so it can be exported in full once repaired.
    Records are ordered by file, then by position within the file.
    """
    files = tables.read(spark, data_dir, "score_files")
    read_result = read_containers(
        files.filter(matches_glob(col("file_path"), pattern)), SCORE
    )
    store = tables.new_store(spark, "export-avro")
    with store.transaction("file-check") as txn:
        txn.write(unreadable_files=read_result.unreadable)
    spec = replace(SCORE_EXPORT, order_by=["file_id", "place"])
    return exporting.export_data(read_result.records, spec, store).select(
        *_MESSAGE_COLUMNS
    )


def export_random_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export scores to randomly assigned shards and return record-level lineage.

    Use this for data without a suitable shard key: shards are balanced regardless of content.
    Returns one row per record, with its XML element and position within its message.
    """
    spec = replace(SCORE_EXPORT, order_by=[SAMPLING_COLUMN])
    store = tables.new_store(spark, "export-random")
    scores = spec.read(spark, tables.dataset(data_dir, "score_summaries"), "summary_id")
    return exporting.export_with_lineage(scores, spec, ["summary_id"], store)


def export_records_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send a message containing the lake table's row count.

    Consumers reconcile it against the records they received. No columns are read.
    """
    cards = tables.read(spark, data_dir, "card_transactions")
    outbox = exporting.export_count(
        cards, "OUT.CARDS", tables.new_store(spark, "export-count")
    )
    return outbox.select("n_records", "payload")


def export_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send the end-of-run marker for each export job that sends neither data nor a count.

    The marker signals that the consumer can start processing. Returns each job's message.
    """
    options = tables.read(spark, data_dir, "job_options")
    outbox = configured.send_final_markers(
        options, tables.new_store(spark, "export-final")
    )
    return outbox.select("job_id", "queue_name", "payload")


def export_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full export: the score batches, then the record count, then the final marker.

    Each is committed separately and identified by ``phase``, so consumers never see the count or
    marker before the data, even after a restart.
    """
    scores = SCORE_EXPORT.read(spark, tables.dataset(data_dir, "score_summaries"))
    outbox = exporting.export_run(
        scores, SCORE_EXPORT, tables.new_store(spark, "export-run")
    )
    return outbox.select("phase", *_MESSAGE_COLUMNS)


def export_first_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each score batch truncated at its first line break.

    This matches what single-line consumers read. ``n_whole`` and ``was_cut`` report the data loss;
    :func:`export_single_line` supports the same consumers without dropping records.
    """
    spec = replace(SCORE_EXPORT, line_breaks="cut")
    scores = spec.read(spark, tables.dataset(data_dir, "score_summaries"))
    outbox = exporting.export_data(scores, spec, tables.new_store(spark, "export"))
    return outbox.select("shard", "batch", "n_records", "n_whole", "was_cut", "payload")


def export_single_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each score batch in full on a single line, replacing line breaks with spaces."""
    return export_data(spark, data_dir, replace(SCORE_EXPORT, line_breaks="space"))


def export_card_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each transaction's requested amount, using the field name as the XML tag.

    Demonstrates exporting a nullable numeric field from a wide table, reading only two columns.
    """
    spec = ExportSpec(
        source_field="reqamt",
        root_tag="amounts",
        shards=64,
        batch_size=20,
        order_by=["utrnno", "reqamt", SAMPLING_COLUMN],
        queue="OUT.CARDS",
    )
    cards = spec.read(spark, tables.dataset(data_dir, "card_transactions"))
    return exporting.export_data(cards, spec, tables.new_store(spark, "export")).select(
        *_MESSAGE_COLUMNS
    )


def export_binary_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export XML message bodies, mapping each byte to the character with that code point.

    Consumers can recover the original bytes, except for commas, without knowing the encoding.
    """
    spec = ExportSpec(
        source_field="body",
        root_tag="bodies",
        shards=16,
        batch_size=20,
        order_by=["message_no"],
        queue="OUT.BODIES",
    )
    bodies = spec.read(spark, tables.dataset(data_dir, "xml_messages"))
    return exporting.export_data(
        bodies, spec, tables.new_store(spark, "export")
    ).select(*_MESSAGE_COLUMNS)


def export_keyed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export transaction numbers in chronological order, batched by terminal.

    Consumers can process each terminal independently. Hot keys are still split across tasks.
    """
    spec = ExportSpec(
        source_field="utrnno",
        target_field="txn",
        root_tag="txns",
        shards=1,
        batch_size=50,
        order_by=["switch_date", "switch_time", "utrnno", SAMPLING_COLUMN],
        queue="OUT.CARDS",
    )
    cards = spec.read(spark, tables.dataset(data_dir, "card_transactions"), "atmid")
    keyed_cards = cards.withColumn("batch_key", coalesce("atmid", lit("")))
    outbox = exporting.export_data(
        keyed_cards, spec, tables.new_store(spark, "export"), ["batch_key"]
    )
    return outbox.select("batch_key", "batch", "n_records", "payload")


def export_size_capped(
    spark: SparkSession, data_dir: str, max_bytes: int = 4096
) -> DataFrame:
    """Export score batches within the queue's message size limit, quarantining oversized records.

    The broker rejects messages over its limit, which would fail the run. Returns all batches with
    their sizes; those flagged ``oversize`` are excluded from the outbox.
    """
    scores = SCORE_EXPORT.read(spark, tables.dataset(data_dir, "score_summaries"))
    store = tables.new_store(spark, "export")
    batches = exporting.export_size_capped(scores, SCORE_EXPORT, max_bytes, store)
    return batches.select(
        "shard", "batch", "n_records", "n_bytes", "oversize", "payload"
    )


def export_daily_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export incrementally in two runs: all days except the latest, then the remainder.

    The store tracks completed days, so a growing table does not need a full re-export. Scores with
    a null timestamp are assigned to the day ``undated``. Returns the outbox after both runs.
    """
    run_day = coalesce(col("scored_ts").cast("date").cast("string"), lit("undated"))
    validated_scores = tables.dataset(data_dir, "score_summaries").read_checked(spark)
    scores = validated_scores.withColumn("run_day", run_day)
    latest_day = scores.agg(F.max("run_day")).first()[0]
    store = tables.new_store(spark, "export-days")
    exporting.export_new_days(
        scores.filter(col("run_day") < lit(latest_day)), SCORE_EXPORT, store
    )
    return exporting.export_new_days(scores, SCORE_EXPORT, store).select(
        "run_day", *_MESSAGE_COLUMNS
    )


def run_export_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all configured export jobs and report each job's output or rejection.

    An invalid job configuration is reported rather than raised so it cannot block other jobs.
    """
    table_names = ("score_summaries", "card_transactions", "card_archive")
    sources = configured.ExportSources(
        tables={name: tables.dataset(data_dir, name) for name in table_names},
        files=tables.read(spark, data_dir, "score_files"),
        file_schema=SCORE,
    )
    options = tables.read(spark, data_dir, "job_options")
    return configured.run_exports(
        options, sources, make_unique_path(spark, "export-jobs")
    )


def replay_lake_to_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every stored card record as a canonical JSON message.

    Use this to backfill a queue or feed another lake. Importing a message reproduces its source row.
    """
    cards = tables.read_with_draw(spark, data_dir, "card_transactions")
    key_columns = ["utrnno", "utrnno_mq", SAMPLING_COLUMN]
    messages = cards.select(*key_columns, record_json(CARD_NULLABLE).alias("payload"))
    store = tables.new_store(spark, "replay-lake")
    outbox = exporting.send(
        store, "replay", "OUT.REPLAY", lambda: messages, key_columns
    )
    return outbox.select("utrnno", "utrnno_mq", "payload")


def record_to_xml(
    spark: SparkSession, data_dir: str, root_tag: str = "transaction"
) -> DataFrame:
    """Render each card record as an XML document with one element per field.

    Intended for consumers that need complete records. Commas and line breaks are preserved.
    """
    cards = ensure_min_partitions(tables.read(spark, data_dir, "card_transactions"))
    return cards.select(
        "utrnno", "utrnno_mq", xml.record(cards.schema, root_tag).alias("xml_text")
    )


def nested_to_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each scoring record, including nested structs and arrays, as an XML document.

    Structs become nested elements and arrays become repeated elements.
    """
    details = tables.read(spark, data_dir, "score_details")
    return details.select(
        "detail_id", xml.record(details.schema, "detail").alias("xml_text")
    )
