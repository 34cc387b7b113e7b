"""Batch imports of already queued deliveries into the ``records`` and ``quarantine`` tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from lakepost.errors import require_positive
from lakepost.jobs.intake import (
    LEDGER,
    QUARANTINE,
    RECORDS,
    ImportSpec,
    is_kept,
    is_rejected,
)
from lakepost.operators import xml_decoding
from lakepost.operators.decoding import WRONG_TYPE
from lakepost.operators.ordered import count_before, with_running_aggregates
from lakepost.operators.repair import decode_with_repairs
from lakepost.session import is_small_input, ensure_min_partitions
from lakepost.sinks.store import Store, get_partition_paths
from lakepost.sources import queues
from lakepost.workspace import materialized

DEFAULT_LIMIT = 1000


def import_all(messages: DataFrame, spec: ImportSpec, store: Store) -> DataFrame:
    """Idempotently import all deliveries as one dataset and return the stored records."""
    if not store.is_done("import"):
        with (
            store.transaction("import") as txn,
            spec.intake(ensure_min_partitions(messages)) as intake,
        ):
            records = spec.output(intake.kept("delivery_id"))
            txn.write(records=records, quarantine=intake.quarantined())
    return store.read(RECORDS)


def import_next(
    messages: DataFrame, spec: ImportSpec, store: Store, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Import the next ``limit`` deliveries after the last committed position.

    The position is committed atomically with the records, so no delivery is duplicated or skipped.
    Returns the ledger of all runs: each consumed delivery with its run number and outcome.
    """
    run_no = store.noted("run_no", 0) + 1
    checkpoint = store.noted("position")
    batch, position = queues.take(
        messages, limit, after=checkpoint and queues.Position(*checkpoint)
    )
    batch = ensure_min_partitions(batch).withColumn("run_no", lit(run_no))
    with store.transaction(f"run-{run_no}") as txn, spec.intake(batch) as intake:
        if is_small_input(store.spark, limit):
            # Coalesce a small run into one output file, regardless of how many tasks decoded it.
            intake = replace(intake, deliveries=intake.deliveries.coalesce(1))
        txn.write(
            records=spec.output(intake.kept("delivery_id", "run_no")),
            quarantine=intake.quarantined(),
            ledger=intake.deliveries.select("delivery_id", "run_no", "outcome"),
        )
        txn.note.update(run_no=run_no, position=position)
    return store.read(LEDGER)


def import_backlog(
    messages: DataFrame, spec: ImportSpec, store: Store, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Import all queues in one pass, assigning the run numbers that incremental imports would use.

    Returns one row per queue and run.
    """
    require_positive(limit=limit)
    if not store.is_done("backlog"):
        indexed = with_running_aggregates(
            messages, ["queue_name"], queues.ARRIVAL_ORDER, place=count_before()
        )
        with_run_no = indexed.withColumn("run_no", expr(f"place div {limit} + 1"))
        with store.transaction("backlog") as txn, spec.intake(with_run_no) as intake:
            txn.write(
                records=spec.output(intake.kept("delivery_id", "queue_name", "run_no")),
                quarantine=intake.quarantined().drop("place"),
                ledger=intake.deliveries.groupBy("queue_name", "run_no").agg(
                    count("*").alias("n_read"),
                    count_if(is_kept()).alias("n_kept"),
                    min_by("delivery_id", "place").alias("first_delivery_id"),
                    max_by("delivery_id", "place").alias("last_delivery_id"),
                ),
            )
    return store.read(LEDGER)


def import_valid_queues(
    messages: DataFrame, spec: ImportSpec, store: Store
) -> DataFrame:
    """Import each queue atomically: a single rejected delivery fails its entire queue.

    Returns each queue's status and its first rejected delivery, if any.
    """
    if not store.is_done("import"):
        first_bad_id = F.min(when(is_rejected(), struct(*queues.ARRIVAL_ORDER)))[
            "delivery_id"
        ]
        with (
            store.transaction("import") as txn,
            spec.intake(ensure_min_partitions(messages)) as intake,
        ):
            queue_statuses = intake.deliveries.groupBy("queue_name").agg(
                when(first_bad_id.isNull(), "committed")
                .otherwise("failed")
                .alias("status"),
                count("*").alias("n_messages"),
                when(first_bad_id.isNull(), count_if(is_kept()))
                .otherwise(0)
                .alias("n_stored"),
                first_bad_id.alias("first_bad_id"),
            )
            txn.write(ledger=queue_statuses)
            valid_queues = txn.written(LEDGER).filter(col("status") == "committed")
            valid_records = intake.kept("queue_name", "delivery_id")
            txn.write(
                records=spec.output(
                    valid_records.join(valid_queues, "queue_name", "left_semi")
                )
            )
    return store.read(LEDGER)


def import_to_destinations(
    messages: DataFrame,
    spec: ImportSpec,
    partition_exprs: Mapping[str, Column],
    store: Store,
) -> DataFrame:
    """Import records into partitions derived from their fields and return the stored records.

    ``partition_exprs`` maps each partition column to an expression that must never be null. A run
    overwrites only the partitions it has records for. Each partition directory then contains only
    its current files, so it can be read directly or passed downstream as is.
    """
    partition_columns = list(partition_exprs)
    label = store.next_label("run")
    with (
        store.transaction(label) as txn,
        spec.intake(ensure_min_partitions(messages)) as intake,
    ):
        records = intake.kept("delivery_id").withColumns(dict(partition_exprs))
        txn.write(
            records=spec.output(records, partition_columns),
            quarantine=intake.newly_quarantined(store),
        )
        if store.has_table(RECORDS):
            txn.replace(RECORDS, get_partition_paths(records, partition_columns))
    return store.read(RECORDS)


def import_xml(
    messages: DataFrame, spec: ImportSpec, root_tag: str, store: Store
) -> DataFrame:
    """Import messages whose bodies are XML bytes and return the stored records."""
    if not store.is_done("import"):
        classified = spec.triage(
            xml_decoding.decode(ensure_min_partitions(messages), spec.schema, root_tag)
        )
        lineage_columns = [
            name for name in messages.columns if name not in ("charset_name", "body")
        ]
        with store.transaction("import") as txn, classified.held("body") as intake:
            txn.write(
                records=spec.output(intake.kept(*lineage_columns)),
                quarantine=intake.quarantined(),
            )
    return store.read(RECORDS)


def quarantine_rejects(
    messages: DataFrame, spec: ImportSpec, store: Store
) -> DataFrame:
    """Quarantine the deliveries that an import would reject, without writing anything else."""
    if not store.is_done("quarantine"):
        with store.transaction("quarantine") as txn:
            txn.write(
                quarantine=spec.screen(
                    ensure_min_partitions(messages), only=()
                ).quarantined()
            )
    return store.read(QUARANTINE)


def replay_quarantine(spec: ImportSpec, store: Store) -> DataFrame:
    """Repair quarantined deliveries where possible and move them to the ``recovered`` table.

    All other deliveries remain in quarantine unchanged. Returns the recovered records.
    """
    label = store.next_label("replay")
    quarantine = store.read(QUARANTINE)
    repairable = quarantine.filter(col("reason") == WRONG_TYPE).select(
        "delivery_id", "payload"
    )
    repaired = spec.triage(decode_with_repairs(repairable, spec.schema))
    with (
        store.transaction(label) as txn,
        materialized(repaired.kept("delivery_id", "n_repaired")) as recovered,
    ):
        remaining = quarantine.join(recovered, "delivery_id", "left_anti")
        txn.write(recovered=spec.output(recovered), quarantine=remaining)
        txn.replace(QUARANTINE)
    return store.written_by("recovered", label)
