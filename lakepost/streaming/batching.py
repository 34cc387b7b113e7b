"""Continuous exports that emit each batch as soon as it is full and buffer the remainder."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    element_at,
    greatest,
    inline,
    lit,
    size,
    when,
)

from lakepost.functions import clock
from lakepost.jobs.exporting import SHARD_KEY, ExportSpec
from lakepost.jobs.intake import ImportSpec
from lakepost.operators.batching import assign_batches, collect_batches
from lakepost.schemas.records import get_message_field_name
from lakepost.session import ensure_min_partitions
from lakepost.sinks.outbox import with_destination_and_id
from lakepost.sinks.store import Store, Transaction
from lakepost.sources.queues import ARRIVAL_ORDER
from lakepost.streaming.job import StreamJob
from lakepost.workspace import materialized

OPEN_BATCHES = "open_batches"


class BatchingJob(StreamJob):
    """Base class for jobs that build export batches across micro-batches.

    The state has one row per key, with the next batch number and the buffered ``items`` of a
    partial batch. It is stored in a table because Spark's keyed state would send all rows for a key
    through a single task.
    """

    def __init__(self, store: Store, export: ExportSpec, keys: Sequence[str]):
        super().__init__(store)
        self.export, self.keys = export, list(keys)

    def advance(
        self, records_df: DataFrame, is_closed: Column, txn: Transaction
    ) -> None:
        """Emit full batches. Keys matching ``is_closed`` are flushed and evicted from the state."""
        state_df = self.state(OPEN_BATCHES)
        should_emit = (size("items") == self.export.batch_size) | is_closed
        with materialized(self._batches(records_df, state_df)) as batches_df:
            progress_df = batches_df.select(
                *self.keys,
                (col("batch") + should_emit.cast("int")).alias("next_batch"),
                when(~should_emit, col("items")).alias("items"),
            )
            if state_df is not None:
                progress_df = progress_df.unionByName(
                    state_df.drop("items"), allowMissingColumns=True
                )
            next_state_df = progress_df.groupBy(*self.keys).agg(
                F.max("next_batch").alias("next_batch"),
                any_value("items", ignoreNulls=True).alias("items"),
            )
            self._write(
                txn, batches_df.filter(should_emit), next_state_df.filter(~is_closed)
            )

    def flush(self) -> None:
        state_df = self.state(OPEN_BATCHES)
        if state_df is None:
            return
        has_items = col("items").isNotNull()
        state_updates = {
            "next_batch": col("next_batch") + has_items.cast("int"),
            "items": lit(None).cast(state_df.schema["items"].dataType),
        }
        with self.store.transaction(self.store.next_label("flush")) as txn:
            partial_batches_df = state_df.filter(has_items).withColumnRenamed(
                "next_batch", "batch"
            )
            self._write(txn, partial_batches_df, state_df.withColumns(state_updates))

    def _batches(self, records_df: DataFrame, state_df: DataFrame | None) -> DataFrame:
        """Group buffered and new items into batches, continuing each key's batch numbering."""
        order_cols = self.export.order_by
        items_df = self.export.render(records_df).select(
            *self.keys, *order_cols, "element"
        )
        if state_df is not None:
            items_df = items_df.unionByName(
                state_df.select(*self.keys, inline("items")).drop("ordinal")
            )
        assigned_df = assign_batches(
            items_df, self.keys, order_cols, self.export.batch_size
        )
        batches_df = collect_batches(assigned_df, self.keys, *order_cols)
        if state_df is None:
            return batches_df
        batch_number = (col("batch") + coalesce("next_batch", lit(0))).alias("batch")
        joined_df = batches_df.join(state_df.drop("items"), self.keys, "left")
        return joined_df.select(*self.keys, batch_number, "items")

    def _write(
        self, txn: Transaction, ready_df: DataFrame, next_state_df: DataFrame
    ) -> None:
        items = col("items")
        id_col = self.export.order_by[-1]
        batches_df = ready_df.select(
            *self.keys,
            "batch",
            element_at(items, 1)[id_col].alias(f"first_{id_col}"),
            element_at(items, -1)[id_col].alias(f"last_{id_col}"),
            items,
        )
        messages_df = self.export.messages(batches_df)
        outbox_df = with_destination_and_id(
            messages_df, self.export.queue, txn, [*self.keys, "batch"]
        )
        txn.write(outbox=outbox_df, open_batches=next_state_df)
        txn.replace(OPEN_BATCHES)


class ContinuousExport(BatchingJob):
    """Exports a stream of records, which must arrive in the export spec's sort order."""

    def __init__(self, store: Store, export: ExportSpec):
        super().__init__(store, export, SHARD_KEY)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        required_cols = dict.fromkeys(
            [*self.keys, *self.export.order_by, self.export.source_field]
        )
        return self.export.sharded(stream_df).select(*required_cols)

    def process(self, batch_df: DataFrame, txn: Transaction) -> None:
        with materialized(batch_df) as records_df:
            self.advance(records_df, lit(False), txn)


class ForwardingJob(BatchingJob):
    """Combines import and export to forward one field of each accepted delivery in XML batches.

    Batches are built per queue and ``received_ts`` window, in arrival order; the export's sharding
    and sort order are ignored. A window's final partial batch is emitted once any later delivery
    shows that the window has closed, so the state holds at most one window per queue. Time is
    monotonic: a delivery that predates an earlier micro-batch is assigned to the open window.
    """

    def __init__(
        self, store: Store, spec: ImportSpec, export: ExportSpec, window_size: timedelta
    ):
        export.check_columns(spec.schema.columns)
        self.spec, self.width = spec, window_size
        self.field_name = get_message_field_name(
            spec.schema.struct[export.source_field]
        )
        tag = export.target_field or self.field_name
        ordered_export = replace(export, target_field=tag, order_by=ARRIVAL_ORDER)
        super().__init__(store, ordered_export, ["queue_name", "window_start"])

    def process(self, batch_df: DataFrame, txn: Transaction) -> None:
        saved_watermark = self.store.noted("now")
        effective_ts = greatest(
            "received_ts",
            clock.timestamp_literal(
                saved_watermark and datetime.fromisoformat(saved_watermark)
            ),
        )
        window_start = clock.window_start(effective_ts, self.width).alias(
            "window_start"
        )
        with self.spec.intake(
            ensure_min_partitions(batch_df), only=[self.field_name]
        ) as intake:
            txn.write(quarantine=intake.quarantined())
            watermark = intake.deliveries.agg(F.max(effective_ts)).first()[0]
            txn.note["now"] = watermark.isoformat() if watermark else saved_watermark
            is_closed = col("window_start") + self.width <= clock.timestamp_literal(
                watermark
            )
            records_df = intake.kept("queue_name", window_start, *ARRIVAL_ORDER)
            self.advance(records_df, coalesce(is_closed, lit(False)), txn)
