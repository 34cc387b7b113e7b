"""Streaming imports that buffer records in panes and write each pane when it closes."""

from __future__ import annotations

import math
import time
from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from lakepost.errors import require_positive
from lakepost.functions import clock
from lakepost.jobs.intake import RECORDS, ImportSpec
from lakepost.operators.panes import assign_panes, find_panes
from lakepost.session import ensure_min_partitions
from lakepost.sinks.store import (
    TableOutput,
    Store,
    Transaction,
    sanitize_partition_value,
)
from lakepost.streaming.job import StreamJob

PANE_DELAY = timedelta(minutes=10)

_BUFFERED = "held"
_LAST_PANES_TABLE = "last_panes"


class EventTimePaneImport(StreamJob):
    """Assigns per-queue panes by event time (``received_ts``), so replays produce the same panes.

    Records of open panes are buffered in the ``held`` table. Each pane is written as one file, unless
    it is too large for one task or ``files_per_pane`` requests more. Event time is monotonic: a late
    delivery is treated as received at the high-water mark of the previous micro-batches.
    """

    def __init__(
        self,
        store: Store,
        spec: ImportSpec,
        delay: timedelta = PANE_DELAY,
        files_per_pane: int | None = None,
    ):
        super().__init__(store)
        self.spec = spec
        self.delay = delay
        self.files_per_pane = files_per_pane

    def process(self, batch_df: DataFrame, txn: Transaction) -> None:
        with self.spec.intake(ensure_min_partitions(batch_df)) as intake:
            high_water_mark = lit(self.store.noted("now")).cast("long")
            event_micros = greatest(
                clock.to_micros(col("received_ts")), high_water_mark
            )
            min_micros, max_micros = intake.deliveries.agg(
                F.min(event_micros), F.max(event_micros)
            ).first()
            clock_ts = clock.from_micros(event_micros).alias("clock_ts")
            accepted_df = intake.kept(
                "delivery_id", "queue_name", "received_ts", clock_ts
            )

            keys = ["queue_name"]
            last_panes_df = self.state(_LAST_PANES_TABLE)
            panes_df = find_panes(
                accepted_df,
                keys,
                "clock_ts",
                self.delay,
                last_panes_df,
                origin=min_micros or 0,
            )
            panes_df = (
                panes_df
                if last_panes_df is None
                else panes_df.unionByName(last_panes_df)
            )
            assigned_df = assign_panes(
                accepted_df, panes_df, keys, "clock_ts", self.delay
            )

            closed_until = self._advance_clock(max_micros, txn)
            buffered_df = self._held()
            is_closed = _is_at_or_before("pane_start", closed_until)
            pending_df = (
                assigned_df
                if buffered_df is None
                else assigned_df.unionByName(buffered_df)
            )
            # Only recent rows can be in an open pane; the explicit filter lets older rows skip the join.
            recent_df = assigned_df.filter(~_is_at_or_before("clock_ts", closed_until))
            txn.write(
                records=self._output(pending_df.filter(is_closed)),
                held=recent_df.filter(~is_closed),
                quarantine=intake.quarantined(),
                last_panes=panes_df.groupBy(*keys).agg(
                    F.max("pane_no").alias("pane_no"),
                    F.max("pane_start").alias("pane_start"),
                ),
            )
            txn.replace(_LAST_PANES_TABLE)

    def flush(self) -> None:
        buffered_df = self._held()
        if buffered_df is not None:
            with self.store.transaction(self.store.next_label("flush")) as txn:
                txn.write(records=self._output(buffered_df))
                txn.note.update(closed_until=self.store.noted("now"), holding={})

    def _advance_clock(self, now: int | None, txn: Transaction) -> int | None:
        """Record the micro-batch's max event time and return the start cutoff for closed panes."""
        closed_until = self.store.noted("closed_until")
        if now is not None:
            cutoff = now - clock.duration_to_micros(self.delay)
            closed_until = cutoff if closed_until is None else max(closed_until, cutoff)
            batch_max_times = {**self.store.noted("holding", {}), txn.label: now}
            open_batches = {
                label: max_time
                for label, max_time in batch_max_times.items()
                if max_time > closed_until
            }
            txn.note.update(now=now, closed_until=closed_until, holding=open_batches)
        return closed_until

    def _held(self) -> DataFrame | None:
        """Read the records of open panes. Only micro-batches within the last ``delay`` can have any."""
        closed_until = self.store.noted("closed_until")
        open_batches = self.store.noted("holding")
        if not open_batches:
            return None
        return self.store.written_by(_BUFFERED, *open_batches).filter(
            ~_is_at_or_before("pane_start", closed_until)
        )

    def _output(self, records_df: DataFrame) -> TableOutput:
        with_queue_df = records_df.withColumn(
            "queue", sanitize_partition_value(col("queue_name"))
        )
        output = self.spec.output(with_queue_df.drop("clock_ts"), ["queue", "pane_no"])
        return replace(output, files_per_folder=self.files_per_pane)


class ProcessingTimePaneImport(StreamJob):
    """Imports a live feed one pane at a time, closing panes by processing time even when it is idle.

    Micro-batches only append to the ``held`` table and record their arrival time; the timer only
    records its progress in writing panes. Neither blocks the other, and a pane still closes on
    schedule after a restart. ``now`` returns the current time in epoch seconds.
    """

    def __init__(
        self,
        store: Store,
        spec: ImportSpec,
        delay: timedelta = PANE_DELAY,
        now: Callable[[], float] = time.time,
    ):
        super().__init__(store)
        require_positive(delay_microseconds=clock.duration_to_micros(delay))
        self.spec, self.delay, self.now = spec, delay, now

    def process(self, batch_df: DataFrame, txn: Transaction) -> None:
        arrival_time = self.now()
        with self.spec.intake(ensure_min_partitions(batch_df)) as intake:
            accepted_df = intake.kept(
                "delivery_id",
                "queue_name",
                _epoch_to_timestamp(arrival_time).alias("arrived_ts"),
            )
            txn.write(held=accepted_df, quarantine=intake.quarantined())
            if not self.store.has_table(RECORDS):
                # Create an empty table so it can be read before the first pane closes.
                txn.write(records=self._pane(accepted_df.limit(0), 0, arrival_time))
            if not accepted_df.isEmpty():
                sequence_no = self.store.noted("n_arrivals", 0)
                arrival = {
                    "serial": sequence_no,
                    "label": txn.label,
                    "time": arrival_time,
                }
                txn.note.update(
                    n_arrivals=sequence_no + 1, arrivals=[*self._waiting(), arrival]
                )

    def tick(self) -> None:
        self._close_panes(opened_by=self.now() - self.delay.total_seconds())

    def flush(self) -> None:
        self._close_panes(opened_by=math.inf)

    def _waiting(self) -> list[dict]:
        """Return the arrival metadata of micro-batches not yet written to a pane."""
        n_written = self.store.noted("n_written", 0)
        return [
            arrival
            for arrival in self.store.noted("arrivals", [])
            if arrival["serial"] >= n_written
        ]

    def _close_panes(self, opened_by: float) -> None:
        while (pending := self._waiting()) and (
            pane_start := pending[0]["time"]
        ) <= opened_by:
            pane_end, pane_no = (
                pane_start + self.delay.total_seconds(),
                self.store.noted("n_panes", 0),
            )
            pane_arrivals = list(
                takewhile(lambda arrival: arrival["time"] < pane_end, pending)
            )
            records_df = self.store.written_by(
                _BUFFERED, *(arrival["label"] for arrival in pane_arrivals)
            )
            with self.store.transaction(f"pane-{pane_no}") as txn:
                txn.write(records=self._pane(records_df, pane_no, pane_start))
                txn.note.update(
                    n_panes=pane_no + 1, n_written=pane_arrivals[-1]["serial"] + 1
                )

    def _pane(
        self, records_df: DataFrame, pane_no: int, pane_start: float
    ) -> TableOutput:
        pane_columns = {
            "pane_no": lit(pane_no).cast("long"),
            "pane_start": _epoch_to_timestamp(pane_start),
        }
        return self.spec.output(records_df.withColumns(pane_columns), ["pane_no"])


def _is_at_or_before(time_column: str, cutoff_micros: int | None) -> Column:
    return (
        lit(False)
        if cutoff_micros is None
        else clock.to_micros(col(time_column)) <= cutoff_micros
    )


def _epoch_to_timestamp(seconds: float) -> Column:
    return clock.timestamp_literal(
        datetime.fromtimestamp(seconds, UTC).replace(tzinfo=None)
    )
