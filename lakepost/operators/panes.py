"""Group rows into panes that open at their first row and close after a fixed delay.

Each pane starts at the first row outside the previous pane, so starts must be found sequentially.
Only a few rows are candidates, though. Time is bucketed into cells no longer than the delay, each
containing at most one start, and only the earliest timestamps of each cell (its front) are scanned.
This works as long as every start is among those timestamps.

The first pass uses evenly spaced cells, which suits steady and sparse traffic. A gap in heavy
traffic shifts all later starts. If a start falls beyond the lookahead, the remaining starts are
estimated from a coarse min/max summary of the timestamps (the outline), which reveals all gaps at
once, and the second pass aligns a cell with each estimated start. The task for a key only streams
over outlines and cell fronts, whose size is bounded per pane.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import timedelta
from functools import partial, reduce
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    row_number,
    sort_array,
)
from pyspark.sql.pandas.types import to_arrow_schema

from lakepost.errors import require_positive
from lakepost.functions import clock
from lakepost.session import register_module_by_value
from lakepost.workspace import materialize

register_module_by_value(__name__)

# Maximum number of timestamps scanned per cell in one pass.
LOOKAHEAD = 1000
# Number of intervals per delay for which the outline stores the first and last timestamp.
SUMMARY_INTERVALS = 256

_ROWS_PER_CHUNK = 256


def find_panes(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    delay: timedelta,
    last_panes: DataFrame | None = None,
    origin: int = 0,
    lookahead: int = LOOKAHEAD,
) -> DataFrame:
    """Return the panes opened by ``df``: ``keys``, a zero-based ``pane_no`` and ``pane_start``.

    ``last_panes`` holds each key's latest pane from earlier input; processing resumes from there.
    Keys and timestamps must not be null. ``origin``, in microseconds since the epoch, aligns the
    cells of new keys; setting it to the first row's timestamp may save a pass.
    """
    length = clock.duration_to_micros(delay)
    require_positive(delay_microseconds=length, lookahead=lookahead)
    timestamps_df = df.select(*keys, clock.to_micros(col(time)).alias("at"))
    if last_panes is None:
        pending_df = timestamps_df.withColumns(
            {"next_no": lit(0), "due": lit(None).cast("long")}
        )
    else:
        due = (clock.to_micros(col("pane_start")) + length).alias("due")
        initial_state_df = last_panes.select(
            *keys, (col("pane_no") + 1).alias("next_no"), due
        )
        pending_df = timestamps_df.join(initial_state_df, list(keys), "left").fillna(
            {"next_no": 0}
        )
    pending_df = pending_df.where("due IS NULL OR at >= due").distinct()

    uniform_cell = clock.floor_div(col("at") - coalesce("due", lit(origin)), length)
    pass_results = [
        _follow_chains(
            pending_df.withColumn("cell", uniform_cell), keys, length, lookahead
        )
    ]
    while not (unresolved_df := pass_results[-1].where("lost")).isEmpty():
        resume_state_df = unresolved_df.select(
            *keys, col("pane_no").alias("next_no"), col("start").alias("due")
        )
        remaining_df = (
            pending_df.select(*keys, "at")
            .join(resume_state_df, list(keys))
            .where("at >= due")
        )
        pending_df = materialize(remaining_df, "instants")
        in_cells = _range_join_cells(
            pending_df,
            _estimate_pane_cells(pending_df, keys, length),
            keys,
            "at",
            "cell",
            length,
        )
        pass_results.append(_follow_chains(in_cells, keys, length, lookahead))

    confirmed_df = reduce(DataFrame.union, pass_results).where("NOT lost")
    return confirmed_df.select(
        *keys, "pane_no", clock.from_micros(col("start")).alias("pane_start")
    )


def assign_panes(
    df: DataFrame, panes: DataFrame, keys: Sequence[str], time: str, delay: timedelta
) -> DataFrame:
    """Add each row's ``pane_no`` and ``pane_start``."""
    timestamped_df = df.withColumn("_at", clock.to_micros(col(time)))
    pane_starts_df = panes.withColumn("_start", clock.to_micros(col("pane_start")))
    assigned_df = _range_join_cells(
        timestamped_df,
        pane_starts_df,
        keys,
        "_at",
        "_start",
        clock.duration_to_micros(delay),
    )
    return assigned_df.drop("_at", "_start")


def _range_join_cells(
    df: DataFrame,
    cells_df: DataFrame,
    keys: Sequence[str],
    at: str,
    start: str,
    length: int,
) -> DataFrame:
    """Range join each row to the cell containing it. Binning limits each row to two candidates."""
    first_bin = clock.floor_div(col(start), length)
    binned_cells_df = cells_df.withColumn(
        "_slot", explode(array(first_bin, first_bin + 1))
    )
    binned_rows_df = df.withColumn("_slot", clock.floor_div(col(at), length))
    candidates_df = binned_rows_df.join(binned_cells_df, [*keys, "_slot"])
    return candidates_df.where((col(at) - col(start)).between(0, length - 1)).drop(
        "_slot"
    )


def _follow_chains(
    in_cells: DataFrame, keys: Sequence[str], length: int, lookahead: int
) -> DataFrame:
    """Return the panes confirmed in one pass. A row flagged ``lost`` holds the time to resume from."""
    cell_window = Window.partitionBy(*keys, "cell").orderBy("at")
    earliest_timestamps_df = (
        in_cells.withColumn("nth", row_number().over(cell_window))
        .where(col("nth") <= lookahead)
        .groupBy(*keys, "next_no", "due", "cell")
        .agg(sort_array(collect_list("at")).alias("instants"))
    )
    return materialize(
        _enumerate_pane_starts(
            earliest_timestamps_df,
            keys,
            partial(_iter_confirmed_starts, length, lookahead),
        ),
        "pane-starts",
    )


def _estimate_pane_cells(
    pending_df: DataFrame, keys: Sequence[str], length: int
) -> DataFrame:
    """Estimate pane starts, returned as ``cell``, assuming no gaps within a summary interval."""
    interval_id = clock.floor_div(col("at"), max(1, length // SUMMARY_INTERVALS)).alias(
        "cell"
    )
    bounds = array(F.min("at"), F.max("at")).alias("instants")
    summary_df = pending_df.groupBy(*keys, "next_no", "due", interval_id).agg(bounds)
    starts_df = _enumerate_pane_starts(
        summary_df, keys, partial(_iter_estimated_starts, length)
    )
    return starts_df.select(*keys, col("start").alias("cell"))


def _iter_confirmed_starts(
    length: int, lookahead: int, due: int | None, fronts: Iterable[list[int]]
) -> Iterator[tuple[int, bool]]:
    for timestamps in fronts:
        index = 0 if due is None else bisect_left(timestamps, due)
        if index == lookahead:
            yield due, True
            return
        if index < len(timestamps):
            yield timestamps[index], False
            due = timestamps[index] + length


def _iter_estimated_starts(
    length: int, due: int, outline: Iterable[list[int]]
) -> Iterator[tuple[int, bool]]:
    for first_ts, last_ts in outline:
        if last_ts >= due:
            yield max(due, first_ts), False
            due = max(due, first_ts) + length


def _enumerate_pane_starts(
    cells_df: DataFrame, keys: Sequence[str], iter_starts: Callable[..., Iterator]
) -> DataFrame:
    """Number each key's pane starts, as yielded by ``iter_starts(due, sorted timestamps per cell)``."""
    pane_col_exprs = "0L pane_no", "0L start", "false lost"
    schema = cells_df.select(*keys).selectExpr("*", *pane_col_exprs).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def iter_panes(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        chunks = (
            batch.slice(offset, _ROWS_PER_CHUNK)
            for batch in batches
            for offset in range(0, len(batch), _ROWS_PER_CHUNK)
        )
        rows = (row for chunk in chunks for row in chunk.to_pylist())
        for (*key, next_no, due), key_rows in groupby(
            rows, itemgetter(*keys, "next_no", "due")
        ):
            starts = iter_starts(due, (row["instants"] for row in key_rows))
            yield from (
                (*key, pane_no, *start) for pane_no, start in enumerate(starts, next_no)
            )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for pane_rows in batched(iter_panes(batches), _ROWS_PER_CHUNK):
            yield pa.record_batch(list(zip(*pane_rows)), schema=arrow_schema)

    return (
        cells_df.repartition(*keys)
        .sortWithinPartitions(*keys, "cell")
        .mapInArrow(process_partition, schema)
    )
