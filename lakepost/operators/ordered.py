"""Skew-tolerant running counts, sums, minimums and maximums per key.

Window functions run independently on each slice of the sorted rows. For keys that span several
slices, the subtotals of earlier slices are then merged in. See :mod:`lakepost.operators.slices`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct

from lakepost.operators.slices import SLICE, Slices
from lakepost.session import is_small_input


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over a key's preceding rows, with a function to merge partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def sum_before(value: Column) -> RunningAggregate:
    """Define a running sum over the preceding rows; 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda a, b: coalesce(a, lit(0)) + coalesce(b, lit(0))
    )


def count_before() -> RunningAggregate:
    """Define a running count of the preceding rows, i.e. a zero-based row number."""
    return sum_before(lit(1))


def max_before(value: Column) -> RunningAggregate:
    """Define a running maximum over the preceding rows; null if there is none."""
    return RunningAggregate(value, F.max, greatest)


def min_before(value: Column) -> RunningAggregate:
    """Define a running minimum over the preceding rows; null if there is none."""
    return RunningAggregate(value, F.min, least)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column for each of ``aggregates``, computed over the preceding rows with the same key.

    Rows are sorted by ``order``, ascending with nulls first. Without keys, all rows form one group.
    """
    return with_running_aggregates_by_slice(
        Slices.even(df, keys, order), df, **aggregates
    ).drop(SLICE)


def with_running_aggregates_by_slice(
    slices: Slices, df: DataFrame, **aggregates: RunningAggregate
) -> DataFrame:
    """Like :func:`with_running_aggregates`, but use the given slices and keep the slice column."""
    preceding_rows = _preceding_rows_window(slices.part, slices.order)
    partial_cols = {
        name: agg.aggregate(agg.value).over(preceding_rows)
        for name, agg in aggregates.items()
    }
    partial_df = slices.distribute(df).withColumns(partial_cols)
    if slices.count == 1:
        return partial_df.withColumns(
            {name: agg.merge(lit(None), col(name)) for name, agg in aggregates.items()}
        )

    subtotals_df = (
        slices.assign(slices.of_cut_keys(df))
        .groupBy(*slices.part)
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
    )
    preceding_slices = _preceding_rows_window(slices.keys, [SLICE])
    prefix_cols = {}
    merged_cols = {}
    for name, agg in aggregates.items():
        prefix_cols[f"_carried_{name}"] = agg.aggregate(col(name)).over(
            preceding_slices
        )
        merged_cols[name] = agg.merge(col(f"_carried_{name}"), col(name))
    joined_df = slices.carry_in(
        partial_df, subtotals_df.withColumns(prefix_cols).drop(*aggregates)
    )
    return joined_df.withColumns(merged_cols).drop(*prefix_cols)


def get_nth_sort_key(df: DataFrame, order: Sequence[str], n: int) -> Row | None:
    """Return the ``order`` values of the n-th row (one-based), or of the last row if there are fewer.

    A small ``n`` uses a top-N query, in which each task returns its first rows. Otherwise only the
    slice containing the row is sorted, however large ``n`` is.
    """
    if n < 1:
        return None
    sort_keys_df = df.select(*order)
    if is_small_input(df.sparkSession, n * sort_keys_df.rdd.getNumPartitions()):
        return (
            sort_keys_df.orderBy(*order).limit(n).agg(F.max(struct(*order))).first()[0]
        )
    sliced_df = Slices.even(sort_keys_df, (), order).assign(sort_keys_df)
    slice_sizes = sorted(sliced_df.groupBy(SLICE).count().collect())
    n = min(n, sum(size for _, size in slice_sizes))
    for slice_id, size in slice_sizes:
        if n <= size:
            return (
                sliced_df.filter(col(SLICE) == slice_id)
                .orderBy(*order)
                .offset(n - 1)
                .first()
            )
        n -= size
    return None


def _preceding_rows_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
