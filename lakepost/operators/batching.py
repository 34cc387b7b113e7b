"""Assign rows to shards and fixed-size batches, and collect each batch into a single row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
)

from lakepost.errors import require_positive
from lakepost.operators.ordered import count_before, with_running_aggregates_by_slice
from lakepost.operators.slices import SLICE, Slices
from lakepost.session import is_small_input

# Below this multiple of the small-input limit, a second shuffle is cheaper than probing to avoid it.
PROBING_THRESHOLD = 50


def compute_shard_id(shard_key: Column, n_shards: int) -> Column:
    """Return an integer key modulo ``n_shards``, always non-negative. Nulls map to shard 0."""
    require_positive(shards=n_shards)
    return coalesce(pmod(shard_key, lit(n_shards)), lit(0)).cast("int")


def assign_batches(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], batch_size: int
) -> DataFrame:
    """Add ``batch``, a 0-based index per key, and ``ordinal``, the 1-based position in the batch.

    Every batch except a key's last has exactly ``batch_size`` rows. Keys of any size are split
    across tasks. For large inputs, each batch stays in one task, so grouping by
    :func:`get_batch_key_columns` needs no second shuffle.
    """
    require_positive(batch_size=batch_size)
    n_rows = df.count()
    is_large = not is_small_input(df.sparkSession, n_rows / PROBING_THRESHOLD)
    if is_large and (
        aligned_slices := _align_slices_to_batches(
            Slices.even(df, keys, order_by, n_rows, batch_size), df, batch_size
        )
    ):
        indexed_df = _with_row_positions(aligned_slices, df)
    else:
        slices = Slices.even(df, keys, order_by, n_rows)
        indexed_df = with_running_aggregates_by_slice(
            slices, df, _place=count_before()
        ).drop(SLICE)
    return indexed_df.withColumns(
        {
            "batch": expr(f"_place div {batch_size}"),
            "ordinal": expr(f"int(_place % {batch_size}) + 1"),
        }
    ).drop("_place")


def get_batch_key_columns(batched_df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the grouping columns that identify a batch."""
    return [SLICE, *keys, "batch"] if SLICE in batched_df.columns else [*keys, "batch"]


def collect_batches(
    batched_df: DataFrame, keys: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Return one row per batch, with ordered ``items`` holding ``element`` and ``extra_cols``."""
    items = sort_array(collect_list(struct("ordinal", *extra_cols, "element"))).alias(
        "items"
    )
    return (
        batched_df.groupBy(*get_batch_key_columns(batched_df, keys))
        .agg(items)
        .drop(SLICE)
    )


def _align_slices_to_batches(
    probes: Slices, df: DataFrame, batch_size: int
) -> Slices | None:
    """Return slices that start at the first batch boundary in each narrow slice of ``probes``.

    Rows in the other slices are only counted, not shuffled. Returns None if ties leave a narrow
    slice without a usable batch boundary, since the resulting slices would be unbalanced.
    """
    sort_cols = [*probes.keys, *probes.order]
    indexed_df = with_running_aggregates_by_slice(
        probes, df.select(*sort_cols), _place=count_before()
    )
    # Tied rows stay together, so only the first of them can start a slice.
    tie_groups = indexed_df.filter(col(SLICE) % 2 == 1).groupBy(SLICE, *sort_cols)
    batch_starts = tie_groups.agg(F.min("_place").alias("_place")).filter(
        col("_place") % batch_size == 0
    )
    slice_starts = batch_starts.groupBy(SLICE).agg(
        F.min(struct(*sort_cols, "_place")).alias("first")
    )
    aligned_slices = Slices.at(
        slice_starts.select("first.*"), probes.keys, probes.order
    )
    return aligned_slices if len(aligned_slices.cuts) == probes.count // 2 else None


def _with_row_positions(slices: Slices, df: DataFrame) -> DataFrame:
    """Add ``_place``, each row's position within its key. Slice boundaries must include theirs."""
    boundary = slices.own_cut()
    boundary_key = struct(
        *(boundary["_point"][name].alias(name) for name in slices.keys)
    )
    slice_offset = when(boundary_key == struct(*slices.keys), boundary["_place"])
    local_index = (
        row_number().over(Window.partitionBy(*slices.part).orderBy(*slices.order)) - 1
    )
    return slices.distribute(df).withColumn(
        "_place", coalesce(slice_offset, lit(0)) + local_index
    )
