"""Greedy batch packing with both a record limit and a byte limit.

Each batch boundary depends on all earlier ones, but a key need not be processed by a single task.
A batch that is open at the start of a slice can only accept fewer than ``max_records`` of its
rows, so a slice has at most ``max_records`` possible outcomes:

1. compute the possible outcomes of each slice from its row sizes alone;
2. scan each key's outcomes once to resolve the initial batch state of every slice;
3. assign batch numbers within each slice, starting from that state.

These steps only read sort columns and sizes. The elements stay in the JVM and are matched to their
batch assignments at the end.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    octet_length,
    row_number,
    sort_array,
    struct,
    when,
)

from lakepost.errors import require_positive
from lakepost.operators.slices import SLICE, Slices
from lakepost.session import register_module_by_value
from lakepost.workspace import materialize

register_module_by_value(__name__)

# An outcome holds the cumulative bytes up to and including a row and, assuming a batch starts at
# that row, the number of batches from there on and the record and byte counts of the last one.
_OUTCOMES_SCHEMA = "_n_rows long, _outcomes array<array<long>>"
# A slice's initial state: the batch number, record count and byte count of the open batch.
_ENTRY_SCHEMA = "_entry array<long>"


def pack_batches(
    elements_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    max_records: int,
    max_bytes: int,
) -> DataFrame:
    """Assign each ``element`` a ``batch`` within its key and a one-based ``ordinal`` in that batch.

    An element is added to the open batch unless that would exceed a limit, in which case it starts
    a new batch. An element larger than ``max_bytes`` gets a batch of its own.
    """
    require_positive(max_records=max_records, max_bytes=max_bytes)
    packer = _BatchPacker(max_records, max_bytes)
    slices = Slices.even(elements_df, keys, order)
    partition_cols = slices.part
    sort_cols = [*keys, *order, "_bytes"]
    sized_elements_df = elements_df.select(
        *keys, *order, octet_length("element").alias("_bytes"), "element"
    )
    sizes_df = (
        materialize(sized_elements_df.select(*sort_cols), "sizes")
        if slices.count > 1
        else sized_elements_df.select(*sort_cols)
    )

    def with_row_numbers(df: DataFrame) -> DataFrame:
        slice_window = Window.partitionBy(*partition_cols).orderBy(*order, "_bytes")
        return slices.distribute(df).withColumn(
            "_place", row_number().over(slice_window)
        )

    numbered_df = with_row_numbers(sizes_df)
    initial_state = lit(packer.nothing_open).cast("array<long>")
    if slices.count > 1:
        partition_schema = (
            numbered_df.select(*partition_cols).schema.toNullable().toDDL()
        )
        outcomes_df = (
            with_row_numbers(slices.of_cut_keys(sizes_df))
            .select(*partition_cols, "_place", "_bytes")
            .groupBy(*partition_cols)
            .applyInArrow(
                lambda table: packer.list_outcomes(table),
                f"{partition_schema}, {_OUTCOMES_SCHEMA}",
            )
        )
        initial_states_df = outcomes_df.groupBy(*keys).applyInArrow(
            lambda summaries: packer.pick_entries(summaries),
            f"{partition_schema}, {_ENTRY_SCHEMA}",
        )
        numbered_df = slices.carry_in(numbered_df, initial_states_df)
        initial_state = coalesce("_entry", initial_state)

    assignment_schema = (
        f"{sizes_df.schema.toNullable().toDDL()}, batch long, ordinal int"
    )
    slice_groups = numbered_df.withColumn(
        "_entry", when(col("_place") == 1, initial_state)
    ).groupBy(*partition_cols)
    assignments_df = slice_groups.applyInArrow(
        lambda table: packer.number_batches(table), assignment_schema
    )

    # Rows with the same sort key and size are interchangeable, so zip them with their assignments.
    assignment = when(col("batch").isNotNull(), struct("batch", "ordinal"))
    sort_key_groups = sized_elements_df.unionByName(
        assignments_df, allowMissingColumns=True
    ).groupBy(*sort_cols)
    collected_df = sort_key_groups.agg(
        sort_array(collect_list("element")).alias("element"),
        sort_array(collect_list(assignment)).alias("place"),
    )
    zipped_df = collected_df.select(*keys, inline(arrays_zip("element", "place")))
    return zipped_df.select(*keys, "element", "place.*")


@dataclass(frozen=True)
class _BatchPacker:
    """Executor-side implementation of the three packing steps."""

    max_records: int
    max_bytes: int

    @property
    def nothing_open(self) -> list[int]:
        return [-1, self.max_records, 0]

    def list_outcomes(self, table: pa.Table) -> pa.Table:
        n_rows = table.num_rows
        byte_offsets, next_starts = self._greedy_steps(table.sort_by("_place"))
        # Use pointer jumping to find the start of the last batch, given a batch starting at each row.
        is_last_batch = next_starts == n_rows
        jumps = np.where(is_last_batch, np.arange(n_rows), next_starts)
        n_steps = (~is_last_batch).astype(np.int64)
        starts = np.arange(min(n_rows, self.max_records, next_starts[0] + 1))
        while not is_last_batch[jumps[starts]].all():
            jumps, n_steps = jumps[jumps], n_steps + n_steps[jumps]
        last_starts = jumps[starts]
        columns = (
            byte_offsets[starts + 1],
            n_steps[starts] + 1,
            n_rows - last_starts,
            byte_offsets[n_rows] - byte_offsets[last_starts],
        )
        outcomes = np.column_stack(columns).tolist()
        summary = table.drop_columns(["_place", "_bytes"]).slice(0, 1)
        return summary.append_column("_n_rows", [[n_rows]]).append_column(
            "_outcomes", [[outcomes]]
        )

    def pick_entries(self, summaries: pa.Table) -> pa.Table:
        summaries = summaries.sort_by(SLICE)
        initial_states, (batch, n_records, n_bytes) = [], self.nothing_open
        for n_rows, arrow_outcomes in zip(
            summaries["_n_rows"].to_pylist(), summaries["_outcomes"]
        ):
            initial_states.append([batch, n_records, n_bytes])
            outcomes = arrow_outcomes.as_py()
            candidates = outcomes[: self.max_records - n_records]
            n_appended = sum(
                n_bytes + outcome[0] <= self.max_bytes for outcome in candidates
            )
            if n_appended == n_rows:
                n_records, n_bytes = n_records + n_rows, n_bytes + outcomes[-1][0]
            else:
                _, n_new_batches, n_records, n_bytes = outcomes[n_appended]
                batch += n_new_batches
        return summaries.drop_columns(["_n_rows", "_outcomes"]).append_column(
            "_entry", [initial_states]
        )

    def number_batches(self, table: pa.Table) -> pa.Table:
        table, n_rows = table.sort_by("_place"), table.num_rows
        batch, n_records, n_bytes = table["_entry"][0].as_py()
        byte_offsets, next_starts = self._greedy_steps(table)
        n_within_byte_limit = np.searchsorted(
            byte_offsets[1:], self.max_bytes - n_bytes, side="right"
        )
        starts = np.array([min(n_within_byte_limit, self.max_records - n_records)])
        jumps = np.append(next_starts, n_rows)
        while starts[-1] < n_rows:
            starts = np.append(starts, jumps[starts])
            jumps = jumps[jumps]

        row_indices = np.arange(n_rows)
        n_new_batches = np.searchsorted(starts, row_indices, side="right")
        ordinals = row_indices - np.append(-n_records, starts)[n_new_batches] + 1
        output_cols = [
            name
            for name in table.column_names
            if name not in (SLICE, "_place", "_entry")
        ]
        batched_table = table.select(output_cols).append_column(
            "batch", pa.array(batch + n_new_batches)
        )
        return batched_table.append_column("ordinal", pa.array(ordinals, pa.int32()))

    def _greedy_steps(self, table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's byte offset, and the next batch's start index if one starts at that row."""
        byte_offsets = np.append(
            0, np.cumsum(table["_bytes"].to_numpy(), dtype=np.int64)
        )
        row_indices = np.arange(table.num_rows)
        byte_limit_indices = (
            np.searchsorted(
                byte_offsets, byte_offsets[:-1] + self.max_bytes, side="right"
            )
            - 1
        )
        return byte_offsets, np.clip(
            byte_limit_indices, row_indices + 1, row_indices + self.max_records
        )
