"""Partition sorted rows into slices of roughly equal size, regardless of key boundaries.

A window partitioned by shard or queue would process a whole shard or queue in one task. With
slices, each task sorts one contiguous range of rows. Unlike with Spark's range partitioning, a
row's slice is a deterministic expression of its values. It is stable across queries and retries, so
per-slice totals can be computed in one pass and used in the next without persisting the rows.

The input is scanned more than once, initially only for its sort columns, so it must be
deterministic. Cache or stage it if it is expensive to compute.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from lakepost.functions.sql_text import hash_is_in
from lakepost.operators.evaluation import with_columns_evaluated_once
from lakepost.session import is_small_input, get_shuffle_partitions

SLICE = "_slice"

ROWS_PER_SLICE = 2_000_000
MAX_SLICES = 20_000
SAMPLES_PER_SLICE = 20
MIN_SAMPLES = 2_000

_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class Slices:
    """A deterministic range partitioning of rows sorted by ``keys`` and then ``order``, nulls first.

    ``cuts`` holds the sorted boundaries: the starting sort key (``_point``) of each slice but the
    first. They are stored as JSON strings with schema ``cut_type``, so a constant array of any
    length can be built with one JVM call.

    Rows that tie on all sort columns share a slice, so end ``order`` with a unique column.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[str] = ()
    cut_type: StructType | None = None
    cut_key_hashes: Sequence[int] = ()

    @classmethod
    def even(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        n_rows: int | None = None,
        probe_rows: int = 0,
    ) -> Slices:
        """Create slices from sampled boundaries. Sampling affects their balance but not results.

        Pass ``n_rows`` to skip counting the rows. With ``probe_rows``, each boundary is followed by
        a small probe slice that likely has at least that many rows. Probe slices have odd IDs.
        """
        spark = df.sparkSession
        n_rows = df.count() if n_rows is None else n_rows
        n_slices = min(
            MAX_SLICES,
            max(get_shuffle_partitions(spark), math.ceil(n_rows / ROWS_PER_SLICE)),
        )
        if n_slices == 1 or is_small_input(spark, n_rows):
            return cls(keys, order)

        fraction = min(1.0, max(MIN_SAMPLES, SAMPLES_PER_SLICE * n_slices) / n_rows)
        sample_df = df.select(*keys, *order).sample(fraction, seed=1)
        sorted_sample_df = sample_df.agg(
            sort_array(collect_list(struct("*"))).alias("ranked")
        )
        indices_sql = f"transform(sequence(1L, {n_slices - 1}), n -> n * size(ranked) div {n_slices})"
        if probe_rows:
            probe_width = 2 + int(3 * probe_rows * fraction)
            indices_sql = f"concat({indices_sql}, transform({indices_sql}, place -> place + {probe_width}))"
        boundaries_sql = (
            f"transform({indices_sql}, place -> get(ranked, try_cast(place AS int)))"
        )
        return cls.at(
            sorted_sample_df.selectExpr(f"inline(array_compact({boundaries_sql}))"),
            keys,
            order,
        )

    @classmethod
    def at(
        cls, boundaries_df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Slices:
        """Create slices that start at the given rows, keeping any extra columns in ``cuts``."""
        sort_cols = [*keys, *order]
        nested_df = boundaries_df.select(struct(*sort_cols).alias("_point"), "*").drop(
            *sort_cols
        )
        # Round-trip through JSON so that sorting and hashing use the deserialized values.
        round_tripped = from_json(
            to_json(struct("*"), _MICROSECOND_TIMESTAMP_OPTIONS),
            nested_df.schema,
            _MICROSECOND_TIMESTAMP_OPTIONS,
        )
        sorted_df = nested_df.agg(sort_array(collect_list(round_tripped)).alias("cuts"))
        serialized_boundaries, key_hashes = sorted_df.select(
            transform(
                "cuts",
                lambda boundary: to_json(boundary, _MICROSECOND_TIMESTAMP_OPTIONS),
            ),
            transform(
                "cuts._point",
                lambda sort_key: xxhash64(*(sort_key[k] for k in keys or order)),
            ),
        ).first()
        return cls(
            keys,
            order,
            serialized_boundaries,
            nested_df.schema.toNullable(),
            sorted(set(key_hashes)),
        )

    @property
    def count(self) -> int:
        return len(self.cuts) + 1

    @property
    def part(self) -> list[str]:
        """The window partition columns, which identify one key's rows within one slice."""
        return [SLICE, *self.keys] if self.count > 1 else list(self.keys)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's slice ID, found by binary search over the boundaries."""
        if self.count == 1:
            return df.withColumn(SLICE, lit(0))
        # Use one projection per level of the search tree so that it runs as generated code.
        strides = [1 << bit for bit in reversed(range(len(self.cuts).bit_length()))]
        levels = {
            f"_level{stride}": self._constant(self.cuts[stride - 1 :: 2 * stride])[
                "_point"
            ]
            for stride in strides
        }
        sort_key = struct(*self.keys, *self.order).cast(
            self.cut_type["_point"].dataType
        )
        search_cols = {"_row": sort_key, "_node": lit(0), **levels}
        df = df.withColumns(search_cols)
        for level in levels:
            next_node_sql = f"2 * _node + if(get({level}, _node) <= _row, 1, 0)"
            df = df.withColumn("_node", expr(next_node_sql))
        return with_columns_evaluated_once(df, **{SLICE: col("_node")}).drop(
            *search_cols
        )

    def own_cut(self) -> Column:
        """Return the lower boundary of a row's assigned slice; null for the first slice."""
        return get(self._constant(self.cuts), col(SLICE) - 1)

    def distribute(self, df: DataFrame) -> DataFrame:
        """Assign slice IDs and repartition into one partition per slice."""
        df = self.assign(df)
        return df.repartitionById(self.count, SLICE) if self.count > 1 else df

    def of_cut_keys(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose key appears in a boundary, as only those keys can span slices."""
        return (
            df.filter(hash_is_in(self.keys, self.cut_key_hashes)) if self.keys else df
        )

    def carry_in(self, df: DataFrame, state_df: DataFrame) -> DataFrame:
        """Broadcast join ``state_df``, which has one row per slice and boundary key (at most two per slice)."""
        aliases = {name: f"_of_{name}" for name in self.part}
        join_conditions = [
            col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
        ]
        broadcast_df = broadcast(state_df.withColumnsRenamed(aliases))
        return df.join(broadcast_df, join_conditions, "left").drop(*aliases.values())

    def _constant(self, boundaries: Sequence[str]) -> Column:
        return from_json(
            lit(f"[{','.join(boundaries)}]"),
            ArrayType(self.cut_type),
            _MICROSECOND_TIMESTAMP_OPTIONS,
        )
