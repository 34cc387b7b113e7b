"""Connect similar members within each group without materialising all pairs.

Each member is first compared with its group's leader, which resolves a group of near-duplicates of
any size in linear time. Only members that do not match the leader are then compared with the other
members, in tiles of bounded size. Each tile skips pairs it has already connected and returns a
spanning forest, so the edges give the same connected components as the full set of similar pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import groupby
from operator import itemgetter
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from lakepost.llm.components import DisjointSets
from lakepost.llm.skew import with_group_aggregates
from lakepost.session import get_shuffle_partitions
from lakepost.workspace import materialize

# Approximate limits per block, in members and bytes. A tile is a pair of blocks from one group.
BLOCK_MEMBERS = 256
BLOCK_ITEM_BYTES = 1 << 20


class SimilarityPredicate(Protocol):
    """A symmetric predicate on two items. Items are parsed once and reused across comparisons."""

    def parse(self, item: Any) -> Any: ...

    def holds(self, one: Any, other: Any) -> bool: ...


def find_spanning_edges(members: DataFrame, likeness: SimilarityPredicate) -> DataFrame:
    """Return edges ``(id, other)`` connecting all members of a group that satisfy ``likeness``.

    ``members`` has columns ``group``, ``id``, ``item`` (string or binary) and ``weight``. The
    highest-weight member is the group's leader. Weights affect performance, not connectivity.
    """
    leader = F.max(struct("weight", "id", "item")).alias("leader")
    with_leader = with_group_aggregates(
        materialize(members, "members"), "group", "id", leader
    )
    leader_pairs = with_leader.filter(col("id") != col("leader.id")).selectExpr(
        "group", "id", "item", "leader.id AS other", "leader.item AS model"
    )
    schema = (
        leader_pairs.drop("model")
        .withColumn("settled", lit(None).cast("boolean"))
        .schema
    )
    comparisons = materialize(
        leader_pairs.mapInArrow(partial(_compare_with_leader, likeness), schema), "led"
    )
    tile_edges = _replicate_to_tiles(comparisons).mapInArrow(
        partial(_find_tile_edges, likeness), "id long, other long"
    )
    return comparisons.filter("settled").select("id", "other").union(tile_edges)


def _compare_with_leader(
    likeness: SimilarityPredicate, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    parse_leader = lru_cache(maxsize=1)(likeness.parse)
    for batch in batches:
        pairs = zip(batch["item"].to_pylist(), batch["model"].to_pylist())
        matches = [
            likeness.holds(likeness.parse(item), parse_leader(leader))
            for item, leader in pairs
        ]
        yield batch.drop_columns("model").append_column(
            "settled", pa.array(matches, pa.bool_())
        )


def _replicate_to_tiles(comparisons: DataFrame) -> DataFrame:
    """Replicate members to tiles that pair each unmatched block with every block in its group."""
    is_matched = col("settled")
    block_fraction = greatest(
        octet_length("item") / BLOCK_ITEM_BYTES, lit(1 / BLOCK_MEMBERS)
    )

    def count_blocks(condition: Column) -> Column:
        return ceil(
            F.sum(when(condition, least(block_fraction, lit(1.0))).otherwise(0.0))
        )

    with_block_counts = with_group_aggregates(
        comparisons,
        "group",
        "id",
        count_blocks(~is_matched).alias("n_open"),
        count_blocks(is_matched).alias("n_settled"),
        count("*").alias("n_members"),
        having=(col("n_open") > 0) & (col("n_members") > 1),
    )
    n_unmatched = col("n_open")
    n_matched = col("n_settled")
    row_hash = xxhash64("group", "id")
    block_id = when(is_matched, n_unmatched + pmod(row_hash, n_matched)).otherwise(
        pmod(row_hash, n_unmatched)
    )
    n_replicas = when(is_matched, n_unmatched).otherwise(n_unmatched + n_matched)
    replicated = with_block_counts.withColumn("block", block_id).withColumn(
        "partner", explode(sequence(lit(0), n_replicas - 1))
    )
    low_block = least("block", "partner")
    high_block = greatest("block", "partner")
    tiled = replicated.select(
        "group",
        low_block.alias("low"),
        high_block.alias("high"),
        "block",
        "id",
        "item",
        "settled",
    )
    repartitioned = tiled.repartition(
        get_shuffle_partitions(comparisons.sparkSession), "group", "low", "high"
    )
    return repartitioned.sortWithinPartitions("group", "low", "high", "block", "id")


def _find_tile_edges(
    likeness: SimilarityPredicate, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, tile in groupby(rows, itemgetter("group", "low", "high")):
        if edges := list(_spanning_forest(likeness, list(tile))):
            yield pa.RecordBatch.from_pylist(edges)


def _spanning_forest(likeness: SimilarityPredicate, tile: list[dict]) -> Iterator[dict]:
    components = DisjointSets()
    matched_ids = [row["id"] for row in tile if row["settled"]]
    for member_id in matched_ids:
        components.unite(matched_ids[0], member_id)

    members = [(row["id"], likeness.parse(row["item"])) for row in tile]
    low_block_size = sum(row["block"] == row["low"] for row in tile)
    high_block_start = sum(row["block"] != row["high"] for row in tile)
    for i, (member_id, item) in enumerate(members[:low_block_size]):
        root = components.find(member_id)
        for other_id, other_item in members[max(i + 1, high_block_start) :]:
            if components.find(other_id) != root and likeness.holds(item, other_item):
                components.unite(member_id, other_id)
                root = components.find(member_id)
                yield {"id": member_id, "other": other_id}
