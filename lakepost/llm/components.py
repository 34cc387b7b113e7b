"""Connected components of an edge list, computed by randomised contraction.

Each iteration maps every node to a representative: the minimum of itself and its neighbours under a
pseudo-random ordering. The edges between representatives form a smaller graph. The expected number
of iterations is logarithmic for both path and star graphs (Bögeholz, Brand and Todor, 2020).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from lakepost.llm.skew import salted_left_join, with_group_aggregates
from lakepost.session import is_small_input
from lakepost.workspace import materialize


class DisjointSets:
    """Union-find over integers, with each set's smallest member as its representative."""

    def __init__(self) -> None:
        self.parents: dict[int, int] = {}

    def find(self, node: int) -> int:
        parents = self.parents
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    def unite(self, node_a: int, node_b: int) -> None:
        min_root, max_root = sorted((self.find(node_a), self.find(node_b)))
        self.parents[max_root] = min_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each node's ``id`` and ``component``, the smallest id reachable from that node.

    ``edges`` has columns ``(id, other)``. Edges are undirected and may contain duplicates.
    """
    labels = materialize(_compute_component_labels(edges, 0), "labels")
    return with_group_aggregates(
        labels, "label", "id", F.min("id").alias("component")
    ).drop("label")


def _compute_component_labels(edges: DataFrame, iteration: int) -> DataFrame:
    """Assign each node ``id`` a ``label`` shared by all nodes in its component."""
    canonical_edges = edges.filter(col("id") != col("other")).select(
        least("id", "other").alias("id"), greatest("id", "other").alias("other")
    )
    edges = materialize(canonical_edges.distinct(), "links")
    if is_small_input(edges.sparkSession, edges.count()):
        return edges.coalesce(1).mapInArrow(_label_partition, "id long, label long")

    # A star graph needs two iterations with the same ordering to contract to a single node.
    def get_sort_key(node_col: str) -> Column:
        node_hash = xxhash64(node_col, lit(iteration // 2))
        return struct(node_hash.alias("order"), col(node_col).alias("node"))

    min_node = F.min(least(get_sort_key("id"), get_sort_key("other")))["node"]
    symmetric_edges = edges.union(edges.select("other", "id"))
    representatives = materialize(
        symmetric_edges.groupBy("id").agg(min_node.alias("target")), "moves"
    )
    half_contracted = (
        salted_left_join(edges, representatives, "id", "other")
        .select("other", "target")
        .toDF("id", "other")
    )
    contracted = salted_left_join(
        materialize(half_contracted.distinct(), "links"), representatives, "id", "other"
    )
    contracted_labels = _compute_component_labels(
        contracted.select(col("target").alias("id"), "other"), iteration + 1
    )
    labelled_nodes = salted_left_join(
        representatives, contracted_labels.toDF("target", "label"), "target", "id"
    )
    return labelled_nodes.select("id", coalesce("label", "target").alias("label"))


def _label_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    union_find = DisjointSets()
    for batch in batches:
        for src, dst in zip(batch["id"].to_pylist(), batch["other"].to_pylist()):
            union_find.unite(src, dst)
    if nodes := list(union_find.parents):
        yield pa.record_batch(
            {"id": nodes, "label": [union_find.find(node) for node in nodes]}
        )
