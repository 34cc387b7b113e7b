"""Approximate nearest neighbour search using cross-polytope LSH with exact reranking.

Each row is assigned to one bucket per hash table, and each query to every bucket it probes. Within
a bucket, rows and queries are compared in tiles of bounded size, each of which returns only its top
k hits per query. The probe count is tuned automatically: ground truth for a bounded sample of the
queries is computed by brute force, and probes are added until the target recall is reached.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from lakepost.errors import OptionError, require_positive
from lakepost.llm.blocks import limit_arrow_batch_size
from lakepost.llm.cross_polytope import CrossPolytopeTables, padded_size
from lakepost.llm.skew import salted_left_join
from lakepost.workspace import materialize

log = logging.getLogger(__name__)

HIT_SCHEMA = "query_id long, vec_id long, score double"
TILE_ROWS, TILE_QUERIES = 4096, 512
ROWS_PER_BUCKET = 256
MAX_PROBES = 1024
MAX_BROADCAST_BUCKETS = 1_000_000


@dataclass(frozen=True)
class SearchSettings:
    """Neighbour count and recall settings for approximate search.

    ``sample_size`` caps the number of queries used to tune the probe count for ``target_recall``.
    """

    k: int = 10
    n_tables: int = 16
    target_recall: float = 0.98
    sample_size: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        require_positive(k=self.k, n_tables=self.n_tables, sample_size=self.sample_size)
        if not 0 < self.target_recall <= 1:
            raise OptionError("the target recall must be in (0, 1]")


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    search: SearchSettings = SearchSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. The score is the double-precision
    Euclidean distance between the original vectors, with ties broken by the smaller id. A query
    never matches the row with its own id, and gets fewer than ``k`` rows only if no more exist.

    Rows with a null id are excluded, as are vectors that are null, are all zeros, contain a null or
    non-finite value, or differ from the most common length. Duplicate rows count once, other columns
    are ignored, and the result is empty if either input is empty.
    """
    spark = rows.sparkSession
    rows, queries, dimensions, n_rows = _prepare_inputs(
        rows, queries, id_col, vector_col
    )
    sample = queries.orderBy(xxhash64("id"), "id").limit(search.sample_size).toArrow()
    if not len(sample):
        return _top_k_hits(spark.createDataFrame([], HIT_SCHEMA), search.k)

    depth = round(math.log(n_rows / ROWS_PER_BUCKET, 2 * padded_size(dimensions)))
    tables = CrossPolytopeTables(
        _mean_vector(rows), search.n_tables, max(depth, 1), search.seed
    )
    tables, n_probes = _tune_index(
        tables, sample, _compute_ground_truth(rows, sample, search.k), search
    )
    hits = _rerank(
        _assign_buckets(rows, tables, 1),
        _assign_buckets(queries, tables, n_probes),
        search.k,
    )
    neighbours = materialize(_top_k_hits(hits, search.k), "neighbours")

    # Fall back to exhaustive search for queries with fewer than k hits.
    complete_query_ids = neighbours.filter(col("rank") == search.k).select("query_id")
    incomplete_queries = queries.join(complete_query_ids.toDF("id"), "id", "left_anti")
    if incomplete_queries.isEmpty():
        return neighbours
    return neighbours.join(complete_query_ids, "query_id", "left_semi").union(
        _exhaustive_search(rows, incomplete_queries, search.k)
    )


def exact_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find the exact ``k`` nearest neighbours, under the same rules as :func:`nearest_neighbours`.

    Compares every query with every row in bounded tiles. Use it on a sample to validate a search.
    """
    require_positive(k=k)
    rows, queries, _, _ = _prepare_inputs(rows, queries, id_col, vector_col)
    return _exhaustive_search(rows, queries, k)


def measure_recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if ``exact`` is empty.

    ``exact`` may cover only a subset of the queries.
    """
    join_keys = ["query_id", "vec_id"]
    joined = exact.select(*join_keys).join(
        retrieved.select(*join_keys, "rank"), join_keys, "left"
    )
    n_matched, n_expected = joined.agg(count("rank"), count("*")).first()
    return n_matched / n_expected if n_expected else 1.0


def _prepare_inputs(
    rows: DataFrame, queries: DataFrame, id_col: str, vector_col: str
) -> tuple[DataFrame, DataFrame, int, int]:
    """Return the valid rows, deduplicated valid queries, vector dimension and row count."""
    limit_arrow_batch_size(rows.sparkSession)
    rows, queries = (
        _filter_valid_vectors(table, id_col, vector_col) for table in (rows, queries)
    )
    size = F.size("vector").alias("size")
    most_common = rows.groupBy(size).count().orderBy(desc("count"), "size").first()
    dimensions, n_rows = most_common or (0, 0)
    rows, queries = rows.filter(size == dimensions), queries.filter(size == dimensions)
    return (
        rows,
        materialize(queries.dropDuplicates(["id"]), "queries"),
        dimensions,
        n_rows,
    )


def _exhaustive_search(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    single_bucket_inputs = (df.withColumn("bucket", lit(0)) for df in (rows, queries))
    return _top_k_hits(_rerank(*single_bucket_inputs, k), k)


def _filter_valid_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = table.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    return vectors.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )


def _mean_vector(rows: DataFrame) -> np.ndarray:
    dimension_means = rows.select(posexplode("vector")).groupBy("pos").avg("col")
    return np.array([mean for _, mean in sorted(dimension_means.collect())])


def _compute_ground_truth(rows: DataFrame, sample: pa.Table, k: int) -> pa.Table:
    """Return the sample's exact neighbours and their vectors; ``query_id`` indexes ``sample``."""
    query_ids = sample["id"].to_numpy()
    query_vectors = _to_matrix(sample["vector"])

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            query_idx, row_idx, distances = _find_k_nearest(
                query_ids, query_vectors, ids, _to_matrix(batch["vector"]), k
            )
            hits = {"query_id": query_idx, "vec_id": ids[row_idx], "score": distances}
            yield pa.record_batch({**hits, "vector": batch["vector"].take(row_idx)})

    hits = rows.mapInArrow(
        search_partition, f"{HIT_SCHEMA}, vector {dict(rows.dtypes)['vector']}"
    )
    return (
        hits.withColumn("rank", _rank_by_distance())
        .filter(col("rank") <= k)
        .distinct()
        .toArrow()
    )


def _tune_index(
    tables: CrossPolytopeTables,
    sample: pa.Table,
    ground_truth: pa.Table,
    search: SearchSettings,
) -> tuple[CrossPolytopeTables, int]:
    """Return the hash tables and per-table probe count that reach the target recall on the sample.

    If that requires too many probes, retry at a lower depth, which gives fewer, larger buckets.
    """
    if not len(ground_truth):
        return tables, 1
    max_probes = (
        tables.n_buckets if tables.depth == 1 else min(tables.n_buckets, MAX_PROBES)
    )
    queries = _to_matrix(sample["vector"])
    neighbours = _to_matrix(ground_truth["vector"])
    query_idx = ground_truth["query_id"].to_numpy()
    probes_needed = np.full(len(ground_truth), max_probes + 1)
    for table in range(tables.n_tables):
        collisions = tables.probes(queries, table, max_probes)[
            query_idx
        ] == tables.probes(neighbours, table, 1)
        probes_needed = np.where(
            collisions.any(axis=1),
            np.minimum(probes_needed, collisions.argmax(axis=1) + 1),
            probes_needed,
        )
    n_probes = int(np.quantile(probes_needed, search.target_recall, method="higher"))
    if n_probes > max_probes:
        return _tune_index(
            replace(tables, depth=tables.depth - 1), sample, ground_truth, search
        )
    message = (
        "probing %d of each table's %d buckets finds %.3f of the sample's neighbours"
    )
    log.info(message, n_probes, tables.n_buckets, np.mean(probes_needed <= n_probes))
    return tables, n_probes


def _assign_buckets(
    vectors: DataFrame, tables: CrossPolytopeTables, n_probes: int
) -> DataFrame:
    """Assign LSH buckets, returning one row per vector, hash table and probe."""

    def add_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = max(1, TILE_ROWS // n_probes)
        buckets_per_vector = tables.n_tables * n_probes
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch.slice(start, chunk_size)
                matrix = _to_matrix(chunk["vector"])
                buckets = [
                    tables.probes(matrix, n, n_probes) for n in range(tables.n_tables)
                ]
                offsets = np.arange(len(chunk) + 1) * buckets_per_vector
                bucket_lists = pa.ListArray.from_arrays(
                    offsets, np.hstack(buckets).ravel()
                )
                yield chunk.append_column("bucket", bucket_lists)

    with_buckets = vectors.mapInArrow(
        add_buckets, f"{vectors.schema.toDDL()}, bucket array<long>"
    )
    return with_buckets.withColumn("bucket", explode("bucket"))


def _rerank(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` hits per tile, splitting oversized buckets into more tiles."""
    is_query = col("is_query")
    entries = rows.withColumn("is_query", lit(False)).unionByName(
        queries.withColumn("is_query", lit(True))
    )
    block_counts = entries.groupBy("bucket").agg(
        ceil(count_if(~is_query) / TILE_ROWS).alias("n_row_blocks"),
        ceil(count_if(is_query) / TILE_QUERIES).alias("n_query_blocks"),
    )
    oversized_buckets = materialize(
        block_counts.filter("n_row_blocks > 1 OR n_query_blocks > 1"), "buckets"
    )
    if oversized_buckets.count() <= MAX_BROADCAST_BUCKETS:
        with_block_counts = entries.join(broadcast(oversized_buckets), "bucket", "left")
    else:
        with_block_counts = salted_left_join(entries, oversized_buckets, "bucket", "id")

    def salt_or_replicate(is_salted_side: Column, count_col: str) -> Column:
        n_blocks = greatest(count_col, lit(1))
        salt = array(pmod(xxhash64("id"), n_blocks))
        return explode(
            when(is_salted_side, salt).otherwise(sequence(lit(0), n_blocks - 1))
        )

    tiles = (
        with_block_counts.withColumn(
            "row_block", salt_or_replicate(~is_query, "n_row_blocks")
        )
        .withColumn("query_block", salt_or_replicate(is_query, "n_query_blocks"))
        .drop("n_row_blocks", "n_query_blocks")
    )
    by_tile = tiles.groupBy("bucket", "row_block", "query_block")
    return by_tile.applyInArrow(lambda tile: _search_tile(tile, k), HIT_SCHEMA)


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    ids = tile["id"].to_numpy()
    vectors = _to_matrix(tile["vector"])
    is_query = tile["is_query"].to_numpy()
    query_idx, row_idx, distances = _find_k_nearest(
        ids[is_query], vectors[is_query], ids[~is_query], vectors[~is_query], k
    )
    return pa.table(
        {
            "query_id": ids[is_query][query_idx],
            "vec_id": ids[~is_query][row_idx],
            "score": distances,
        }
    )


def _rank_by_distance() -> Column:
    return dense_rank().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` distinct hits. Spark prunes hits per task before the shuffle."""
    ranked = hits.select(
        "query_id", _rank_by_distance().alias("rank"), "vec_id", "score"
    )
    return ranked.filter(col("rank") <= k).distinct()


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _find_k_nearest(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, row indices and exact distances for each query's ``k`` nearest rows.

    A matrix product first selects all possible candidates, with a tolerance for rounding error.
    """
    ids, unique_idx = np.unique(ids, return_index=True)
    if not len(ids) or not len(queries):
        return unique_idx[:0], unique_idx[:0], np.zeros(0)
    vectors = vectors[unique_idx]
    sq_norms = (vectors**2).sum(axis=1)
    query_sq_norms = (queries**2).sum(axis=1, keepdims=True)
    is_not_self = query_ids[:, None] != ids
    approx_scores = np.where(is_not_self, sq_norms - 2 * queries @ vectors.T, np.inf)
    kth = min(k, len(ids)) - 1
    cutoff = np.partition(approx_scores, kth, axis=1)[:, [kth]] + 1e-12 * (
        query_sq_norms + sq_norms.max()
    )

    hits = []
    for query_idx, is_candidate in enumerate(is_not_self & ~(approx_scores > cutoff)):
        candidate_idx = np.flatnonzero(is_candidate)
        distances = np.sqrt(
            ((vectors[candidate_idx] - queries[query_idx]) ** 2).sum(axis=1)
        )
        top_k = np.argsort(distances, kind="stable")[:k]
        hits.append(
            (
                np.full(len(top_k), query_idx),
                unique_idx[candidate_idx[top_k]],
                distances[top_k],
            )
        )
    return tuple(np.concatenate(column) for column in zip(*hits))
