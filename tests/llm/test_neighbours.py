"""Nearest neighbour search, checked against brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from lakepost.llm import neighbours, plans
from lakepost.llm.cross_polytope import CrossPolytopeTables, hadamard_transform
from lakepost.llm.neighbours import exact_neighbours, measure_recall, nearest_neighbours
from lakepost.workspace import materialize
from tests.builders import read_rows, collect_sorted_rows
from tests.llm import brute_force


def make_embeddings_df(spark, pairs):
    ids = pa.array([vec_id for vec_id, _ in pairs], pa.int64())
    vectors = pa.array([vector for _, vector in pairs], pa.list_(pa.float64()))
    df = spark.createDataFrame(pa.table({"vec_id": ids, "embedding": vectors}))
    return df.withColumns(
        dict.fromkeys(("id", "vector", "bucket", "score"), lit("extra"))
    )


def compute_recall(neighbours_df, vectors: dict) -> float:
    """Return the fraction of true nearest neighbours retrieved with their exact distance."""
    hits = set(collect_sorted_rows(neighbours_df, "query_id", "score", "vec_id"))
    query_ids = [vec_id for vec_id in vectors if vec_id % 100 == 0]
    assert len(hits) == 10 * len(query_ids)
    expected = [
        (query_id, *hit)
        for query_id in query_ids
        for hit in brute_force.find_nearest_neighbours(vectors, query_id, 10)
    ]
    return np.mean([hit in hits for hit in expected])


def test_recall_on_sample_embeddings(spark, data_root):
    sample_dir = f"{data_root}/sf0.1"
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(sample_dir, "embeddings")
    }
    assert compute_recall(plans.embedding_neighbours(spark, sample_dir), vectors) >= 0.9


def test_recall_on_uncentred_vectors_with_varying_norms_and_duplicates(
    spark, monkeypatch
):
    limits = {
        "TILE_ROWS": 300,
        "TILE_QUERIES": 4,
        "ROWS_PER_BUCKET": 4,
        "MAX_BROADCAST_BUCKETS": 0,
    }
    for name, value in limits.items():
        monkeypatch.setattr(neighbours, name, value)
    rng = np.random.default_rng(0)
    matrix = 50 + rng.normal(size=(3000, 12)) * rng.uniform(0.2, 5, (3000, 1))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    df = make_embeddings_df(spark, vectors.items())
    assert (
        compute_recall(nearest_neighbours(df, df.filter("vec_id % 100 = 0")), vectors)
        >= 0.9
    )


def test_tiled_exact_search_provides_ground_truth_for_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 50)
    monkeypatch.setattr(neighbours, "TILE_QUERIES", 2)
    vectors = dict(
        enumerate(np.random.default_rng(0).integers(1, 5, (400, 4)).tolist())
    )
    df = make_embeddings_df(spark, vectors.items())
    exact_df = materialize(exact_neighbours(df, df.filter("vec_id % 100 = 0")), "exact")
    assert collect_sorted_rows(exact_df, "query_id", "rank", "score", "vec_id") == [
        (query_id, rank, *hit)
        for query_id in range(0, 400, 100)
        for rank, hit in enumerate(
            brute_force.find_nearest_neighbours(vectors, query_id, 10), start=1
        )
    ]
    assert measure_recall(exact_df.filter("rank > 2 AND query_id > 0"), exact_df) == 0.6
    assert measure_recall(exact_df, exact_df.limit(0)) == 1


def test_skips_invalid_rows_and_returns_all_neighbours_for_small_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (5, [1.0, 2.0]),
        (5, [1.0, 2.0]),
        (4, [1.0, -2.0]),
        (3, [-9.0, 0.0]),
    ]
    df = make_embeddings_df(
        spark,
        [*valid_rows, (None, [1.0, 0.0]), *zip(range(100, 800, 100), invalid_vectors)],
    )
    neighbours_df = nearest_neighbours(df, df.filter("vec_id % 100 = 0"))
    assert collect_sorted_rows(neighbours_df) == [
        (0, 1, 4, 2.0),
        (0, 2, 5, 2.0),
        (0, 3, 3, 10.0),
    ]


@pytest.mark.parametrize("pairs", [[], [(0, [1.0])]], ids=["no row", "one row"])
def test_empty_or_single_row_input_produces_no_neighbours(spark, pairs):
    assert nearest_neighbours(
        make_embeddings_df(spark, pairs), make_embeddings_df(spark, pairs)
    ).isEmpty()


def test_hadamard_transform_is_self_inverse_and_probes_visit_each_bucket_once():
    assert hadamard_transform(
        hadamard_transform(np.eye(8, dtype=np.float32))
    ) == pytest.approx(np.eye(8), abs=1e-6)
    tables = CrossPolytopeTables(np.zeros(3), n_tables=2, depth=2, seed=0)
    vectors = np.random.default_rng(0).normal(size=(5, 3))
    all_probes = tables.probes(vectors, 1, tables.n_buckets)
    assert (np.sort(all_probes) == np.arange(64, 128)).all()
    assert (all_probes[:, :1] == tables.probes(7 * vectors, 1, 1)).all()
