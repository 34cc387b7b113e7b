"""Near-duplicate clustering and connected components against brute force, plus skewed joins."""

import re
from random import Random

import pytest
from pyspark.sql.functions import count, spark_partition_id

from lakepost.errors import OptionError
from lakepost.llm import linking, plans
from lakepost.llm.components import connected_components
from lakepost.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from lakepost.llm.skew import salted_left_join, with_group_aggregates
from lakepost.session import SMALL_INPUT_SETTING
from lakepost.workspace import materialize
from tests.builders import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    generate_text,
)


def collect_clusters(clusters_df) -> dict:
    return {doc_id: tuple(rest) for doc_id, *rest in clusters_df.collect()}


def test_sample_corpus_clusters_match_brute_force(spark, data_dir, sample_texts):
    clusters = collect_clusters(plans.near_duplicates(spark, data_dir))
    assert clusters == brute_force.find_duplicate_clusters(sample_texts, 4)


def test_edge_cases_borderline_pairs_chains_and_large_clusters_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(linking, "BLOCK_MEMBERS", 16)
    rng = Random(0)
    base_text = generate_text(100, 1)
    template = generate_text(100, 2)
    long_text = generate_text(60_000, 3)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        replace_words(long_text, 7, 59_999),
    ]
    # Sharing 80 of 100 shingles meets the similarity threshold; sharing 79 does not.
    texts += [
        generate_text(n_words, seed)
        for seed in range(10, 50)
        for n_words in (104, 83 + seed % 2)
    ]
    texts += [
        " ".join(generate_text(300, 4).split()[start : start + 100])
        for start in range(0, 200, 10)
    ]
    texts += [
        replace_words(base_text, *rng.sample(range(100), n % 4), mark=n % 3)
        for n in range(120)
    ]
    texts += [
        f"{template} {generate_text(5 + n % 30, 100 + n // 2)}" for n in range(80)
    ]
    text_by_id = dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))

    clusters = collect_clusters(
        cluster_near_duplicates(make_documents_df(spark, text_by_id))
    )
    assert clusters == brute_force.find_duplicate_clusters(text_by_id, 5)


def test_deduplication_collapses_duplicate_rows_and_preserves_columns_and_null_ids(
    spark, configure
):
    text = generate_text(50, 0)
    duplicates = [(2, text), (3, text.upper()), (None, text)] * 2
    df = materialize(
        make_documents_df(spark, [*duplicates, (4, None), (5, "")]), "documents"
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        *[(None, text)] * 2,
        (2, text),
        (4, None),
        (5, ""),
    ]

    # When there are too many ids to broadcast, both joins reuse a single shuffle of the texts.
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    plan = deduplicated_df.select("*")._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"ReusedExchange \[doc_id#\d+L, text#", plan)


def test_empty_input_produces_no_clusters(spark):
    assert cluster_near_duplicates(make_documents_df(spark, {})).isEmpty()


def test_min_collisions_is_derived_from_false_negative_rate():
    assert SimilaritySettings().min_collisions == 34
    assert SimilaritySettings(threshold=1.0).min_collisions == 64
    with pytest.raises(OptionError):
        SimilaritySettings(threshold=0.1)


def test_connected_components_handles_chains_and_stars_too_large_for_one_task(
    spark, configure
):
    configure(SMALL_INPUT_SETTING, "30")
    edges = (
        [(n, n + 1) for n in range(100)]
        + [(500, n) for n in range(200, 700)]
        + [(-1, -2)] * 2
    )
    components_df = connected_components(
        spark.createDataFrame(edges, "id long, other long")
    )
    nodes = {node for edge in edges for node in edge}
    assert dict(
        collect_sorted_rows(components_df, "id", "component")
    ) == brute_force.find_connected_components(nodes, edges)


def test_hot_key_is_distributed_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(20_000).selectExpr("id", "if(id % 10 = 0, id, -1) AS key")
    with_counts_df = with_group_aggregates(
        skewed_df, "key", "id", count("*").alias("n")
    )
    salted_join_df = salted_left_join(
        skewed_df, spark.sql("SELECT -1L key, 18000L n"), "key", "id"
    )
    for joined_df in (with_counts_df, salted_join_df):
        partition_counts = (
            joined_df.filter("n = 18000")
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
        assert sum(row["count"] for row in partition_counts) == 18_000
        assert max(row["count"] for row in partition_counts) < 4500
