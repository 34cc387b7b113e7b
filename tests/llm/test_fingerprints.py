"""Scaled sketches estimate containment and Jaccard similarity, and can be merged."""

import pytest
from pyspark.sql.functions import lit

from lakepost.llm import fingerprints
from lakepost.llm.fingerprints import (
    format_sketch,
    containment,
    merge_sketches,
    jaccard_similarity,
    build_sketch,
)
from tests.builders import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    generate_text,
)


def compute_sketches(spark, fraction: float = 1 / 8, **texts: str | None):
    columns = (
        build_sketch(lit(text), fraction).alias(name) for name, text in texts.items()
    )
    return spark.range(1).select(*columns)


def test_estimates_are_exact_when_all_hashes_are_retained(spark):
    texts = {
        "a": generate_text(200, 0),
        "b": replace_words(generate_text(150, 0), 9, 70),
    }
    a, b = (brute_force.extract_shingles(text, 5) for text in texts.values())
    df = compute_sketches(spark, 1.0, **texts)
    actual = df.select(jaccard_similarity(df.a, df.b), containment(df.b, df.a)).first()
    assert tuple(actual) == (len(a & b) / len(a | b), len(a & b) / len(b))


def test_containment_detects_quote_in_100x_longer_text(spark):
    half_quoted = f"{generate_text(1000, 0)} {generate_text(1000, 1)}"
    df = compute_sketches(
        spark,
        book=generate_text(200_000, 0),
        quote=generate_text(2000, 0),
        half=half_quoted,
    )
    containment_df = df.select(
        containment(df.quote, df.book), containment(df.half, df.book)
    )
    assert tuple(containment_df.first()) == (1.0, pytest.approx(0.5, abs=0.1))
    assert len(df.first().book.hashes) == pytest.approx(200_000 / 8, rel=0.03)


def test_estimates_are_exact_for_short_near_duplicates_and_quotes(spark):
    pairs = [
        (generate_text(n, n), replace_words(generate_text(n, n), n - 1))
        for n in range(6, 60)
    ]
    pairs += [(generate_text(n, n), generate_text(60, n)) for n in range(5, 30)]
    left = build_sketch("one")
    right = build_sketch("other")
    similarity_cols = jaccard_similarity(left, right), containment(left, right)
    df = spark.createDataFrame(pairs, ["one", "other"])
    for row in df.select(
        "*", *similarity_cols, containment(left, merge_sketches(left, right))
    ).collect():
        a, b = (brute_force.extract_shingles(text, 5) for text in row[:2])
        assert row[2:] == (len(a & b) / len(a | b), len(a & b) / len(a), 1.0)


def test_containment_of_short_quote_in_long_text_is_one_or_null(spark):
    pairs = [(generate_text(10, seed), generate_text(2000, seed)) for seed in range(20)]
    df = spark.createDataFrame(pairs, ["quote", "book"])
    rows = df.select(containment(build_sketch("quote"), build_sketch("book"))).collect()
    assert {score for (score,) in rows} == {1.0, None}


def test_merged_sketches_preserve_containment(spark):
    parts = {"a": generate_text(900, 1), "b": generate_text(900, 2)}
    df = compute_sketches(spark, **parts, both=" ".join(parts.values()))
    merged_containment = df.select(
        containment(df.both, merge_sketches(df.a, df.b))
    ).first()[0]
    assert merged_containment > 0.98

    def make_sketches_df(texts):
        return make_documents_df(spark, enumerate(texts)).withColumn(
            "sketch", build_sketch("text")
        )

    queries_df = make_sketches_df(
        [" ".join(parts.values()), generate_text(900, 3), None]
    )
    containment_df = fingerprints.containment_in_collection(
        queries_df, make_sketches_df([*parts.values()] * 2)
    )
    assert collect_sorted_rows(containment_df) == [
        (0, merged_containment),
        (1, 0.0),
        (2, None),
    ]


def test_edge_case_texts_match_themselves_but_not_unrelated_text(spark):
    sketch = build_sketch("text")
    unrelated_sketch = build_sketch(lit("other"))
    df = make_documents_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    similarity_cols = jaccard_similarity(sketch, sketch), containment(
        sketch, unrelated_sketch
    )
    rows = df.select("text", format_sketch(sketch), *similarity_cols).collect()
    assert {tuple(row[2:]) for row in rows} == {(1.0, 0.0)}
    sketch_by_text = dict(row[:2] for row in rows)
    assert sketch_by_text[None] == sketch_by_text[""] != sketch_by_text["one"]
    assert (
        sketch_by_text["one"] != sketch_by_text["one two"] == sketch_by_text["One\tTWO"]
    )
    assert make_documents_df(spark, {}).select(sketch).isEmpty()
