"""Suffix tree language model: normalized probabilities, context sensitivity and exact counts."""

import math
import os
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from itertools import accumulate, product
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from lakepost.llm import plans
from lakepost.llm.lm_scoring import ContextTreeSettings, score_documents
from lakepost.llm.suffix_tree import Smoothing, build_next_level
from lakepost.workspace import get_shared_dir, materialize
from tests.builders import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text


def assert_counts_match(rows, expected) -> None:
    assert len(rows) == len(expected)
    for row in rows:
        actual = row.n_tokens, row.n_known, row.train_tokens, row.base_score
        assert actual == pytest.approx(expected[row.doc_id], rel=1e-10)


def measure_peak_disk_usage(spark, action) -> int:
    """Return the peak bytes used by new staged tables and shuffle files while `action` runs."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    directories = [get_shared_dir(spark), *disk_manager.localDirsString()]

    def list_files() -> set[str]:
        entries = (entry for directory in directories for entry in os.walk(directory))
        return {
            os.path.join(parent, name) for parent, _, names in entries for name in names
        }

    def get_file_size(path: str) -> int:
        with suppress(FileNotFoundError):
            return os.path.getsize(path)
        return 0

    existing_files, peak_bytes = list_files(), 0
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(action)
        while wait([future], timeout=0.05).not_done:
            peak_bytes = max(
                peak_bytes, sum(map(get_file_size, list_files() - existing_files))
            )
        future.result()
    return peak_bytes


def test_held_out_sample_texts_score_above_unigram_baseline(
    spark, data_dir, sample_texts
):
    def is_training(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 7 != 2

    rows = plans.text_likelihoods(spark, data_dir).collect()
    assert_counts_match(
        rows, brute_force.compute_unigram_scores(sample_texts, is_training)
    )
    assert all(row.held_out != is_training(row.doc_id) for row in rows)
    above_baseline = [row.score > row.base_score for row in rows if row.held_out]
    assert sum(above_baseline) > 0.9 * len(above_baseline)


def test_edge_case_texts_get_unigram_scores_when_all_contexts_are_pruned(spark):
    long_words = ["x" * 9999] * 3 + ["x" * 9998]
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(50_000, 0), *long_words]
        )
    )
    settings = ContextTreeSettings(
        max_depth=1, smoothing=Smoothing(min_divergence=math.inf)
    )
    rows = score_documents(
        make_documents_df(spark, texts), col("doc_id") % 4 > 0, settings
    ).collect()
    assert_counts_match(
        rows, brute_force.compute_unigram_scores(texts, lambda doc_id: doc_id % 4)
    )
    assert [row.score for row in rows] == pytest.approx(
        [row.base_score for row in rows]
    )


def test_score_depends_on_three_word_context(spark):
    texts = [
        *enumerate(["a x x b", "c x x d"] * 1000),
        (-1, "a x x b"),
        (-2, "a x x d"),
    ]
    scored_df = score_documents(make_documents_df(spark, texts), col("doc_id") >= 0)
    unlikely, likely = scored_df.filter("doc_id < 0").orderBy("doc_id").collect()
    assert unlikely.base_score == likely.base_score
    assert 10**unlikely.score < 0.03 and 0.3 < 10**likely.score < 0.5


def test_conditional_probabilities_sum_to_one_for_every_history(spark):
    start, end, n_symbols, rng = 0, 5, 6, Random(0)
    tokens = [start, 1]
    for _ in range(3000):
        tokens.append(
            rng.choices(range(1, end), [1, 9 * (tokens[-2] == 1), 4, tokens[-1]])[0]
        )
    tokens.append(end)
    digits = "".join(map(str, tokens))
    unigram_probs = {
        symbol: count / (len(tokens) - 1) for symbol, count in Counter(digits).items()
    }
    unigram_rows = [
        (symbol, digits.count(symbol), prob) for symbol, prob in unigram_probs.items()
    ]
    level_df, gains, log_escapes = (
        spark.createDataFrame(unigram_rows, ["key", "n", "chance"]),
        {},
        {},
    )
    for length in (2, 3, 4):
        counts = Counter(
            map("".join, zip(*(digits[shift:] for shift in range(length))))
        )
        frequent_ngrams = [
            (key, count, key[:-1], key[1:])
            for key, count in counts.items()
            if count >= 40
        ]
        ngrams_df = spark.createDataFrame(
            frequent_ngrams, ["key", "n", "context", "suffix"]
        )
        level_df = materialize(
            build_next_level(level_df, ngrams_df, Smoothing()), "contexts"
        )
        rows = level_df.collect()
        gains |= {row.key: row.gain or 0 for row in rows}
        log_escapes |= {
            row.state.key: row.state.log_escape for row in rows if row.state
        }

    def compute_probability(history: str, symbol: str) -> float:
        contexts = [history[-length:] for length in (1, 2, 3)]
        log_adjustments = (
            log_escapes.get(context, 0) + gains.get(context + symbol, 0)
            for context in contexts
        )
        return unigram_probs[symbol] * 10 ** sum(log_adjustments)

    assert {1, 2} <= {
        len(context) for context, log_escape in log_escapes.items() if log_escape
    }
    successors = [str(symbol) for symbol in range(1, n_symbols)]
    for history in map("".join, product(successors, repeat=3)):
        assert sum(
            compute_probability(history, symbol) for symbol in successors
        ) == pytest.approx(1)


def test_bigram_seen_twice_in_millions_of_tokens_raises_score(spark):
    training_texts = ["filler " * 100_000] * 21 + ["a b", "c d"] * 2
    texts = [*enumerate(training_texts), (-1, "a b"), (-2, "a d")]
    scored_df = score_documents(make_documents_df(spark, texts), col("doc_id") >= 0)
    unseen, seen = scored_df.filter("doc_id < 0").orderBy("doc_id").collect()
    assert seen.base_score == pytest.approx(unseen.base_score)
    assert seen.score > unseen.score + 3


@pytest.mark.parametrize("hot_share", [1e-9, 1e-4, 1])
def test_scores_match_brute_force_across_broadcast_thresholds(
    spark, sample_texts, hot_share
):
    texts = dict(enumerate([*EDGE_CASE_TEXTS * 3, *list(sample_texts.values())[:200]]))
    settings = ContextTreeSettings(hot_share=hot_share)
    rows = score_documents(
        make_documents_df(spark, texts), col("doc_id") % 4 > 0, settings
    ).collect()
    assert_counts_match(
        rows, brute_force.compute_unigram_scores(texts, lambda doc_id: doc_id % 4)
    )
    expected = brute_force.compute_suffix_tree_scores(
        texts, lambda doc_id: doc_id % 4, *Smoothing()
    )
    assert {row.doc_id: row.score for row in rows} == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize(("bucket_size", "hot_share"), [(5, 1), (500, 1e-3)])
def test_scores_match_brute_force_across_bucket_sizes(spark, bucket_size, hot_share):
    rng = Random(0)
    words = [f"w{rank}" for rank in range(40)]
    weights = [rank**-1.5 for rank in range(1, 41)]
    random_texts = [
        " ".join(rng.choices(words, weights, k=rng.randrange(30))) for _ in range(300)
    ]
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS * 9, *random_texts, *["w0 w1 is copied"] * 200])
    )
    texts[-4] = "unlearned " * 200
    settings = ContextTreeSettings(hot_share=hot_share, bucket_size=bucket_size)
    rows = score_documents(
        make_documents_df(spark, texts), col("doc_id") % 4 > 0, settings
    ).collect()
    assert_counts_match(
        rows, brute_force.compute_unigram_scores(texts, lambda doc_id: doc_id % 4)
    )
    expected = brute_force.compute_suffix_tree_scores(
        texts, lambda doc_id: doc_id % 4, *Smoothing()
    )
    assert {row.doc_id: row.score for row in rows} == pytest.approx(expected, rel=1e-9)


def test_zero_depth_tree_matches_unigram_model(spark):
    texts = dict(enumerate(EDGE_CASE_TEXTS * 2))
    rows = score_documents(
        make_documents_df(spark, texts), lit(True), ContextTreeSettings(0)
    ).collect()
    assert_counts_match(
        rows, brute_force.compute_unigram_scores(texts, lambda doc_id: True)
    )
    assert [row.score for row in rows] == pytest.approx(
        [row.base_score for row in rows]
    )


def test_peak_disk_usage_per_token_is_bounded(spark):
    rng = Random(0)
    words = generate_text(50_000, 0).split()
    cum_weights = list(accumulate(1 / rank for rank in range(1, len(words) + 1)))
    texts = [
        " ".join(rng.choices(words, cum_weights=cum_weights, k=1000))
        for _ in range(3500)
    ]
    df = make_documents_df(spark, enumerate([*texts, *texts[:500]]))
    peak_bytes = measure_peak_disk_usage(
        spark, lambda: score_documents(df, lit(True)).collect()
    )
    assert 0 < peak_bytes / 4_000_000 < 12


def test_handles_null_ids_duplicate_rows_and_empty_training_set(spark):
    df = make_documents_df(spark, [(None, "a b"), (1, "a"), (1, "a")])
    settings = ContextTreeSettings(max_depth=1)
    scored_df = score_documents(df, lit(True), settings)
    counts = collect_sorted_rows(scored_df, "doc_id", "n_known", "train_tokens")
    assert counts == [(None, 3, 7), (1, 2, 7), (1, 2, 7)]
    untrained_df = score_documents(df, lit(None).cast("boolean"))
    assert (
        collect_sorted_rows(untrained_df, "n_known", "base_score", "score")
        == [(0, 0.0, 0.0)] * 3
    )
    assert score_documents(make_documents_df(spark, {}), lit(True)).isEmpty()
