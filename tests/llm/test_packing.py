"""Every token is packed exactly once, and bin completion minimizes the number of sequences."""

import zlib
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from lakepost.errors import OptionError
from lakepost.llm import packing, plans
from lakepost.llm.bin_completion import (
    best_fit_decreasing,
    solve_bin_completion,
    bin_count_lower_bound,
    n_bins,
)
from lakepost.llm.segments import ID_BYTES, resolve_tokenizer_path
from tests.builders import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text


def split_into_chunks(texts, capacity: int) -> list[tuple]:
    """Return the document id, chunk index, start offset and packed token ids of each chunk."""
    tokenizer = brute_force.make_json_tokenizer()
    chunks = []
    for doc_id, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            chunks.append(
                (doc_id, chunk_index, start, brute_force.pack_token_ids(ids[start:end]))
            )
    return chunks


def compute_min_bins(lengths: list[int], capacity: int) -> int:
    states = {()}
    for length in lengths:
        states = {
            tuple(sorted((*bin_loads[:index], load + length, *bin_loads[index + 1 :])))
            for bin_loads in states
            for index, load in enumerate((*bin_loads, 0))
            if load + length <= capacity
        }
    return min(map(len, states))


def assert_contiguous_packing(rows, capacity: int) -> None:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity


def test_sample_corpus_packing_is_lossless_and_no_worse_than_best_fit(
    spark, data_dir, sample_texts
):
    rows = plans.packed_sequences(spark, data_dir).collect()
    expected = split_into_chunks(sample_texts.items(), 1024)
    assert sorted(row[:5] for row in rows) == sorted(
        (*chunk_key, len(ids) // ID_BYTES, zlib.crc32(ids))
        for *chunk_key, ids in expected
    )
    assert_contiguous_packing(rows, 1024)
    n_sequences = len({row.sequence_id for row in rows})
    assert n_sequences <= n_bins(
        best_fit_decreasing(Counter(row.length for row in rows), 1024)
    )


def test_edge_case_and_duplicate_rows_round_trip_through_packing(spark):
    texts = [*enumerate(EDGE_CASE_TEXTS)] * 2 + [
        (None, generate_text(20_000, 0)),
        (99, " a" * 15),
    ]
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    packed_df = packing.pack_sequences(
        packing.tokenize_and_chunk(
            make_documents_df(spark, texts), tokenizer_path, 2, 16
        ),
        16,
    )
    sequences = dict(
        packing.assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) == 16 * ID_BYTES
    unpacked_chunks = [
        (
            *row[:3],
            sequences[row.sequence_id][ID_BYTES * row.offset :][
                : ID_BYTES * row.length
            ],
        )
        for row in packed_df.collect()
    ]
    assert Counter(unpacked_chunks) == Counter(split_into_chunks(texts, 16))


def test_long_whitespace_runs_match_reference_tokenizer(spark):
    run_length = 1_100_000
    texts = [
        *enumerate(
            [
                "a" + " " * run_length + "x",
                "\n" * run_length,
                "x\u00a0" + "\u2003" * 20_000 + "it's",
            ]
        )
    ]
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    chunks_df = packing.tokenize_and_chunk(
        make_documents_df(spark, texts), tokenizer_path, 2, 1024
    )
    assert collect_sorted_rows(
        chunks_df, "doc_id", "piece", "start", "ids"
    ) == split_into_chunks(texts, 1024)


def test_null_and_zero_length_rows_are_unassigned_and_extra_columns_are_preserved(
    spark,
):
    lengths_df = spark.sql(
        "SELECT explode(array(3, NULL, 0)) length, 'a' salt, 'b' row, 'c' offset"
    )
    rows = collect_sorted_rows(
        packing.pack_sequences(lengths_df, 4),
        "length",
        "salt",
        "row",
        "sequence_id",
        "offset",
    )
    assert rows == [
        (None, "a", "b", None, None),
        (0, "a", "b", None, None),
        (3, "a", "b", 0, 0),
    ]
    with pytest.raises(OptionError):
        packing.pack_sequences(lengths_df, 2)
    assert plans.sequence_layout(make_documents_df(spark, {})).isEmpty()


def test_equal_length_chunks_are_distributed_across_partitions_without_broadcast(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "32")
    chunks_df = spark.range(9000).selectExpr("if(id % 10 = 0, 1 + id % 7, 8) AS length")
    packed_df = packing.pack_sequences(chunks_df, 16).withColumn(
        "task", spark_partition_id()
    )
    rows = packed_df.collect()
    assert len(rows) == 9000
    assert_contiguous_packing(rows, 16)
    assert max(Counter(row.task for row in rows).values()) < 9000 / 5
    assert "Broadcast" not in packed_df._jdf.queryExecution().executedPlan().toString()


def test_rejects_unsupported_tokenizer_type(spark):
    with pytest.raises(OptionError):
        packing.tokenize_and_chunk(
            make_documents_df(spark, {}),
            resolve_tokenizer_path("word_bpe_49k.json"),
            2,
            16,
        )


def test_bin_completion_is_optimal_on_small_inputs_even_when_best_fit_is_not():
    rng, n_improved = Random(0), 0
    for _ in range(400):
        lengths = [rng.randint(4, 17) for _ in range(rng.randrange(11))]
        counts = Counter(lengths)
        solution = solve_bin_completion(counts, 30, max_steps=10**6)
        assert (
            Counter(
                length for pattern, repeats in solution for length in pattern * repeats
            )
            == counts
        )
        assert all(sum(pattern) <= 30 for pattern, _ in solution)
        assert (
            bin_count_lower_bound(counts, 30)
            <= n_bins(solution)
            == compute_min_bins(lengths, 30)
        )
        n_improved += n_bins(solution) < n_bins(best_fit_decreasing(counts, 30))
    assert n_improved


def test_solver_cost_is_independent_of_chunk_count():
    counts = {length: n * 10**9 for length, n in {51: 6, 27: 6, 26: 6, 23: 12}.items()}
    assert n_bins(best_fit_decreasing(counts, 100)) == 11 * 10**9
    assert n_bins(solve_bin_completion(counts, 100, max_steps=100)) == 9 * 10**9
