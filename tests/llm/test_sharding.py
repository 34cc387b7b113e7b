"""Sharding by extendible hashing, checked against a recursive reference implementation."""

from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, octet_length, xxhash64

from lakepost.llm import plans, sharding
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_documents_df,
)

LIMIT = 1000


def split(items: list[tuple[int, int, int]], prefix: str = "") -> dict[int, tuple]:
    """Split (id, hash, bytes) items by hash prefix, mapping each id to (shard id, depth, shard bytes)."""
    total_bytes = sum(size for _, _, size in items)
    if total_bytes <= LIMIT or len(items) == 1:
        return {
            doc_id: (int(f"1{prefix}", 2), len(prefix), total_bytes)
            for doc_id, _, _ in items
        }
    shards = {}
    for child_prefix in (f"{prefix}0", f"{prefix}1"):
        child_items = [
            item for item in items if f"{item[1] % 2**64:064b}".startswith(child_prefix)
        ]
        shards |= split(child_items, child_prefix)
    return shards


@pytest.mark.parametrize("bits_per_pass", [4, 12])
def test_splits_only_oversized_buckets(spark, monkeypatch, bits_per_pass):
    monkeypatch.setattr(sharding, "BITS_PER_PASS", bits_per_pass)
    monkeypatch.setattr(sharding, "MAX_BROADCAST_SHARDS", 10 * bits_per_pass)
    rng = Random(0)
    texts = [*EDGE_CASE_TEXTS, "ё" * 100_000, "x" * LIMIT]
    texts += ["x" * rng.randrange(300) for _ in range(300)]
    df = make_documents_df(spark, enumerate(texts))
    items = collect_sorted_rows(
        df, "doc_id", xxhash64("doc_id", "text"), octet_length("text")
    )
    sharded_df = sharding.assign_shards(df.withColumn("shard_id", lit("old")), LIMIT)
    assert sharded_df.columns == [*df.columns, *sharding.SHARD_COLUMNS]
    actual = collect_sorted_rows(sharded_df, "doc_id", *sharding.SHARD_COLUMNS)
    expected = split(
        [(doc_id, doc_hash, size or 0) for doc_id, doc_hash, size in items]
    )
    assert actual == [(doc_id, *shard) for doc_id, shard in sorted(expected.items())]


def test_shards_are_unchanged_or_split_within_prefix_when_corpus_grows(spark):
    def get_shard_prefixes(n_documents: int) -> dict[int, str]:
        df = make_documents_df(spark, dict.fromkeys(range(n_documents), "x" * 100))
        sharded_df = sharding.assign_shards(df, LIMIT)
        return dict(collect_sorted_rows(sharded_df, "doc_id", F.bin("shard_id")))

    before = get_shard_prefixes(200)
    after = get_shard_prefixes(240)
    assert any(after[doc_id] != prefix for doc_id, prefix in before.items())
    for doc_id, prefix in before.items():
        within_limit = (
            100 * sum(new_prefix.startswith(prefix) for new_prefix in after.values())
            <= LIMIT
        )
        assert after[doc_id].startswith(prefix)
        assert (after[doc_id] == prefix) == within_limit


def test_writes_all_duplicate_rows_to_files_within_size_limit(spark, tmp_path):
    df = make_documents_df(spark, [(None, None), *[(7, "x" * 300)] * 20, (8, "y")])
    written_df = sharding.write_shards(df, f"{tmp_path}/shards", LIMIT)
    assert collect_sorted_rows(
        written_df, "doc_id", "text", *CONFLICTING_COLUMN_NAMES
    ) == collect_sorted_rows(df)
    sizes = collect_sorted_rows(
        written_df.groupBy("_metadata.file_path").agg(F.sum(length("text")))
    )
    assert all((size or 0) <= LIMIT for _, size in sizes)
    assert len(sizes) == len(list(Path(tmp_path, "shards").glob("shard_id=*")))


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert sharding.write_shards(
        make_documents_df(spark, {}), f"{tmp_path}/shards", LIMIT
    ).isEmpty()


def test_assigns_each_sample_document_to_exactly_one_shard(
    spark, data_dir, sample_texts
):
    actual = collect_sorted_rows(
        plans.document_shards(spark, data_dir), "doc_id", "n_bytes"
    )
    assert actual == sorted(
        (doc_id, len(text.encode())) for doc_id, text in sample_texts.items()
    )
