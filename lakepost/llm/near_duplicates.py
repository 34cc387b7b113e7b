"""Cluster near-duplicate documents using an inverted index on MinHash signature coordinates.

1. Compute a signature for each document, and deduplicate documents with identical shingle sets.
2. Index each signature by its (coordinate, value) pairs. Two signatures collide once for every
   posting list they share, and become a candidate pair if they have enough collisions.
3. Apply prefix filtering: a candidate pair must collide in one of a signature's shortest lists, so
   only those are merged. Long lists caused by boilerplate are never merged; collisions in them are
   counted directly from the signatures. Pairs that are already connected are also skipped.
4. Group candidates into connected components, and verify edges within each on the full shingle sets.

There are no false positives. A pair is missed only if its signatures have improbably few collisions.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    floor,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from lakepost.errors import OptionError
from lakepost.llm.blocks import (
    binary_array,
    iter_blocks,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    select_id_and_text,
)
from lakepost.llm.components import connected_components
from lakepost.llm.linking import find_spanning_edges
from lakepost.llm.skew import salted_left_join, with_group_aggregates
from lakepost.workspace import materialize

SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, signature array<long>, marks binary"
)

# For candidate groups of at least this size, counting shingles is cheaper than comparing members.
LARGE_GROUP_THRESHOLD = 32


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and false negative bound for near-duplicate detection.

    ``threshold`` is the minimum Jaccard similarity between sets of ``shingle_words``-word shingles.
    A pair exactly at the threshold is missed with probability at most ``miss_chance``; more similar
    pairs are missed far less often.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    coordinates: int = 64
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_chance < 1
        ):
            raise OptionError(
                "shingles need a word, and threshold and chance must be in (0, 1]"
            )
        if self.min_collisions < 1:
            raise OptionError(
                "so low a threshold or chance of a miss needs more coordinates"
            )

    @property
    def min_collisions(self) -> int:
        """Minimum collisions for a candidate pair, computed as a binomial quantile."""
        n, p = self.coordinates, self.threshold
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(probability <= self.miss_chance for probability in cdf)


def cluster_near_duplicates(
    documents: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the cluster, and that document is the one kept. Text is
    split on ASCII whitespace and A-Z is lowercased. Text shorter than a shingle is a single shingle.
    Rows with null or blank text, or a null id, match nothing and are kept. Duplicate rows get
    identical results. Ids are integers, and rows with the same id are assumed to have the same text.
    Text is never truncated, other columns are ignored, and empty input returns no rows.
    """
    texts = select_id_and_text(documents, id_col, text_col)
    sketch_fn = partial(
        _compute_sketches, similarity.shingle_words, similarity.coordinates
    )
    sketches = materialize(texts.mapInArrow(sketch_fn, SKETCH_SCHEMA), "sketches")
    distinct_sketches = (
        sketches.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("id"),
            *(first(name).alias(name) for name in ("n_shingles", "signature", "marks")),
        )
    )
    shingle_sets = materialize(distinct_sketches, "shingle-sets")

    prefixes = materialize(
        _build_prefixes(shingle_sets, similarity.min_collisions), "prefixes"
    )
    postings = prefixes.select(
        explode("prefix").alias("group"), "id", "weight", col("marks").alias("item")
    )
    candidate_groups = connected_components(
        find_spanning_edges(postings, _SignatureMatcher(similarity.min_collisions))
    )
    candidates = candidate_groups.withColumnRenamed("component", "group").join(
        prefixes.select("id", "weight", "n_shingles"), "id"
    )
    edges = _verify_candidates(
        materialize(candidates, "families"), texts.toDF("id", "text"), similarity
    )

    clusters = shingle_sets.join(connected_components(edges), "id", "left").select(
        "digest", coalesce("component", "id").alias("component")
    )
    assignments = salted_left_join(
        sketches.select("doc_id", "n_shingles", "digest"), clusters, "digest", "doc_id"
    )
    component = coalesce("component", "doc_id")
    return assignments.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one document per cluster, with all its columns, deduplicated by id.

    Only dropped or duplicated ids are joined against the input. The remaining documents are not
    shuffled if Spark can broadcast those ids, and are shuffled once otherwise.
    """
    clusters = cluster_near_duplicates(documents, similarity, id_col, text_col)
    id_stats = clusters.groupBy("doc_id").agg(
        bool_and("kept").alias("kept"), count("*").alias("n")
    )
    duplicate_ids = materialize(id_stats.filter("NOT kept OR n > 1"), "exceptions")
    join_key = col("doc_id").alias(id_col)
    has_id = col(id_col).isNotNull()
    docs_with_id = documents.filter(has_id)
    unique_docs = docs_with_id.join(duplicate_ids.select(join_key), id_col, "left_anti")
    duplicate_docs = docs_with_id.join(
        duplicate_ids.filter("kept").select(join_key), id_col, "left_semi"
    )
    deduplicated = unique_docs.unionByName(duplicate_docs.dropDuplicates([id_col]))
    return documents.filter(~has_id).unionByName(deduplicated)


def _build_prefixes(shingle_sets: DataFrame, min_collisions: int) -> DataFrame:
    """Return the prefix of each shingle set that has enough shared postings to match.

    The prefix is the set's shortest posting lists; any match must appear in at least one of them.
    """
    postings = shingle_sets.select(
        "id", posexplode("signature").alias("coordinate", "value")
    ).select("id", xxhash64("coordinate", "value").alias("posting"))
    shared_postings = with_group_aggregates(
        postings, "posting", "id", count("*").alias("length"), having=col("length") > 1
    )
    # The set with the longest posting lists is the most typical of its group, so it is the best
    # representative.
    ranked = shared_postings.groupBy("id").agg(
        sort_array(collect_list(struct("length", "posting")))["posting"].alias("lists"),
        F.sum("length").alias("weight"),
    )
    prefix = F.slice("lists", 1, size("lists") - min_collisions + 1)
    return (
        ranked.filter(size("lists") >= min_collisions)
        .join(shingle_sets, "id")
        .select("id", "weight", "n_shingles", "marks", prefix.alias("prefix"))
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return edges verified by exact Jaccard similarity within each candidate group.

    Documents generated from one template can be candidates without being near-duplicates, and
    comparing them all would take quadratic time. In large groups, documents with too many unshared
    shingles are therefore pruned first.
    """
    threshold = Fraction(str(similarity.threshold))
    group_aggs = count("*").alias("n_members"), F.min("n_shingles").alias("n_least")
    with_stats = with_group_aggregates(candidates, "group", "id", *group_aggs)
    members = materialize(with_stats.join(texts, "id"), "family-texts")
    shingles = (
        members.filter(col("n_members") >= LARGE_GROUP_THRESHOLD)
        .select("group", "id", "text")
        .mapInArrow(
            partial(_explode_group_shingles, similarity.shingle_words),
            "id long, shingle long",
        )
    )
    shingle_counts = shingles.groupBy("shingle").agg(
        F.min("id").alias("id"), count("*").alias("n")
    )
    unshared_counts = (
        shingle_counts.filter(col("n") == 1)
        .groupBy("id")
        .agg(count("*").alias("n_own"))
    )
    n_shared = col("n_shingles") - coalesce("n_own", lit(0))
    # Best case: another document has all the shared shingles and is the smallest in the group.
    min_union_size = col("n_shingles") + greatest(col("n_least") - n_shared, lit(0))
    can_match = n_shared >= floor(min_union_size * similarity.threshold)
    viable_candidates = members.join(unshared_counts, "id", "left").filter(can_match)
    return find_spanning_edges(
        viable_candidates.select("group", "id", "weight", col("text").alias("item")),
        _JaccardMatcher(
            similarity.shingle_words, threshold.numerator, threshold.denominator
        ),
    )


@dataclass(frozen=True)
class _SignatureMatcher:
    """Match signatures using one byte per coordinate, which never undercounts collisions."""

    least: int

    def parse(self, signature_bytes: bytes) -> tuple[int, int]:
        return int.from_bytes(signature_bytes), len(signature_bytes)

    def holds(self, left: tuple[int, int], right: tuple[int, int]) -> bool:
        return (left[0] ^ right[0]).to_bytes(left[1]).count(0) >= self.least


@dataclass(frozen=True)
class _JaccardMatcher:
    """Match documents by the exact Jaccard similarity of their unhashed shingles."""

    width: int
    numerator: int
    denominator: int

    def parse(self, text: str) -> set[bytes]:
        words = text.encode().lower().split()
        shifted = (words[shift:] for shift in range(min(self.width, len(words))))
        return set(map(b" ".join, zip(*shifted)))

    def holds(self, left: set[bytes], right: set[bytes]) -> bool:
        n_shared = len(left & right)
        return (
            n_shared * self.denominator
            >= (len(left) + len(right) - n_shared) * self.numerator
        )


def _hash_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each document's shingles."""
    words = split_words(texts)
    vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.codes
    ]
    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    starts = concat_ranges(words.offsets[:-1], n_shingles)
    ends = np.repeat(words.offsets[1:], n_shingles)
    hashes = np.zeros(len(starts), np.uint64)
    for shift in range(width):
        hashes += word_hashes.take(starts + shift, mode="clip") * (
            starts + shift < ends
        )
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    return [
        _deduplicate_sorted(hashes[start:end])
        for start, end in pairwise(lengths_to_offsets(n_shingles))
    ]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate((values[:1], values[1:][values[1:] != values[:-1]]))


def _compute_sketches(
    width: int, coordinates: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Multiplying by an odd number permutes the 64-bit hashes.
    multipliers = [
        np.uint64(xxhash.xxh3_64_intdigest(b"%d" % n) | 1) for n in range(coordinates)
    ]
    for block in iter_blocks(batches):
        shingle_sets = _hash_shingles(block["text"], width)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        hashes = np.concatenate(shingle_sets)
        nonempty_idx = np.flatnonzero(sizes)
        starts = lengths_to_offsets(sizes)[nonempty_idx]
        signatures = np.zeros((len(shingle_sets), coordinates), np.uint64)
        for coordinate, multiplier in enumerate(multipliers):
            signatures[nonempty_idx, coordinate] = np.minimum.reduceat(
                hashes * multiplier, starts
            )

        digests = [
            (
                hashlib.sha256(shingles).digest()[:16]
                if len(shingles) and doc_id is not None
                else None
            )
            for shingles, doc_id in zip(shingle_sets, block["doc_id"].to_pylist())
        ]
        values = signatures.ravel()
        offsets = np.arange(len(shingle_sets) + 1) * coordinates
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_shingles": sizes,
                "digest": pa.array(digests, pa.binary()),
                "signature": pa.ListArray.from_arrays(offsets, values.view(np.int64)),
                "marks": binary_array(
                    (values >> np.uint64(8)).astype(np.uint8), offsets
                ),
            }
        )


def _explode_group_shingles(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per document and shingle, with the hash salted by the candidate group id."""
    for block in iter_blocks(batches):
        shingle_sets = _hash_shingles(block["text"], width)
        sizes = [len(shingles) for shingles in shingle_sets]
        hashes = np.concatenate(shingle_sets).view(np.int64) ^ np.repeat(
            block["group"].to_numpy(), sizes
        )
        yield pa.record_batch(
            {"id": np.repeat(block["id"].to_numpy(), sizes), "shingle": hashes}
        )
