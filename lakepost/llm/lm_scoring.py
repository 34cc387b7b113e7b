"""Score documents with a word-level probabilistic suffix tree trained on the corpus.

The tree contains every n-gram seen at least ``min_count`` times, regardless of corpus size, so
materializing it would take more space than the documents. Only its trunk is stored: the root and
the heavy-hitter contexts, each of which would overflow a bucket. Spark counts their successors one
context length at a time.

Every other context forms a branch with all longer contexts that have it as a suffix. Spark shuffles
each token position to its branch's bucket, where a single task counts the branch, tests its states
and scores its positions. The most frequent trunk n-grams are broadcast, and the rest are joined to
the buckets that request them. As a result, the training data causes no hot keys in any shuffle.

Words and n-grams are identified by 64-bit hashes. A Bloom filter drops most keys that are absent
from the trunk before the join. It has no false negatives, so saturation only affects performance.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    expr,
    inline,
    lit,
    log10,
    pmod,
    shiftright,
    when,
)

from lakepost.errors import OptionError
from lakepost.llm.expressions import sanitise_text
from lakepost.llm.parcels import PACKED_BATCH_SCHEMA, pack_records, unpack_records
from lakepost.llm.suffix_tree import Smoothing, branch_gains, build_next_level
from lakepost.llm.token_blocks import (
    BOUNDARY,
    TokenBlock,
    stage_tokens,
    iter_token_blocks,
)
from lakepost.workspace import materialize

# The Bloom filter uses one 64-bit cell for every few keys and is capped at 16 MB.
BLOOM_KEYS_PER_CELL = 3
MAX_BLOOM_CELLS = 1 << 21
# Lower bound on the bucket count, so that no branch holds a large fraction of a small corpus.
MIN_BUCKETS = 256
# Buckets are scored in at most this many parts; only one part's shuffle is on disk at a time.
MAX_PARTS = 8
# Number of consecutive documents whose partial sums are packed together for the shuffle.
ROWS_PER_PACKED_BATCH = 1024

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Columns summed over each document's token positions.
SUM_COLUMNS = ("n_known", "base_score", "score")
SCORE_SCHEMA = "row long, n_known double, base_score double, score double"
PARTIAL_SUMS_DTYPE = np.dtype([("row", "i8"), *((name, "f8") for name in SUM_COLUMNS)])

# A bucket's lookup request for a trunk n-gram, and that n-gram's additive log10 probability term.
REQUEST_DTYPE = np.dtype([("key", "i8"), ("bucket", "i4")])
TERM_DTYPE = np.dtype([("key", "i8"), ("term", "f8")])


@dataclass(frozen=True)
class ContextTreeSettings:
    """Maximum context length in words, minimum count of a frequent n-gram, and smoothing.

    Stored n-grams whose count is at least ``hot_share`` of the training tokens are broadcast rather
    than joined; there are at most ``1 / hot_share`` of each length. ``bucket_size`` caps the average
    number of positions per bucket, which a task holds in memory. Neither setting affects results.
    """

    max_depth: int = 3
    min_count: int = 2
    smoothing: Smoothing = Smoothing()
    hot_share: float = 1e-6
    bucket_size: int = 500_000

    def __post_init__(self) -> None:
        if self.max_depth < 0 or self.min_count < 2:
            raise OptionError(
                "the depth must not be negative, and the least count be 2 or more"
            )
        if not 0 < self.hot_share <= 1:
            raise OptionError("the share must be in (0, 1]")
        if not 0 <= self.smoothing.discount <= 2 or self.smoothing.strength <= 0:
            raise OptionError(
                "the discount must be in [0, 2], and the strength positive"
            )
        if self.bucket_size < 1:
            raise OptionError("the bucket size must be positive")


class _Routing(NamedTuple):
    """Heavy-hitter context keys for each length, starting at 1, and the number of buckets."""

    crowded: Broadcast
    n_buckets: int


class _BroadcastModel(NamedTuple):
    """Trunk data sent to every task: hot terms, log escape weights and the unseen-word term."""

    terms: Broadcast
    escapes: Broadcast
    unseen: float


def score_documents(
    documents: DataFrame,
    training: Column,
    settings: ContextTreeSettings = ContextTreeSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Train on the rows where ``training`` is true, then score every row.

    Text is split on ASCII whitespace, A-Z is lowercased and an end token is appended, so null or
    blank text has only the end token. Duplicate rows and rows with a null id are treated like any
    other. Text is never truncated, other columns are ignored, and empty input returns no rows.

    Returns ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (in-vocabulary tokens),
    ``train_tokens``, ``score`` (the document's log10 probability) and ``base_score`` (its log10
    probability under the tree's root, an add-one unigram model with one class for unseen words).
    Both scores are 0 if there are no training rows.
    """
    spark = documents.sparkSession
    texts = documents.select(
        col(id_col).cast("long").alias("doc_id"),
        coalesce(training, lit(False)).alias("training"),
        sanitise_text(text_col).alias("text"),
    )

    with _enable_shuffle_cleanup(spark):
        tokens = stage_tokens(texts)
        n_all, n_train = (
            tokens.select(inline("texts"))
            .agg(F.sum("n_tokens"), F.sum(when(col("training"), col("n_tokens"))))
            .fillna(0)
            .first()
        )
        n_required_buckets = max(1, math.ceil(n_all / settings.bucket_size))
        n_parts = min(MAX_PARTS, n_required_buckets)
        n_buckets = max(
            n_required_buckets,
            MIN_BUCKETS,
            n_parts * spark.sparkContext.defaultParallelism,
        )

        word_counts = materialize(
            _aggregate_counts(tokens, _count_words, ["key"], n_buckets), "words"
        )
        total_mass = n_train + word_counts.where("n > 0").count() + 1
        terms, escapes, routing = _build_trunk(
            tokens, word_counts, total_mass, n_all, n_buckets, settings
        )
        is_hot = col("n") >= math.ceil(settings.hot_share * n_train)
        hot_terms = _index_by_key(terms.where(is_hot).select("key", "term").toArrow())
        head = _BroadcastModel(
            spark.sparkContext.broadcast(hot_terms), escapes, math.log10(1 / total_mass)
        )
        tail = _terms_by_bucket(tokens, terms.where(~is_hot), head, routing)
        sums = _sum_scores_by_text(tokens, tail, head, routing, n_parts, settings)

    scored = tokens.select(inline("texts")).join(sums, "row")
    return scored.select(
        "doc_id",
        "training",
        "n_tokens",
        col("n_known").cast("long"),
        lit(n_train).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, unless it is already configured."""
    is_unset = spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
    if is_unset:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def _aggregate_counts(
    tokens: DataFrame,
    count_fn: Callable,
    keys: list[str],
    n_buckets: int,
    min_count: int = 1,
) -> DataFrame:
    """Sum the per-block counts from ``count_fn`` into ``n`` (training) and ``n_all`` (all rows).

    Keys with fewer than ``min_count`` occurrences across all documents are dropped.
    """
    layout = np.dtype([*((key, "i8") for key in keys), ("n", "i4"), ("n_all", "i4")])

    def emit_partial_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for fields in map(count_fn, iter_token_blocks(batches)):
            yield from pack_records(fields[0] % n_buckets, layout, *fields).to_batches()

    def merge_counts(rows: pa.Table) -> pa.Table:
        records = unpack_records(rows, layout)
        counts = pa.table({name: records[name] for name in layout.names})
        sums = counts.group_by(keys, use_threads=False).aggregate(
            [("n", "sum"), ("n_all", "sum")]
        )
        sums = sums.rename_columns({"n_sum": "n", "n_all_sum": "n_all"})
        return sums.filter(sums["n_all"].to_numpy() >= min_count)

    schema = ", ".join(f"{name} long" for name in layout.names)
    return (
        tokens.mapInArrow(emit_partial_counts, PACKED_BATCH_SCHEMA)
        .groupBy("to")
        .applyInArrow(merge_counts, schema)
    )


def _build_trunk(
    tokens: DataFrame,
    word_counts: DataFrame,
    total_mass: int,
    n_positions: int,
    n_buckets: int,
    settings: ContextTreeSettings,
) -> tuple[DataFrame, Broadcast, _Routing]:
    """Build the trunk's term table, per-length log escape weights and bucket routing."""
    broadcast = tokens.sparkSession.sparkContext.broadcast
    is_frequent = col("n") >= settings.min_count
    is_heavy_hitter = col("n_all") > max(n_positions // n_buckets, settings.min_count)
    level = word_counts.where("n > 0").withColumn("chance", (col("n") + 1) / total_mass)
    terms = level.select("key", "n", log10("chance").alias("term"))
    heavy_hitters = [pd.Index([], "int64")] * settings.max_depth
    ngrams, escapes = word_counts, []
    for depth in range(1, settings.max_depth + 1):
        contexts = ngrams.where(is_heavy_hitter).select("key").toArrow()["key"]
        if not len(contexts):
            break
        heavy_hitters[depth - 1] = pd.Index(contexts.unique().to_numpy())
        count_fn = partial(_count_successors, broadcast(heavy_hitters[:depth]))
        totals = _aggregate_counts(
            tokens,
            count_fn,
            ["key", "context", "suffix"],
            n_buckets,
            settings.min_count,
        )
        ngrams = materialize(totals.where(is_frequent | is_heavy_hitter), "sequences")
        level = materialize(
            build_next_level(level, ngrams.where(is_frequent), settings.smoothing),
            "contexts",
        )
        terms = terms.union(level.where("gain IS NOT NULL").select("key", "n", "gain"))
        states = level.where("state IS NOT NULL").selectExpr(
            "state.key", "state.log_escape term"
        )
        escapes.append(_index_by_key(states.toArrow()))
    return terms, broadcast(escapes), _Routing(broadcast(heavy_hitters), n_buckets)


def _terms_by_bucket(
    tokens: DataFrame, tail: DataFrame, head: _BroadcastModel, routing: _Routing
) -> DataFrame:
    """Return packed batches of the non-broadcast (``tail``) terms that each bucket needs."""
    n_buckets = routing.n_buckets

    def resolve_requests(request_rows: pa.Table, term_rows: pa.Table) -> pa.Table:
        requests = unpack_records(request_rows, REQUEST_DTYPE)
        terms = _index_by_key(term_rows)
        match_idx = terms.index.get_indexer(requests["key"])
        pairs = pd.unique((match_idx * n_buckets + requests["bucket"])[match_idx >= 0])
        term_idx, bucket = np.divmod(pairs, n_buckets)
        return pack_records(
            bucket,
            TERM_DTYPE,
            terms.index.to_numpy()[term_idx],
            terms.to_numpy()[term_idx],
        )

    term_requests = tokens.mapInArrow(
        partial(_emit_term_requests, routing, head, _build_bloom_filter(tail)),
        PACKED_BATCH_SCHEMA,
    )
    bucketed_terms = tail.select(pmod("key", lit(n_buckets)).alias("to"), "key", "term")
    resolved_terms = (
        term_requests.groupBy("to")
        .cogroup(bucketed_terms.groupBy("to"))
        .applyInArrow(resolve_requests, PACKED_BATCH_SCHEMA)
    )
    return materialize(resolved_terms, "terms")


def _sum_scores_by_text(
    tokens: DataFrame,
    tail: DataFrame,
    head: _BroadcastModel,
    routing: _Routing,
    n_parts: int,
    settings: ContextTreeSettings,
) -> DataFrame:
    """Score every bucket and sum ``SUM_COLUMNS`` across buckets for each document."""
    history_field = ("history", "i8", (settings.max_depth + 1,))
    depth_field = ("trunk_depth", np.min_scalar_type(settings.max_depth))
    layout = np.dtype([("row", "i8"), ("training", "?"), depth_field, history_field])
    # Keep settings out of the closure: its class references a module not shipped to executors.
    gain_fn = partial(
        branch_gains, min_count=settings.min_count, smoothing=settings.smoothing
    )

    def score_group(positions: pa.Table, terms: pa.Table) -> pa.Table:
        return _score_bucket(
            unpack_records(positions, layout),
            _index_by_key(unpack_records(terms, TERM_DTYPE)),
            head,
            gain_fn,
        )

    def score_part(part: int) -> DataFrame:
        positions = tokens.mapInArrow(
            partial(_emit_positions, routing, layout, part, n_parts),
            PACKED_BATCH_SCHEMA,
        )
        terms = tail.where(col("to") % n_parts == part)
        sums = (
            positions.groupBy("to")
            .cogroup(terms.groupBy("to"))
            .applyInArrow(score_group, PACKED_BATCH_SCHEMA)
        )
        partitioned_sums = sums.repartition("to").sortWithinPartitions("to")
        return materialize(
            partitioned_sums.mapInArrow(_merge_partial_sums, SCORE_SCHEMA), "scores"
        )

    partial_sums = reduce(DataFrame.union, map(score_part, range(n_parts)))
    return partial_sums.groupBy("row").agg(
        *(F.sum(name).alias(name) for name in SUM_COLUMNS)
    )


def _build_bloom_filter(df: DataFrame) -> Broadcast:
    """Build and broadcast a blocked Bloom filter over the ``key`` column.

    A key's two lowest 6-bit groups each set one bit in the cell selected by its remaining bits.
    """
    n_cells = min(
        MAX_BLOOM_CELLS, 1 << (df.count() // BLOOM_KEYS_PER_CELL).bit_length()
    )
    cell = shiftright("key", 12).bitwiseAND(n_cells - 1).alias("cell")
    bits = "shiftleft(1L, int(key & 63)) | shiftleft(1L, int(shiftright(key, 6) & 63))"
    nonempty_cells = df.groupBy(cell).agg(bit_or(expr(bits)).alias("bits")).toArrow()
    cells = np.zeros(n_cells, np.int64)
    cells[nonempty_cells["cell"].to_numpy()] = nonempty_cells["bits"].to_numpy()
    return df.sparkSession.sparkContext.broadcast(cells)


def _might_contain(cells: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bits = cells[(keys >> 12) & (len(cells) - 1)]
    return ((bits >> (keys & 63)) & (bits >> ((keys >> 6) & 63)) & 1).astype(bool)


def _index_by_key(terms: pa.Table | np.ndarray) -> pd.Series:
    series = pd.Series(np.array(terms["term"]), np.array(terms["key"]))
    return series if series.index.is_unique else series[~series.index.duplicated()]


def _lookup_terms(keys: np.ndarray, *tables: pd.Series) -> np.ndarray:
    """Return each key's term from the first table that contains it, or NaN if none does."""
    terms = np.full(len(keys), np.nan)
    missing = np.arange(len(keys))
    for table in tables:
        match_idx = table.index.get_indexer(keys[missing])
        terms[missing[match_idx >= 0]] = table.to_numpy()[match_idx[match_idx >= 0]]
        missing = missing[match_idx < 0]
    return terms


def _combine_keys(symbols: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Hash each n-gram's first symbol with its suffix key to produce the n-gram's key."""
    hashes = (symbols.view(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    hashes += suffixes.view(np.uint64)
    for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(multiplier)
    return (hashes ^ (hashes >> np.uint64(31))).view(np.int64)


def _sequence_keys(
    tokens: TokenBlock, positions: np.ndarray, length: int
) -> np.ndarray:
    """Return the keys of the n-grams of the given length that end at ``positions``."""
    keys = tokens.before(positions, 0)
    for lag in range(1, length):
        keys = _combine_keys(tokens.before(positions, lag), keys)
    return keys


def _assign_buckets(
    tokens: TokenBlock, crowded: list[pd.Index], n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's longest heavy-hitter context length and its branch's bucket."""
    previous_codes = np.roll(tokens.codes, 1).astype(np.intp)
    bucket = (tokens.symbols % n_buckets).astype(np.int32).take(previous_codes)
    trunk_depth = np.zeros(len(previous_codes), np.min_scalar_type(len(crowded)))
    if not crowded:
        return trunk_depth, (tokens.row + np.arange(len(previous_codes))) % n_buckets
    idx = np.flatnonzero(
        (crowded[0].get_indexer(tokens.symbols) >= 0).take(previous_codes)
    )
    contexts = tokens.before(idx, 1)
    for depth in range(1, len(crowded) + 1):
        trunk_depth[idx] = depth
        # A position with no longer context belongs to no branch, so any bucket can score it.
        is_terminal = (tokens.before(idx, depth) == BOUNDARY) | (depth == len(crowded))
        bucket[idx[is_terminal]] = (
            tokens.row[idx[is_terminal]] + idx[is_terminal]
        ) % n_buckets
        if is_terminal.all():
            break
        idx = idx[~is_terminal]
        contexts = _combine_keys(tokens.before(idx, depth + 1), contexts[~is_terminal])
        bucket[idx] = contexts % n_buckets
        is_heavy_hitter = crowded[depth].get_indexer(contexts) >= 0
        idx = idx[is_heavy_hitter]
        contexts = contexts[is_heavy_hitter]
    return trunk_depth, bucket


def _count_occurrences(
    codes: np.ndarray, is_training: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    n_all = np.bincount(codes)
    return np.bincount(codes[is_training], minlength=len(n_all)), n_all


def _count_words(tokens: TokenBlock) -> tuple[np.ndarray, ...]:
    return tokens.symbols, *_count_occurrences(tokens.codes, tokens.training)


def _count_successors(crowded: Broadcast, tokens: TokenBlock) -> tuple[np.ndarray, ...]:
    """Count the n-grams that extend the longest heavy-hitter contexts by the next symbol."""
    depth = len(crowded.value)
    trunk_depth, _ = _assign_buckets(tokens, crowded.value, 1)
    idx = np.flatnonzero(trunk_depth == depth)
    codes, keys = pd.factorize(_sequence_keys(tokens, idx, depth + 1))
    example_idx = np.empty(len(keys), np.int64)
    example_idx[codes] = idx
    contexts = _sequence_keys(tokens, example_idx - 1, depth)
    suffixes = _sequence_keys(tokens, example_idx, depth)
    return keys, contexts, suffixes, *_count_occurrences(codes, tokens.training[idx])


def _emit_term_requests(
    routing: _Routing,
    head: _BroadcastModel,
    tail: Broadcast,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each bucket's requests for non-broadcast trunk keys that pass the Bloom filter."""
    for tokens in iter_token_blocks(batches):
        trunk_depth, bucket = _assign_buckets(
            tokens, routing.crowded.value, routing.n_buckets
        )
        for depth in range(int(trunk_depth.max()) + 1):
            idx = np.flatnonzero(trunk_depth >= depth)
            keys = _sequence_keys(tokens, idx, depth + 1)
            cold_idx = np.flatnonzero(head.terms.value.index.get_indexer(keys) < 0)
            cold_idx = cold_idx[_might_contain(tail.value, keys[cold_idx])]
            lookup_buckets = keys[cold_idx] % routing.n_buckets
            yield from pack_records(
                lookup_buckets, REQUEST_DTYPE, keys[cold_idx], bucket[idx[cold_idx]]
            ).to_batches()


def _emit_positions(
    routing: _Routing,
    layout: np.dtype,
    part: int,
    n_parts: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the positions in one part's buckets, each with its current and preceding symbols."""
    heavy_hitters = routing.crowded.value
    in_part = np.arange(routing.n_buckets) % n_parts == part
    for tokens in iter_token_blocks(batches):
        trunk_depth, bucket = _assign_buckets(tokens, heavy_hitters, routing.n_buckets)
        idx = np.flatnonzero(in_part.take(bucket))
        history = np.stack(
            [tokens.before(idx, lag) for lag in range(len(heavy_hitters) + 1)], axis=1
        )
        fields = tokens.row[idx], tokens.training[idx], trunk_depth[idx], history
        yield from pack_records(bucket[idx], layout, *fields).to_batches()


def _score_bucket(
    positions: np.ndarray, tail: pd.Series, head: _BroadcastModel, gain_fn: Callable
) -> pa.Table:
    """Score a bucket's positions through the root, trunk and branches, and sum per document."""
    history = np.ascontiguousarray(positions["history"].T)
    is_training = positions["training"].copy()
    trunk_depth = positions["trunk_depth"].copy()
    root_terms = _lookup_terms(history[0], head.terms.value, tail)
    is_known = ~np.isnan(root_terms)
    base_scores = np.where(is_known, root_terms, head.unseen)
    scores = base_scores.copy()
    keys = history[0]
    has_context = np.ones(len(positions), bool)
    contexts_by_depth = accumulate(
        history[1:], lambda suffixes, symbols: _combine_keys(symbols, suffixes)
    )
    for depth, contexts in enumerate(contexts_by_depth, 1):
        keys = _combine_keys(history[depth], keys)
        idx = np.flatnonzero(trunk_depth >= depth)
        if len(idx):
            scores[idx] += np.nan_to_num(
                _lookup_terms(contexts[idx], head.escapes.value[depth - 1])
            )
            scores[idx] += np.nan_to_num(
                _lookup_terms(keys[idx], head.terms.value, tail)
            )
        idx = np.flatnonzero(has_context & (trunk_depth < depth))
        scores[idx] += gain_fn(contexts[idx], keys[idx], is_training[idx], scores[idx])
        has_context &= history[depth] != BOUNDARY
    rows, *sums = _sum_by_row(positions["row"], is_known, base_scores, scores)
    return pack_records(rows // ROWS_PER_PACKED_BATCH, PARTIAL_SUMS_DTYPE, rows, *sums)


def _sum_by_row(rows: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    codes, unique_rows = pd.factorize(np.ascontiguousarray(rows))
    return [unique_rows, *(np.bincount(codes, column) for column in columns)]


def _merge_partial_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums, names = unpack_records(batch, PARTIAL_SUMS_DTYPE), list(
            PARTIAL_SUMS_DTYPE.names
        )
        yield pa.record_batch(_sum_by_row(*(sums[name] for name in names)), names)
