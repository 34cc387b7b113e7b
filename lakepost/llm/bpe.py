"""Vectorized byte-level BPE encoding and decoding.

For each block of texts, a task stores the distinct words in a single linked list of bytes and
indexes every mergeable adjacent pair by the token it would produce. It then applies the merges in
one pass, in rank order. Each merge is applied at all matching positions across all words at once,
and only the pairs adjacent to those positions are re-evaluated. Words that the task has already
seen are not re-encoded, and no shuffle is needed.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

from lakepost.errors import OptionError
from lakepost.llm.blocks import (
    binary_array,
    iter_block_slices,
    limit_arrow_batch_size,
    bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
)
from lakepost.llm.expressions import sanitise_text
from lakepost.llm.segments import (
    ID_BYTES,
    ID_TYPE,
    SPLIT_PATTERN,
    SegmentEncoder,
    concat_by_offsets,
    read_vocabulary_file,
)

NO_TOKEN = -1
UNKNOWN = "\N{REPLACEMENT CHARACTER}".encode()


class BytePairCodec:
    """Column functions that convert between text and token ids, using each token's rank as its id.

    Ids are packed into one binary value per text, as little-endian unsigned 32-bit integers. There
    are no special tokens. The vocabulary is broadcast; its size does not depend on the corpus.
    """

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise OptionError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        limit_arrow_batch_size(spark)
        self._merges = spark.sparkContext.broadcast(vars(_build_merge_table(ranks)))

    @classmethod
    def from_rank_file(cls, spark: SparkSession, path: str) -> BytePairCodec:
        """Load a vocabulary file with one space-separated Base64 token and rank per line."""
        lines = (
            line.split()
            for line in read_vocabulary_file(spark, path).splitlines()
            if line
        )
        return cls(spark, {base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, text: Column | str) -> Column:
        """Encode text of any length as packed token ids. Null or empty text produces no ids.

        Identical pairs merge left to right. The result is independent of other rows and columns.
        """
        broadcast_merges = self._merges

        @arrow_udf("binary")
        def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return _encode(_MergeTable(**broadcast_merges.value), batches)

        return bpe_encode(sanitise_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode packed ids to bytes. Null is treated as empty; unknown ids decode to U+FFFD."""
        broadcast_merges = self._merges

        @arrow_udf("binary")
        def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for packed_ids in batches:
                for block_slice in iter_block_slices(packed_ids):
                    yield _decode(
                        broadcast_merges.value["tokens"], packed_ids[block_slice]
                    )

        return bpe_decode(coalesce(ids, lit(b"")))

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text, returning a struct of its ``ids`` and ``decoded`` bytes.

        Equivalent to :meth:`encode` then :meth:`decode`, with one Python worker per task, not two.
        """
        broadcast_merges = self._merges

        @arrow_udf("ids binary, decoded binary")
        def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            merges = _MergeTable(**broadcast_merges.value)
            for ids in _encode(merges, batches):
                decoded = _decode(merges.tokens, ids)
                yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

        return bpe_round_trip(sanitise_text(text))


@dataclass(frozen=True)
class _MergeTable:
    tokens: pa.Array
    """Token bytes, indexed by token id."""
    byte_ids: np.ndarray
    pairs: pd.Index
    """All id pairs whose concatenated bytes form a token, packed as ``left << 32 | right``."""
    made: np.ndarray
    """The merged token id for each pair, followed by a ``NO_TOKEN`` sentinel."""

    def result(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.made[self.pairs.get_indexer(left.astype(np.int64) << 32 | right)]


def _build_merge_table(ranks: Mapping[bytes, int]) -> _MergeTable:
    rank_by_pair = {
        ranks[token[:split_idx]] << 32 | ranks[token[split_idx:]]: rank
        for token, rank in ranks.items()
        for split_idx in range(1, len(token))
        if token[:split_idx] in ranks and token[split_idx:] in ranks
    }
    token_by_rank = {rank: token for token, rank in ranks.items()}
    return _MergeTable(
        pa.array(
            [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 1)],
            pa.binary(),
        ),
        np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
        pd.Index(np.array(list(rank_by_pair), np.int64)),
        np.array([*rank_by_pair.values(), NO_TOKEN], np.int32),
    )


def _encode(merges: _MergeTable, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    encoder = SegmentEncoder(partial(_encode_segments, merges))
    for texts in batches:
        for block_slice in iter_block_slices(texts):
            yield encoder.encode(texts[block_slice])


def _decode(tokens: pa.Array, packed_ids: pa.Array) -> pa.Array:
    data, offsets = bytes_and_offsets(packed_ids)
    if (offsets % ID_BYTES).any():
        raise ValueError(f"packed ids take {ID_BYTES} bytes each")
    token_bytes = pa.concat_arrays([tokens, pa.nulls(1, pa.binary())]).fill_null(
        UNKNOWN
    )
    ids = np.minimum(data.view(ID_TYPE), len(tokens))
    return concat_by_offsets(token_bytes.take(ids), offsets // ID_BYTES)


def _encode_segments(merges: _MergeTable, segments: list[str]) -> pa.Array:
    """Encode each segment as packed ids. Words already in the vocabulary skip merging."""
    pretokenize = regex.compile(SPLIT_PATTERN).findall
    words = []
    offsets = [0]
    for segment in segments:
        words += pretokenize(segment)
        offsets.append(len(words))
    encoded = pa.array(words, pa.binary()).dictionary_encode()
    vocab_ids = (
        pc.index_in(encoded.dictionary, merges.tokens).fill_null(NO_TOKEN).to_numpy()
    )
    in_vocab = np.flatnonzero(vocab_ids != NO_TOKEN)
    out_of_vocab = np.flatnonzero(vocab_ids == NO_TOKEN)
    ids = pa.concat_arrays(
        [
            binary_array(
                vocab_ids[in_vocab].astype(ID_TYPE), np.arange(len(in_vocab) + 1)
            ),
            _TokenLinkedList(merges, encoded.dictionary.take(out_of_vocab)).run(),
        ]
    )
    inverse_order = np.argsort(np.concatenate([in_vocab, out_of_vocab]))
    return concat_by_offsets(
        ids.take(inverse_order[encoded.indices.to_numpy()]), np.array(offsets)
    )


class _TokenLinkedList:
    """Doubly linked list of tokens, with a sentinel node before and after each word."""

    def __init__(self, merges: _MergeTable, words: pa.Array):
        data, offsets = bytes_and_offsets(words)
        self._merges = merges
        self._gaps = offsets + np.arange(len(offsets))
        n_nodes = self._gaps[-1] + 1
        byte_nodes = concat_ranges(self._gaps[:-1] + 1, np.diff(offsets)).astype(
            np.int32
        )
        self._token = np.full(n_nodes, NO_TOKEN, np.int32)
        self._token[byte_nodes] = merges.byte_ids[data]
        self._before = np.arange(-1, n_nodes - 1, dtype=np.int32)
        self._after = np.arange(1, n_nodes + 1, dtype=np.int32)
        # Token produced by merging each node with the next. Index entries that differ are stale.
        self._makes = np.full(n_nodes, NO_TOKEN, np.int32)
        self._index: dict[int, list[np.ndarray]] = {}
        self._due: list[int] = []
        self._post(byte_nodes)

    def run(self) -> pa.Array:
        """Apply all merges and return each word's packed ids."""
        while self._due:
            rank = heapq.heappop(self._due)
            nodes = np.concatenate(self._index.pop(rank))
            nodes = np.sort(nodes[self._makes[nodes] == rank])
            if len(nodes):
                self._merge(rank, self._in_turn(rank, self._disjoint(nodes)))
        has_token = self._token != NO_TOKEN
        return binary_array(
            self._token[has_token].astype(ID_TYPE),
            lengths_to_offsets(has_token)[self._gaps],
        )

    def _disjoint(self, nodes: np.ndarray) -> np.ndarray:
        """Resolve overlapping pairs, as in "aaaa", by keeping every other pair from the left."""
        overlaps = self._after[nodes[:-1]] == nodes[1:]
        if not overlaps.any():
            return nodes
        indices = np.arange(len(nodes))
        run_starts = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return nodes[(indices - run_starts) % 2 == 0]

    def _in_turn(self, rank: int, nodes: np.ndarray) -> np.ndarray:
        """Return the nodes that can be merged now without violating rank order.

        If a merge enables a lower-rank merge, the rest of that word is deferred. This does not
        happen with trained vocabularies, but can with edited or extended ones.
        """
        word_ids = np.searchsorted(self._gaps, nodes)
        nonfinal_idx = np.flatnonzero(word_ids[:-1] == word_ids[1:])
        if not len(nonfinal_idx):
            return nodes
        candidates = nodes[nonfinal_idx]
        merged_ids = np.full(len(nonfinal_idx), rank)
        follows_merge = self._after[nodes[nonfinal_idx - 1]] == self._before[candidates]
        left = np.where(follows_merge, rank, self._token[self._before[candidates]])
        right = self._token[self._after[self._after[candidates]]]
        new_ranks = self._merges.result(
            np.append(left, merged_ids), np.append(merged_ids, right)
        )
        cutoffs = nonfinal_idx[
            ((new_ranks != NO_TOKEN) & (new_ranks < rank)).reshape(2, -1).any(axis=0)
        ]
        if not len(cutoffs):
            return nodes
        cutoffs = cutoffs[np.diff(word_ids[cutoffs], prepend=-1) != 0]
        suffix_nodes = concat_ranges(
            nodes[cutoffs] + 1, self._gaps[word_ids[cutoffs]] - nodes[cutoffs] - 1
        )
        deferred_nodes = suffix_nodes[self._makes[suffix_nodes] == rank]
        self._post(deferred_nodes)
        return np.setdiff1d(nodes, deferred_nodes)

    def _merge(self, rank: int, nodes: np.ndarray) -> None:
        removed_nodes = self._after[nodes]
        next_nodes = self._after[removed_nodes]
        self._token[nodes] = rank
        self._token[removed_nodes] = self._makes[removed_nodes] = NO_TOKEN
        self._after[nodes], self._before[next_nodes] = next_nodes, nodes
        prev_nodes = self._before[nodes]
        self._post(
            np.concatenate(
                [prev_nodes[:1], prev_nodes[1:][prev_nodes[1:] != nodes[:-1]], nodes]
            )
        )

    def _post(self, nodes: np.ndarray) -> None:
        """Index the mergeable pairs that start at ``nodes`` and enqueue their ranks."""
        merged_ids = self._merges.result(
            self._token[nodes], self._token[self._after[nodes]]
        )
        self._makes[nodes] = merged_ids
        entries = np.sort(
            (merged_ids.astype(np.int64) << 32 | nodes)[merged_ids != NO_TOKEN]
        )
        if not len(entries):
            return
        ranks = entries >> 32
        nodes = entries.astype(np.int32)
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts, len(nodes)])
        ):
            if rank not in self._index:
                heapq.heappush(self._due, rank)
            self._index.setdefault(rank, []).append(nodes[start:end])
