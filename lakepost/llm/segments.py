"""Byte-level tokenization with a cost proportional to the number of distinct words.

No match of the split pattern crosses from a non-whitespace character into whitespace. A text can
therefore be split at these boundaries into segments that tokenize independently, and each distinct
segment only needs to be encoded once.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from lakepost.errors import OptionError
from lakepost.files import Location
from lakepost.llm.blocks import binary_array, bytes_and_offsets

# Pre-tokenization regex that byte-level BPE tokenizers apply before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Non-ASCII Unicode whitespace code points.
UNICODE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]

# Token IDs are packed into binary values, the format that training data loaders read.
ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize

MEMO_BYTES = 24 << 20


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise OptionError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return f"{folder.rstrip('/')}/{name}"


def read_vocabulary_file(spark: SparkSession, path: str) -> str:
    """Read a text file from the submitting machine, falling back to Spark-accessible storage."""
    uri = f"file://{os.path.abspath(path)}" if os.path.isfile(path) else path
    return Location(spark, uri).read_text()


def concat_by_offsets(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary values between each pair of consecutive offsets."""
    data, byte_offsets = bytes_and_offsets(values)
    return binary_array(data, byte_offsets[offsets])


class SegmentEncoder:
    """Encodes blocks of texts, keeping a bounded cache of previously encoded segments."""

    def __init__(self, encode_segments: Callable[[list[str]], pa.Array]):
        self._encode_segments = encode_segments
        self._segments = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token IDs of each text."""
        if self._segments.nbytes + self._ids.nbytes > MEMO_BYTES:
            # Evict the newer half of the cache, since frequent segments tend to appear early.
            half = len(self._segments) // 2
            self._segments, self._ids = self._segments[:half], self._ids[:half]

        data, text_offsets = bytes_and_offsets(texts)
        segment_offsets = _segment_offsets(data, text_offsets)
        dict_encoded = binary_array(data, segment_offsets).dictionary_encode()
        cache_indices = (
            pc.index_in(dict_encoded.dictionary, self._segments)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        if len(cache_misses):
            cache_indices[cache_misses] = len(self._segments) + np.arange(
                len(cache_misses)
            )
            new_segments = dict_encoded.dictionary.take(cache_misses)
            new_ids = self._encode_segments(
                new_segments.cast(pa.string()).to_numpy(False).tolist()
            )
            self._segments = pa.concat_arrays([self._segments, new_segments])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        ordered_ids = self._ids.take(cache_indices).take(dict_encoded.indices)
        return concat_by_offsets(
            ordered_ids, np.searchsorted(segment_offsets, text_offsets)
        )


def _segment_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the text boundaries and every offset where ASCII whitespace follows non-whitespace."""
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]

    after_non_ascii = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    utf8_spaces = [
        int.from_bytes(chr(code_point).encode()) for code_point in UNICODE_SPACES
    ]
    preceding_bytes = np.zeros(len(after_non_ascii), np.int64)
    for lookback in range(3):
        preceding_bytes |= (
            data.take(after_non_ascii - 1 - lookback, mode="clip").astype(np.int64)
            << 8 * lookback
        )
        is_boundary[after_non_ascii[np.isin(preceding_bytes, utf8_spaces)]] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
