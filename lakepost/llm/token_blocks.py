"""Tokenize a corpus once and stage it in a compact table for repeated scans."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from lakepost.llm.blocks import iter_blocks, limit_arrow_batch_size, split_words
from lakepost.workspace import make_unique_path

# Separator between texts. It marks start-of-text in a context and end-of-text as a successor.
BOUNDARY = 0

TOKEN_BLOCKS = """
    texts array<struct<row: long, doc_id: long, training: boolean, n_tokens: long>>,
    symbols binary, codes binary"""
# Limit memory use: rows are megabytes each, and Parquet readers and writers buffer many per file.
BLOCKS_PER_FILE = 4


class TokenBlock(NamedTuple):
    """Dictionary-encoded tokens (``symbols[codes]``), each with the columns of its source text."""

    symbols: np.ndarray
    codes: np.ndarray
    row: np.ndarray
    training: np.ndarray

    def before(self, positions: np.ndarray, distance: int) -> np.ndarray:
        """Return the symbols ``distance`` tokens before the given positions.

        Indices wrap around, so the last text's boundary also marks the start of the first text.
        """
        return self.symbols.take(self.codes.take(positions - distance, mode="wrap"))


def stage_tokens(texts: DataFrame) -> DataFrame:
    """Write ``doc_id``, ``training`` and ``text`` to the shared workspace as ``TOKEN_BLOCKS``.

    Each text gets a unique ``row`` ID. Its tokens are its word hashes followed by ``BOUNDARY``.
    """
    spark = texts.sparkSession
    limit_arrow_batch_size(spark)
    staging_path = make_unique_path(spark, "tokens")
    encoded_df = texts.withColumn("row", monotonically_increasing_id()).mapInArrow(
        _encode_token_blocks, TOKEN_BLOCKS
    )
    encoded_df.write.option("maxRecordsPerFile", BLOCKS_PER_FILE).parquet(
        staging_path, compression="zstd"
    )
    return spark.read.schema(encoded_df.schema).parquet(staging_path)


def iter_token_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[TokenBlock]:
    """Yield a ``TokenBlock`` for each row in batches with the ``TOKEN_BLOCKS`` schema."""
    for batch in batches:
        for texts, symbols, codes in zip(
            batch["texts"], batch["symbols"], batch["codes"]
        ):
            row_ids, is_training, n_tokens = (
                np.asarray(texts.values.field(name))
                for name in ("row", "training", "n_tokens")
            )
            yield TokenBlock(
                np.frombuffer(symbols.as_py(), np.int64),
                np.frombuffer(codes.as_py(), np.int32),
                np.repeat(row_ids, n_tokens),
                np.repeat(is_training, n_tokens),
            )


def _encode_token_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        words = split_words(block["text"])
        vocabulary = words.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64).view(
            np.int64
        )
        codes = np.insert(words.codes, words.offsets[1:], len(hashes))
        texts = pa.StructArray.from_arrays(
            [
                block["row"],
                block["doc_id"],
                block["training"],
                np.diff(words.offsets) + 1,
            ],
            ["row", "doc_id", "training", "n_tokens"],
        )
        yield pa.record_batch(
            {
                "texts": pa.ListArray.from_arrays([0, len(block)], texts),
                "symbols": [np.append(hashes, BOUNDARY).tobytes()],
                "codes": [codes.astype(np.int32, copy=False).tobytes()],
            }
        )
