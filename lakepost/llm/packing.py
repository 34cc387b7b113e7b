"""Pack tokenized documents into as few training sequences as possible.

Chunks of equal length are interchangeable, so the whole corpus is solved as one bin-packing problem
over its length histogram, which has at most ``capacity`` rows. Spark then ranks the chunks of each
length, and a chunk's rank determines its sequence and offset. Lengths can be heavily skewed, so
each length is split into salted partitions that are ranked and assigned independently.
"""

from __future__ import annotations

import json
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)
from tiktoken import Encoding

from lakepost.errors import OptionError
from lakepost.llm.bin_completion import Packing, solve_bin_completion
from lakepost.llm.blocks import (
    binary_array,
    iter_blocks,
    bytes_and_offsets,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    select_id_and_text,
)
from lakepost.llm.segments import (
    ID_BYTES,
    ID_TYPE,
    SPLIT_PATTERN,
    SegmentEncoder,
    read_vocabulary_file,
)
from lakepost.session import get_shuffle_partitions
from lakepost.workspace import materialize

CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
SLOT_COLUMNS = (
    "length first_rank end_rank per_sequence first_sequence first_offset".split()
)

# tiktoken's regex engine uses stack for each character in a whitespace run and fails at a million.
# Segments over this length are pre-split, so that trailing whitespace is matched in a single step.
LONG_SEGMENT_CHARS = 10_000
TRAILING_SPACE = r"\s++\z"


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and the packed ``ids``. Only a document's
    first chunk can be partial. Null or empty text yields just the EOS token, and rows with a null
    or duplicate id are chunked like any other. The tokenizer file is a byte-level BPE in the
    tokenizers library's JSON format; special token names are treated as plain text. Encoding uses
    tiktoken, which produces the same ids several times faster. Other columns are ignored.
    """
    if capacity < 1:
        raise OptionError("a sequence must hold at least one token")
    spark = documents.sparkSession
    ranks_bc = spark.sparkContext.broadcast(
        _parse_merge_ranks(read_vocabulary_file(spark, tokenizer_path))
    )

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for block in iter_blocks(batches):
            encoder = encoder or _build_encoder(ranks_bc.value)
            yield _build_chunk_batch(
                block["doc_id"], encoder.encode(block["text"]), eos_id, capacity
            )

    return select_id_and_text(documents, id_col, text_col).mapInArrow(
        tokenize, CHUNK_SCHEMA
    )


def pack_sequences(
    chunks: DataFrame, capacity: int, search_steps: int = 5_000
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence based on its ``length``.

    Sequence ids start at 0 and sequences are filled from offset 0, both without gaps. Existing
    columns with those two names are replaced; all others pass through. Duplicate rows each get
    their own position, and rows with a null or non-positive length get nulls. Chunks of equal
    length are interchangeable, and empty input yields no sequences. ``search_steps`` limits the
    search for a better packing than best-fit decreasing.
    """
    spark = chunks.sparkSession
    row = struct(col("*"))
    length = when(col("length") > 0, col("length").cast("long")).otherwise(0)
    salt = pmod(xxhash64("serial"), lit(get_shuffle_partitions(spark)))
    # The row ids distinguish duplicate rows; materializing keeps them stable across retries.
    indexed_df = chunks.drop("sequence_id", "offset").select(
        row.alias("row"),
        length.alias("length"),
        monotonically_increasing_id().alias("serial"),
    )
    salted_df = materialize(indexed_df, "pieces").withColumn("salt", salt)

    histogram = dict(
        salted_df.filter(col("length") > 0).groupBy("length").count().take(capacity + 1)
    )
    if max(histogram, default=0) > capacity:
        raise OptionError(f"a piece is longer than a sequence of {capacity} tokens")
    slots_df = spark.createDataFrame(
        _build_slots(solve_bin_completion(histogram, capacity, search_steps))
    )

    rank = row_number().over(Window.partitionBy("length", "salt").orderBy("serial")) - 1
    in_partition = expr("length = share_length AND salt = share_salt")
    in_slot = expr("rank >= first_rank AND rank < end_rank")
    ranked_df = salted_df.withColumn("rank", rank)
    return ranked_df.join(
        _slots_by_partition(salted_df, slots_df), in_partition & in_slot, "left"
    ).selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its packed ``ids`` and its chunks' start ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "ids")))
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    sequences = packed_df.filter(col("sequence_id").isNotNull()).groupBy("sequence_id")
    return sequences.agg(sorted_chunks.alias("parts")).select(
        "sequence_id", token_ids.alias("ids"), col("parts.offset").alias("offsets")
    )


def _build_slots(packing: Packing) -> pa.Table:
    """Build the slot table: the range of chunk ranks for each length in each packing pattern."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for pattern, n_sequences in packing:
        offset = 0
        for length, per_sequence in Counter(pattern).items():
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * n_sequences
            rows.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            offset += per_sequence * length
        sequence_id += n_sequences
    columns = np.array(rows, np.int64).reshape(-1, len(SLOT_COLUMNS)).T
    return pa.table(dict(zip(SLOT_COLUMNS, columns)))


def _slots_by_partition(salted_df: DataFrame, slots_df: DataFrame) -> DataFrame:
    """Return the slots overlapping each (length, salt) partition, with partition-relative ranks."""
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    sizes_df = salted_df.groupBy("length", "salt").count()
    bounds_df = sizes_df.withColumns(
        {"before": running_total - col("count"), "through": running_total}
    )
    overlaps_df = bounds_df.join(slots_df, "length").filter(
        "first_rank < through AND end_rank > before"
    )
    return overlaps_df.select(
        col("length").alias("share_length"),
        col("salt").alias("share_salt"),
        (col("first_rank") - col("before")).alias("first_rank"),
        (col("end_rank") - col("before")).alias("end_rank"),
        "per_sequence",
        "first_sequence",
        "first_offset",
    )


def _parse_merge_ranks(tokenizer_json: str) -> dict[bytes, int]:
    """Parse a tokenizer's vocabulary into merge ranks, raising if they would change its ids."""
    tokenizer = json.loads(tokenizer_json)
    model = tokenizer["model"]
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if (
        not is_byte_level
        or pre_tokenizer.get("add_prefix_space")
        or tokenizer.get("normalizer")
    ):
        raise OptionError(
            "only byte-level BPE without normalizer or prefix space is supported"
        )

    # The format maps printable bytes to themselves and the rest to code points from U+0100 up.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    unicode_to_byte = {byte: byte for byte in printable} | dict(
        enumerate(non_printable, start=0x100)
    )
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    ids = [model["vocab"][token] for token in merged_tokens]
    if ids != sorted(ids):
        raise OptionError("the tokenizer's ids must follow the order of its merges")
    tokens = [*map(chr, unicode_to_byte), *merged_tokens]
    return {
        token.translate(unicode_to_byte).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }


def _build_encoder(ranks: dict[bytes, int]) -> SegmentEncoder:
    pattern = f"{TRAILING_SPACE}|{SPLIT_PATTERN}"
    encoding = Encoding("", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    return SegmentEncoder(partial(_encode_segments, encoding))


def _encode_segments(encoding: Encoding, segments: list[str]) -> pa.Array:
    ids, offsets = array("I"), [0]
    for segment in segments:
        is_long = len(segment) > LONG_SEGMENT_CHARS
        for part in regex.findall(SPLIT_PATTERN, segment) if is_long else (segment,):
            ids.fromlist(encoding.encode_ordinary(part))
        offsets.append(len(ids))
    return binary_array(np.asarray(ids, ID_TYPE), np.array(offsets))


def _build_chunk_batch(
    doc_ids: pa.Array, packed_ids: pa.Array, eos_id: int, capacity: int
) -> pa.RecordBatch:
    data, offsets = bytes_and_offsets(packed_ids)
    ids = np.insert(data.view(ID_TYPE), offsets[1:] // ID_BYTES, eos_id)
    n_tokens = np.diff(offsets) // ID_BYTES + 1
    n_chunks = -(-n_tokens // capacity)
    doc_idx = offsets_to_segment_ids(lengths_to_offsets(n_chunks))
    chunk_idx = concat_ranges(np.zeros_like(n_chunks), n_chunks)
    end = n_tokens[doc_idx] - (n_chunks[doc_idx] - 1 - chunk_idx) * capacity
    start = np.maximum(end - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": chunk_idx.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": binary_array(ids, lengths_to_offsets(end - start)),
        }
    )
