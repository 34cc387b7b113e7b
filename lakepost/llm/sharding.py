"""Size-bounded sharding using extendible hashing.

Each document is assigned a hash address. A shard holds all addresses that start with its prefix,
and is split on the next bit only if it exceeds the byte limit. As a corpus grows, shards that stay
within the limit therefore keep their IDs and documents. The shard index is built with aggregations
and remains a distributed table, so no single process has to hold all document addresses.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from lakepost.errors import require_positive
from lakepost.session import get_shuffle_partitions
from lakepost.workspace import materialize

HASH_BITS = 60
# Number of prefix bits resolved in each pass over the addresses.
BITS_PER_PASS = 12
MAX_BROADCAST_SHARDS = 1_000_000
SHARD_COLUMNS = ("shard_id", "shard_depth", "shard_bytes")


def assign_shards(
    documents: DataFrame, max_bytes: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Add ``shard_id``, ``shard_depth`` and ``shard_bytes``, replacing them if already present.

    A shard's ID is a leading 1 bit followed by its ``shard_depth``-bit prefix. Its size is the
    total UTF-8 byte length of its texts, counting nulls as empty. A shard exceeds ``max_bytes``
    only if it consists of a single oversized document. Addresses are hashed from the ID and text,
    either of which may be null. Duplicate rows stay together unless they would overflow a shard.
    All other columns pass through, and an empty input produces no shards.
    """
    require_positive(max_bytes=max_bytes)
    hashed_df = documents.drop(*SHARD_COLUMNS).select(
        struct(col("*")).alias("row"),
        _hash_address(col(id_col), col(text_col)).alias("address"),
        coalesce(octet_length(text_col), lit(0)).cast("long").alias("bytes"),
    )
    shard_index = _build_shard_index(hashed_df, max_bytes)
    oversized_shards = shard_index.filter(
        (col("shard_bytes") > max_bytes) & (col("n_rows") > 1)
    )
    if not oversized_shards.isEmpty():
        hashed_df = _resolve_address_collisions(
            hashed_df, _broadcast_if_small(oversized_shards.select("address"))
        )
        shard_index = _build_shard_index(hashed_df, max_bytes)

    # Join on the shortest prefix in use. Hashes are uniform, so each slot has few candidate shards.
    slot = _address_prefix(lit(shard_index.agg(F.min("shard_depth")).first()[0] or 0))
    shards_by_slot = _broadcast_if_small(
        shard_index.select(slot.alias("slot"), *SHARD_COLUMNS)
    )
    in_slot = slot == col("slot")
    in_shard = _address_prefix(col("shard_depth")) == col("shard_id")
    return hashed_df.join(shards_by_slot, in_slot & in_shard).select(
        "row.*", *SHARD_COLUMNS
    )


def write_shards(
    documents: DataFrame,
    path: str,
    max_bytes: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write one Parquet file per shard, partitioned by ``shard_id``, and read the result back.

    The path must not exist yet. The documents are shuffled once.
    """
    sharded_df = assign_shards(documents, max_bytes, id_col, text_col)
    # Shard IDs at a given depth are consecutive, so modulo balances partitions better than hashing.
    n_partitions = get_shuffle_partitions(documents.sparkSession)
    partition_id = (col("shard_id") % n_partitions).cast("int")
    writer = sharded_df.repartitionById(n_partitions, partition_id).write.partitionBy(
        "shard_id"
    )
    writer.parquet(path, compression="zstd")
    return documents.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _broadcast_if_small(shards: DataFrame) -> DataFrame:
    return broadcast(shards) if shards.count() <= MAX_BROADCAST_SHARDS else shards


def _hash_address(*key_cols: Column) -> Column:
    return shiftrightunsigned(xxhash64(*key_cols), 64 - HASH_BITS)


def _address_prefix(depth: Column) -> Column:
    """Return the top ``depth`` bits of ``address``, with a leading 1 bit to disambiguate lengths."""
    with_sentinel = col("address").bitwiseOR(lit(1 << HASH_BITS))
    return call_function("shiftright", with_sentinel, HASH_BITS - depth)


def _build_shard_index(df: DataFrame, max_bytes: int) -> DataFrame:
    """Return one row per shard, including its minimum ``address`` and its ``n_rows``."""
    pending_df = df.select("address", "bytes")
    levels = []
    needs_split = (col("shard_bytes") > max_bytes) & (
        col("address") != col("last_address")
    )
    for max_depth in range(BITS_PER_PASS, HASH_BITS + 1, BITS_PER_PASS):
        pending_df = materialize(pending_df, "addresses")
        min_depth = max_depth - BITS_PER_PASS + 1 if levels else 0
        levels.append(
            materialize(
                _aggregate_by_prefix(pending_df, min_depth, max_depth), "buckets"
            )
        )
        oversized_df = (
            levels[-1]
            .filter(needs_split & (col("shard_depth") == max_depth))
            .select("shard_id")
        )
        if oversized_df.isEmpty():
            break
        pending_df = pending_df.join(
            oversized_df,
            _address_prefix(lit(max_depth)) == col("shard_id"),
            "left_semi",
        )

    buckets = reduce(DataFrame.union, levels)
    child_ids = explode(array(2 * col("shard_id"), 2 * col("shard_id") + 1))
    root = df.sparkSession.range(1, 2)
    reachable_ids = (
        buckets.filter(needs_split).select(child_ids.alias("shard_id")).union(root)
    )
    return materialize(
        buckets.filter(~needs_split).join(reachable_ids, "shard_id", "left_semi"),
        "directory",
    )


def _aggregate_by_prefix(df: DataFrame, min_depth: int, max_depth: int) -> DataFrame:
    """Aggregate by every prefix of ``min_depth`` to ``max_depth`` bits, rolling up from the longest."""

    def aggregate_at_depth(partial_totals: DataFrame, depth: Column) -> DataFrame:
        depth_df = partial_totals.withColumn("shard_depth", depth)
        return depth_df.groupBy(
            _address_prefix(col("shard_depth")).alias("shard_id"), "shard_depth"
        ).agg(
            F.sum("shard_bytes").alias("shard_bytes"),
            F.sum("n_rows").alias("n_rows"),
            F.min("address").alias("address"),
            F.max("last_address").alias("last_address"),
        )

    row_totals = df.selectExpr(
        "address", "address last_address", "bytes shard_bytes", "1 n_rows"
    )
    return aggregate_at_depth(
        aggregate_at_depth(row_totals, lit(max_depth)),
        explode(sequence(lit(min_depth), lit(max_depth))),
    )


def _resolve_address_collisions(
    df: DataFrame, colliding_addresses: DataFrame
) -> DataFrame:
    """Rehash each row at a colliding address so that it gets a distinct address."""
    colliding_df = df.join(colliding_addresses, "address", "left_semi")
    new_address = _hash_address(col("address"), monotonically_increasing_id())
    # Materialize the new addresses so that they stay stable across retries.
    rehashed_df = materialize(colliding_df.withColumn("address", new_address), "copies")
    return df.join(colliding_addresses, "address", "left_anti").unionByName(rehashed_df)
