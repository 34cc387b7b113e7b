"""Write datasets as a fixed number of labelled shards, with a manifest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, lit

from lakepost.operators.batching import compute_shard_id
from lakepost.sinks.store import TableOutput, Store


def shard_label(shard_id: Column, n_shards: int, prefix: str, suffix: str) -> Column:
    """Build a shard label such as ``cards-00007-of-00032.parquet``."""
    return format_string(
        "%s-%05d-of-%05d%s", lit(prefix), shard_id, lit(n_shards), lit(suffix)
    )


def write_shards(
    df: DataFrame, key_col: str, n_shards: int, prefix: str, suffix: str, store: Store
) -> DataFrame:
    """Write each record to shard ``key_col`` modulo ``n_shards``, and return the manifest.

    Each label is a partition directory, so multiple tasks can write a large shard. The manifest is
    computed from the written files and includes empty shards.
    """
    if not store.is_done("shards"):
        label = shard_label(col("shard"), n_shards, prefix, suffix)
        sharded_df = df.withColumn("shard", compute_shard_id(col(key_col), n_shards))
        labelled_df = sharded_df.withColumn("file_label", label).drop("shard")
        all_shards_df = store.spark.range(n_shards).select(
            col("id").cast("int").alias("shard")
        )
        with store.transaction("shards") as txn:
            txn.write(shards=TableOutput(labelled_df, ["file_label"]))
            written_df = txn.written("shards")
            stats_df = written_df.groupBy("file_label").agg(
                count("*").alias("n_records"),
                F.min(key_col).alias(f"min_{key_col}"),
                F.max(key_col).alias(f"max_{key_col}"),
            )
            manifest_df = all_shards_df.withColumn("file_label", label).join(
                stats_df, "file_label", "left"
            )
            txn.write(
                manifest=manifest_df.select("shard", *stats_df.columns).fillna(
                    {"n_records": 0}
                )
            )
    return store.read("manifest")
