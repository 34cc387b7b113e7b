"""Shared storage directories for a run's output and intermediate tables."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from lakepost.errors import OptionError
from lakepost.session import tuned

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# Input size limit, in stored bytes per executor core, for caching a DataFrame.
CACHE_BYTES_CONFIG_KEY = "spark.lakepost.cacheBytesPerCore"
CACHE_BYTES_PER_CORE = 32 * 2**20


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
    if shared_dir:
        return shared_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise OptionError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    shared_dir = tempfile.mkdtemp(prefix="lakepost-")
    spark.conf.set(SHARED_DIR_CONFIG_KEY, shared_dir)
    return shared_dir


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/lakepost/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to the shared directory as Parquet and read them back.

    This truncates the lineage in a way that survives executor loss, and lets downstream steps prune
    columns and plan joins with accurate size statistics.
    """
    spark = rows.sparkSession
    path = make_unique_path(spark, prefix)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Compute ``rows`` once and reuse the result for all actions in the ``with`` block.

    The DataFrame is cached only if its input is known to be small. Caching keeps the lineage, so
    losing an executor only costs recomputation. Anything else, such as a full backlog, is staged in
    the shared directory.
    """
    spark = rows.sparkSession
    bytes_per_core = int(
        spark.conf.get(CACHE_BYTES_CONFIG_KEY, str(CACHE_BYTES_PER_CORE))
    )
    with tuned(spark):
        if (
            _estimate_input_bytes(rows)
            >= bytes_per_core * spark.sparkContext.defaultParallelism
        ):
            yield materialize(rows, "rows")
            return
        rows.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        try:
            rows.count()
            yield rows
        finally:
            rows.unpersist()


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Sum Spark's size estimates for the plan's sources. A source of unknown size reports a huge value."""
    sources = rows._jdf.queryExecution().withCachedData().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )
