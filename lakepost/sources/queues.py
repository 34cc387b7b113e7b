"""Read deliveries from inbound queues as batch or streaming DataFrames of message envelopes."""

from __future__ import annotations

import math
import posixpath
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from lakepost.files import Location
from lakepost.formats import get_data_source
from lakepost.functions import clock
from lakepost.operators.ordered import get_nth_sort_key
from lakepost.sources.datasets import Dataset
from lakepost.workspace import make_unique_path

# One row per delivery. Times are UTC: ``sent_ts`` is producer time, ``received_ts`` ingestion time.
ENVELOPE_SCHEMA = StructType(
    [
        StructField("delivery_id", LongType(), nullable=False),
        StructField("message_id", StringType(), nullable=False),
        StructField("queue_name", StringType(), nullable=False),
        StructField("terminal_id", StringType()),
        StructField("correlation_id", StringType()),
        StructField("sent_ts", TimestampNTZType()),
        StructField("received_ts", TimestampNTZType(), nullable=False),
        StructField("redelivered", BooleanType(), nullable=False),
        StructField("payload", StringType()),
    ]
)

ARRIVAL_ORDER = ("received_ts", "delivery_id")

# On-disk bytes per core in a rate-limited micro-batch.
BATCH_BYTES_PER_CORE = 256 * 2**20


def message_time() -> Column:
    """Return the event time: ``sent_ts``, or ``received_ts`` if the producer did not set it."""
    return coalesce("sent_ts", "received_ts")


class Position(NamedTuple):
    """A delivery's offset in arrival order. The time is an ISO string so it can be serialized."""

    received_ts: str
    delivery_id: int

    def passed(self) -> Column:
        """Match deliveries at or before this position. The predicate is pushed down to the scan."""
        received_ts = col("received_ts")
        cutoff = clock.timestamp_literal(datetime.fromisoformat(self.received_ts))
        return (received_ts < cutoff) | (
            (received_ts == cutoff) & (col("delivery_id") <= self.delivery_id)
        )


def take(
    messages_df: DataFrame, limit: int, after: Position | None = None
) -> tuple[DataFrame, Position | None]:
    """Return up to ``limit`` of the next deliveries in arrival order, and their end position."""
    pending_df = messages_df if after is None else messages_df.filter(~after.passed())
    last_key = get_nth_sort_key(pending_df, ARRIVAL_ORDER, limit)
    if last_key is None:
        return pending_df.filter(lit(False)), after
    end_position = Position(last_key.received_ts.isoformat(), last_key.delivery_id)
    return pending_df.filter(end_position.passed()), end_position


def stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since Spark's file stream needs a directory or glob."""
    directory, name = posixpath.split(path)
    return (
        posixpath.join(directory, f"{{{name}}}")
        if Location(spark, path).is_file()
        else path
    )


def read_stream(spark: SparkSession, dataset: Dataset, **rate_limits: int) -> DataFrame:
    """Stream a file, or a directory of incoming files, with the declared schema.

    Without ``rate_limits``, all pending files form one micro-batch, regardless of their order.
    """
    path = stream_path(spark, dataset.path)
    source = get_data_source(dataset.file_format)
    return spark.readStream.load(path, source, dataset.schema, **rate_limits)


def read_rate_limited_stream(
    spark: SparkSession, dataset: Dataset, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream a backlog, oldest files first, with a byte limit per micro-batch.

    The limit scales with the cluster and is capped at ``max_batch_bytes``. Files are never split.
    """
    cluster_limit = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return read_stream(
        spark,
        dataset,
        maxBytesPerTrigger=min(cluster_limit, max_batch_bytes or cluster_limit),
    )


def read_stoppable_stream(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Stream a stored backlog, rate-limited so that no micro-batch consumes all of it.

    A stream can only stop between files, so a single-file backlog is first rewritten as several
    files, using all of its scan tasks and no shuffle.
    """
    n_files, n_bytes = dataset.files(spark).agg(count("*"), F.sum("length")).first()
    if n_files == 1:
        backlog_df = dataset.read(spark)
        dataset = Dataset(make_unique_path(spark, "backlog"), dataset.schema)
        n_splits = max(2, math.ceil(n_bytes / BATCH_BYTES_PER_CORE))
        writer = backlog_df.write.option(
            "maxRecordsPerFile", math.ceil(backlog_df.count() / n_splits)
        )
        writer.parquet(dataset.path)
        n_bytes = dataset.files(spark).agg(F.sum("length")).first()[0]
    return read_rate_limited_stream(spark, dataset, (n_bytes or 0) * 2 // 3)
