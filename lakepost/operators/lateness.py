"""Detect deliveries that arrive after the watermark has passed the end of their window.

The watermark here is exact: the maximum event time of all earlier deliveries. Spark's built-in
watermark only advances between micro-batches, so its results would depend on how input is batched.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode, struct, when

from lakepost.errors import OptionError
from lakepost.functions import clock
from lakepost.operators.ordered import max_before, min_before, with_running_aggregates
from lakepost.operators.salting import HotKeys
from lakepost.sources.queues import ARRIVAL_ORDER, message_time
from lakepost.workspace import materialize

ON_TIME = "on_time"
LATE = "late"
DROPPED = "dropped"


def find_late_deliveries(
    messages_df: DataFrame, window_duration: timedelta
) -> DataFrame:
    """Return the deliveries that would be dropped with a per-queue watermark and no allowed lateness.

    Adds ``window_start``, ``watermark_ts`` and ``late_ms``. A delivery with a null ``sent_ts`` is
    never late.
    """
    sent_ts = col("sent_ts")
    timestamped_df = messages_df.filter(sent_ts.isNotNull())
    watermarked_df = with_running_aggregates(
        timestamped_df, ["queue_name"], ARRIVAL_ORDER, watermark_ts=max_before(sent_ts)
    )
    late_ms = clock.millis_between(
        col("window_start") + window_duration, col("watermark_ts")
    )
    return (
        watermarked_df.withColumn(
            "window_start", clock.window_start(sent_ts, window_duration)
        )
        .withColumn("late_ms", late_ms)
        .filter(col("late_ms") >= 0)
    )


def with_timeliness(
    messages_df: DataFrame,
    window_duration: timedelta,
    allowed_lateness: timedelta,
    watermark: datetime | None = None,
) -> DataFrame:
    """Add ``window_start`` and ``timeliness``, using one global watermark for all queues.

    ``watermark`` is the watermark from previously processed input. To avoid sorting the deliveries,
    each is compared with only two others: the one that closed its window and the one that expired
    the window's allowed lateness.
    """
    if allowed_lateness < timedelta(0):
        raise OptionError(
            f"the allowed lateness must not be negative, not {allowed_lateness}"
        )
    windowed_df = messages_df.withColumn(
        "window_start", clock.window_start(message_time(), window_duration)
    )
    arrival_key = struct(*ARRIVAL_ORDER)
    initial_watermark = clock.timestamp_literal(watermark)
    window_end = col("window_start") + window_duration
    timeliness = (
        when(
            (initial_watermark >= window_end + allowed_lateness)
            | (arrival_key > col("expired_by")),
            DROPPED,
        )
        .when(
            (initial_watermark >= window_end) | (arrival_key > col("closed_by")), LATE
        )
        .otherwise(ON_TIME)
    )
    deadlines_df = _compute_window_deadlines(
        windowed_df, window_duration, allowed_lateness
    )
    joined_df = HotKeys(windowed_df, "window_start").join(
        windowed_df, deadlines_df, ["window_start"], "inner"
    )
    return joined_df.select(*windowed_df.columns, timeliness.alias("timeliness"))


def _compute_window_deadlines(
    windowed_df: DataFrame, window_duration: timedelta, allowed_lateness: timedelta
) -> DataFrame:
    """Return each window's ``closed_by`` and ``expired_by`` arrival keys, or null if not reached.

    A delivery closes all windows before its own, and expires all windows before the one that
    contains its event time minus the allowed lateness.
    """
    oldest_open_window = clock.window_start(
        message_time() - allowed_lateness, window_duration
    )
    triggers_df = windowed_df.withColumn("oldest_open", oldest_open_window).select(
        struct(*ARRIVAL_ORDER).alias("arrival"),
        posexplode(array("window_start", "oldest_open")).alias(
            "effect", "window_start"
        ),
    )
    first_arrivals_df = triggers_df.groupBy("window_start").agg(
        F.min(when(col("effect") == 0, col("arrival"))).alias("closes"),
        F.min(when(col("effect") == 1, col("arrival"))).alias("expires"),
    )
    return with_running_aggregates(
        materialize(
            first_arrivals_df.withColumn("age", -clock.to_micros(col("window_start"))),
            "window-firsts",
        ),
        keys=[],
        order=["age"],
        closed_by=min_before(col("closes")),
        expired_by=min_before(col("expires")),
    )
