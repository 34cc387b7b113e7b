"""Match deliveries to subsequent scores without a many-to-many join."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from lakepost.functions import clock
from lakepost.operators.ordered import min_before, sum_before, with_running_aggregates

# Tie-breakers for equal timestamps in reverse time order. They make both interval bounds inclusive.
_SPAN_END, _SCORE, _SPAN_START = 0, 1, 2


def match_scores(events_df: DataFrame, max_wait: timedelta) -> DataFrame:
    """Match each delivery to the scores with the same ``utrnno`` that follow within ``max_wait``.

    ``events_df`` must contain ``is_score``, ``event_id``, ``utrnno`` and ``event_ts``. A join would
    produce every delivery-score pair of a transaction. Instead, each transaction's timeline is
    scanned once in reverse. The number of matches is the running score count at the interval start
    minus the count at its end, and the last score scanned is the earliest match.
    """
    event_micros = clock.to_micros(col("event_ts"))
    is_score = col("is_score")

    def build_timeline_point(kind: int, offset: timedelta = timedelta(0)) -> Column:
        return struct(
            (-event_micros - clock.duration_to_micros(offset)).alias("ago"),
            lit(kind).alias("kind"),
        )

    timeline_points = when(is_score, array(build_timeline_point(_SCORE))).otherwise(
        array(
            build_timeline_point(_SPAN_START), build_timeline_point(_SPAN_END, max_wait)
        )
    )
    can_match = col("utrnno").isNotNull() & col("event_ts").isNotNull()
    timeline_df = with_running_aggregates(
        events_df.filter(~is_score | can_match).select("*", inline(timeline_points)),
        keys=["utrnno"],
        order=["ago", "kind", "event_id"],
        n_met=sum_before(is_score.cast("int")),
        nearest=min_before(when(is_score, struct("event_ts", "event_id"))),
    )
    is_interval_start = col("kind") == _SPAN_START
    n_scores = F.sum(when(is_interval_start, col("n_met")).otherwise(-col("n_met")))
    wait_ms = clock.millis_between(col("event_ts"), col("nearest.event_ts"))

    def get_if_matched(value: Column) -> Column:
        return when(n_scores > 0, F.max(when(is_interval_start, value)))

    return (
        timeline_df.filter(~is_score)
        .groupBy(col("event_id").alias("delivery_id"), "utrnno", "event_ts")
        .agg(
            n_scores.alias("n_scores"),
            get_if_matched(col("nearest.event_id")).alias("summary_id"),
            get_if_matched(wait_ms).alias("wait_ms"),
        )
    )
