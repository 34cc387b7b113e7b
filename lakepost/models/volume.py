"""Forecasts of hourly record counts, for sizing import limits and schedules."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    explode,
    floor,
    lit,
    map_from_entries,
    sequence,
    struct,
    timestamp_add,
    try_element_at,
    when,
)

from lakepost.errors import require_positive
from lakepost.functions import clock
from lakepost.operators.evaluation import with_columns_evaluated_once

HOURS_PER_WEEK = 7 * 24

# Pseudo-count that shrinks each day-of-week factor towards the average.
PRIOR_RECORDS = 20.0


def forecast_week(
    records: DataFrame, key: str, timestamp: Column, start: datetime, weeks: int
) -> DataFrame:
    """Train on ``weeks`` full weeks from ``start`` and forecast each hour of the following week.

    The forecast for a key is its hour-of-day mean multiplied by its day-of-week factor.
    Returns ``key``, ``hour_start``, ``n_actual`` and ``n_forecast`` for the keys seen in training.
    Records are aggregated by hour first, so later steps process only a few hundred rows per key.
    """
    require_positive(weeks=weeks)
    training_hours = weeks * HOURS_PER_WEEK
    total_hours = (weeks + 1) * HOURS_PER_WEEK
    hour = col("hour")
    is_training = col("hour") < training_hours
    elapsed_micros = clock.micros_between(clock.timestamp_literal(start), timestamp)
    elapsed_hours = clock.floor_div(
        elapsed_micros, clock.duration_to_micros(timedelta(hours=1))
    )
    hourly_counts = (
        with_columns_evaluated_once(records, hour=elapsed_hours)
        .filter(col(key).isNotNull() & hour.between(0, total_hours - 1))
        .groupBy(key, "hour")
        .count()
    )
    sparse_series = hourly_counts.groupBy(key).agg(
        map_from_entries(collect_list(struct("hour", "count"))).alias("counts"),
        bool_or(is_training).alias("is_known"),
    )
    dense_series = (
        sparse_series.filter("is_known")
        .withColumn(
            "hour", explode(sequence(lit(0), lit(total_hours - 1).cast("long")))
        )
        .select(key, "hour", try_element_at("counts", hour).alias("n_actual"))
        .fillna({"n_actual": 0})
    )

    def sum_training_counts(*partition_cols: Column) -> Column:
        return F.sum(when(is_training, col("n_actual"))).over(
            Window.partitionBy(key, *partition_cols)
        )

    hour_mean = sum_training_counts(hour % 24) / (7 * weeks)
    weekday_total = sum_training_counts(floor(hour / 24) % 7)
    average_total = sum_training_counts() / 7
    weekday_factor = (weekday_total + PRIOR_RECORDS) / (average_total + PRIOR_RECORDS)
    hour_start = timestamp_add("HOUR", hour, clock.timestamp_literal(start)).alias(
        "hour_start"
    )
    return (
        dense_series.withColumn("n_forecast", hour_mean * weekday_factor)
        .filter(~is_training)
        .select(key, hour_start, "n_actual", "n_forecast")
    )
