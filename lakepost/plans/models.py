"""Machine learning plans for clustering, forecasting and scoring."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string

from lakepost.functions import clock
from lakepost.jobs import exporting
from lakepost.models import refusals, shapes, volume
from lakepost.plans import tables
from lakepost.plans.exports import SCORE_EXPORT
from lakepost.schemas import CARD_NULLABLE
from lakepost.session import ensure_min_partitions
from lakepost.sources.datasets import SAMPLING_COLUMN


def message_shape_clusters(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Cluster messages by which fields are populated and store the cluster centroids.

    The clusters represent the message types sharing the wide schema, making them candidates for
    separate tables. A large ``distance`` indicates an outlier.
    """
    messages = ensure_min_partitions(tables.read(spark, data_dir, "queue_messages"))
    clusters = shapes.cluster_shapes(messages, CARD_NULLABLE, k)
    with tables.new_store(spark, "shape-clusters").transaction("clusters") as txn:
        txn.write(mean_shapes=clusters.means)
    return clusters.deliveries


def import_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 4, 1),
    training_weeks: int = 3,
) -> DataFrame:
    """Fit each institution's seasonality and forecast hourly volume for the following week.

    Use the forecast to plan import limits and schedules. ``n_actual`` is included for evaluation.
    """
    cards = tables.read(spark, data_dir, "card_transactions")
    event_time = clock.timestamp_from_digits(col("switch_date"), col("switch_time"))
    return volume.forecast_week(cards, "inst_id", event_time, start, training_weeks)


def score_and_export(
    spark: SparkSession, data_dir: str, cutoff_date: int = 20240422
) -> DataFrame:
    """Train a refusal probability model, then score transactions and export the scores.

    This links the import and export pipelines. Stored transactions before ``cutoff_date`` are used
    for training, and those on or after it are scored. The model is saved in the store. Returns each
    scored transaction with its actual outcome.
    """
    cards = refusals.with_outcome(
        tables.read_with_draw(spark, data_dir, "card_transactions")
    )
    store = tables.new_store(spark, "refusal-scores")
    model = refusals.train(cards.filter(col("switch_date") < cutoff_date))
    model.save(f"{store.folder}/model")

    scored = refusals.score(cards.filter(col("switch_date") >= cutoff_date), model)
    with store.transaction("score") as txn:
        txn.write(
            scores=scored.select(
                "utrnno", "utrnno_mq", "refused", "score", SAMPLING_COLUMN
            )
        )
    score_text = format_string("txn=%s,refusal:%s", "utrnno", "score")
    formatted_scores = store.read("scores").withColumn("transaction_scores", score_text)
    exporting.export_data(
        formatted_scores, replace(SCORE_EXPORT, order_by=[SAMPLING_COLUMN]), store
    )
    return store.read("scores").drop(SAMPLING_COLUMN)
