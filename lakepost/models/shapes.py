"""Cluster messages that share a wide schema by which fields they populate."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_intersect,
    array_join,
    col,
    collect_list,
    count,
    expr,
    floor,
    lit,
    md5,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    zip_with,
)

from lakepost.functions.sql_text import string_array
from lakepost.operators.decoding import non_null_field_names
from lakepost.operators.salting import HotKeys
from lakepost.schemas import RecordSchema
from lakepost.workspace import materialize


class ShapeClusters(NamedTuple):
    """Cluster assignment and distance per delivery, and size and centroid per cluster."""

    deliveries: DataFrame
    means: DataFrame


def cluster_shapes(
    messages: DataFrame, schema: RecordSchema, k: int, seed: int = 0
) -> ShapeClusters:
    """Group deliveries whose payloads are JSON objects into at most ``k`` clusters.

    A shape is a binary vector with a 1 for each non-null field. K-means runs on the distinct shapes,
    weighted by delivery count, which gives the same clusters at far lower cost. It can converge to
    a poor local optimum, so it is used only if it beats a baseline that bins by non-null field count.
    """
    field_names = expr(string_array(schema.names))
    non_null_fields = array_join(
        array_intersect(field_names, non_null_field_names(schema)), ","
    ).alias("filled")
    deliveries = materialize(
        messages.select("delivery_id", non_null_fields), "shapes"
    ).dropna()
    shapes = materialize(_distinct_shapes(deliveries, field_names), "distinct-shapes")

    baseline_cluster = floor(col("n_fields") / (len(schema.fields) // k + 1)).cast(
        "int"
    )
    if k == 1 or shapes.isEmpty():
        predictions = shapes.withColumn("prediction", baseline_cluster)
    else:
        features_df = shapes.withColumn("features", array_to_vector("shape"))
        predictions = (
            KMeans(k=k, seed=seed, weightCol="weight")
            .fit(features_df)
            .transform(features_df)
        )
    cluster_by_method = posexplode(array("prediction", baseline_cluster)).alias(
        "method", "cluster_no"
    )
    candidates = predictions.select("*", cluster_by_method)

    centroids = materialize(_compute_centroids(candidates), "shape-means")
    costs = centroids.groupBy("method").agg(F.sum("cost").alias("cost"))
    best_method = costs.agg(F.min(struct("cost", "method"))["method"]).first()[0]
    centroids = centroids.filter(col("method") == lit(best_method))
    squared_diffs = zip_with(
        "shape", "mean_shape", lambda x, mean: (x - mean) * (x - mean)
    )
    # Use a salted join on a digest: a few shapes cover most deliveries, and field lists are long.
    digest = unhex(md5("filled")).alias("digest")
    assignments = candidates.join(centroids, ["method", "cluster_no"]).select(
        digest, "n_fields", "cluster_no", _array_sum(squared_diffs).alias("distance")
    )
    delivery_digests = deliveries.select("delivery_id", digest)
    cluster_lookup = materialize(assignments, "placed-shapes")
    joined_df = HotKeys(delivery_digests, "digest").join(
        delivery_digests, cluster_lookup, ["digest"], "inner"
    )
    return ShapeClusters(
        deliveries=joined_df.drop("digest"),
        means=centroids.select("cluster_no", "n_deliveries", "mean_shape"),
    )


def _distinct_shapes(deliveries: DataFrame, field_names: Column) -> DataFrame:
    """Return each distinct ``filled`` field list with its ``weight``, ``shape`` and ``n_fields``."""
    shape = transform(
        field_names, lambda name: array_contains("listed", name).cast("double")
    )
    return (
        deliveries.groupBy("filled")
        .agg(count("*").alias("weight"), split("filled", ",").alias("listed"))
        .select("filled", "weight", shape.alias("shape"))
        .withColumn("n_fields", _array_sum(col("shape")).cast("int"))
    )


def _compute_centroids(assignments: DataFrame) -> DataFrame:
    """Compute the size, centroid and within-cluster sum of squares per method and cluster."""
    cluster_size = F.sum("weight")
    n_non_null = F.sum(col("weight") * col("col").cast("long"))
    field_means = (
        assignments.select("method", "cluster_no", "weight", posexplode("shape"))
        .groupBy("method", "cluster_no", "pos")
        .agg(
            cluster_size.alias("n_deliveries"),
            (n_non_null / cluster_size).alias("mean"),
        )
    )
    return field_means.groupBy("method", "cluster_no", "n_deliveries").agg(
        sort_array(collect_list(struct("pos", "mean")))["mean"].alias("mean_shape"),
        F.sum(col("n_deliveries") * col("mean") * (1 - col("mean"))).alias("cost"),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
