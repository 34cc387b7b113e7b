"""Logistic regression model for the probability that a card transaction is refused."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, floor, greatest, lit, log10

from lakepost.workspace import materialize

APPROVED_CODE = "00"
CATEGORICAL_COLUMNS = ("trans_type", "terminal_type", "merchant", "acqinstcc")
N_HASHED_FEATURES = 4096


def with_outcome(transactions: DataFrame) -> DataFrame:
    """Keep transactions that have a response code and add the ``refused`` label."""
    response_code = col("respcode")
    return transactions.filter(response_code != "").withColumn(
        "refused", response_code != APPROVED_CODE
    )


def train(labeled_df: DataFrame) -> LogisticRegressionModel:
    """Fit the model, which can be saved and loaded like any Spark ML model.

    Transactions with identical features and labels are aggregated into weighted examples first, so
    each iteration scans the distinct examples instead of the full table.
    """
    features = _feature_columns()
    label = col("refused").cast("double").alias("label")
    examples = labeled_df.select(
        *(value.alias(name) for name, value in features.items()), label
    )
    # One featureless example per class acts as a prior and lets training succeed on any input.
    prior_examples = labeled_df.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label"
    )
    all_examples = examples.unionByName(prior_examples, allowMissingColumns=True)
    weighted_examples = materialize(
        all_examples.groupBy(*examples.columns).count(), "examples"
    )
    estimator = LogisticRegression(
        weightCol="count", regParam=0.001, maxIter=25, tol=1e-4
    )
    return estimator.fit(_hash_features(weighted_examples, list(features)))


def score(transactions: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add ``score``, the predicted refusal probability. Rows with null inputs are also scored."""
    features = _feature_columns()
    scored_df = model.transform(
        _hash_features(transactions.withColumns(features), list(features))
    )
    refusal_prob = vector_to_array(col("probability"))[1]
    return scored_df.select(*transactions.columns, refusal_prob.alias("score"))


def _hash_features(df: DataFrame, feature_cols: list[str]) -> DataFrame:
    """Apply feature hashing, which needs no vocabulary and tolerates unseen categories."""
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=N_HASHED_FEATURES
    )
    return hasher.transform(df)


def _feature_columns() -> dict[str, Column]:
    """Build the features: log amount (numeric and binned), insufficient-funds flag and category codes."""
    log_amount = log10(greatest("reqamt", lit(1)))
    categorical_features = {
        "amount_step": floor(log_amount * 2),
        "exceeds_funds": col("reqamt") > col("card_abal"),
        **{name: col(name) for name in CATEGORICAL_COLUMNS},
    }
    string_features = {
        f"{name}_is": coalesce(value.cast("string"), lit("unknown"))
        for name, value in categorical_features.items()
    }
    return {"magnitude": floor(log_amount * 10) / 10, **string_features}
