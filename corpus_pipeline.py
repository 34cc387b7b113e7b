"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage fits any model it needs on its own input, and its output is materialized to shared
storage before the next stage starts, so losing an executor recomputes at most part of one stage.
Texts are never truncated, empty input produces empty output, and extra columns, regardless of
name, pass through unchanged in every stage except the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from lakepost.llm.language_id import filter_identified_documents, train_language_model
from lakepost.llm.near_duplicates import drop_near_duplicates
from lakepost.llm.pii.learning import learn_span_classifier
from lakepost.llm.pii.spans import redact_documents
from lakepost.llm.plans import read_documents, sequence_layout
from lakepost.workspace import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or are not mainly in one labelled language.

    A document's own label may be null. If all labels are null, every text with a letter is kept.
    """
    return filter_identified_documents(docs, train_language_model(docs))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (5-word shingles, similarity 0.8).

    Identical rows are deduplicated. Blank texts and rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags and update ``n_chars``. All rows are kept and nulls are preserved."""
    redacted = redact_documents(docs, learn_span_classifier(docs))
    return redacted.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack the tokens into sequences. Null text is treated as empty."""
    return sequence_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage_fn in STAGES:
        docs = materialize(stage_fn(spark, docs, sf_dir), name)
    return docs
