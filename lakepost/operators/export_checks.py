"""Dry-run checks that report how an export would change text values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, octet_length, when

from lakepost.functions import xml
from lakepost.operators.batching import get_batch_key_columns


def audit_texts(records_df: DataFrame, field: str, tag: str, by: str) -> DataFrame:
    """Count the text values affected by each rewrite and the bytes to send, grouped by ``by``."""
    text = col(field)
    element = xml.element(records_df.schema[field], tag)
    sized_df = records_df.withColumn("_size", octet_length(element).cast("long"))
    return sized_df.groupBy(by).agg(
        count("*").alias("n_records"),
        count_if(text == "").alias("n_empty"),
        count_if(text.contains(",")).alias("n_comma"),
        count_if(xml.has_line_break(text)).alias("n_line_break"),
        count_if(xml.needs_escape(text)).alias("n_escaped"),
        F.sum(octet_length(text)).alias("text_bytes"),
        F.sum("_size").alias("element_bytes"),
        F.max("_size").alias("max_element_bytes"),
    )


def find_one_line_losses(batched_df: DataFrame, field: str) -> DataFrame:
    """Return the records a one-line export loses or changes, with ``fate`` and ``received_text``.

    ``batched_df`` must contain each record's shard, batch and ordinal. A record is ``lost`` if it
    follows a line break in its batch, ``cut`` if it is truncated at its own line break, or
    ``altered`` if its commas are replaced.
    """
    text = col(field)
    has_line_break = xml.has_line_break(text)
    batch_window = Window.partitionBy(*get_batch_key_columns(batched_df, ["shard"]))
    first_break_ordinal = F.min(when(has_line_break, col("ordinal"))).over(batch_window)
    loss_type = (
        when(col("ordinal") > first_break_ordinal, "lost")
        .when(has_line_break, "cut")
        .when(text.contains(","), "altered")
    )
    received_text = xml.replace_commas(xml.first_line(text))
    return (
        batched_df.withColumn("fate", loss_type)
        .filter(col("fate").isNotNull())
        .withColumn("received_text", when(col("fate") != "lost", received_text))
    )
