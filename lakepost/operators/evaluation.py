"""Prevent Spark from evaluating an expensive expression more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a single-row generator so that each is evaluated only once.

    Predicate pushdown moves a filter on a regular column below its projection, duplicating the
    column's entire expression. A generator acts as a barrier to this optimization.
    """
    columns_struct = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(columns_struct)))
