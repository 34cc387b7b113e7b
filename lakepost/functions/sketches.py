"""Fixed-size, mergeable HyperLogLog (HLL) sketches for approximate distinct counts."""

from __future__ import annotations

from lakepost.functions.sql_text import identifier

# 2 ** 14 registers give a standard error of 0.8% and use at most 16 KB.
REGISTER_BITS = 14


def distinct(column: str) -> str:
    """Return SQL that aggregates a column's distinct non-null values into an HLL sketch.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    value = identifier(column)
    return (
        f"hll_sketch_agg(if({value} IS NULL, NULL, xxhash64({value})), {REGISTER_BITS})"
    )
