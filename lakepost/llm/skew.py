"""Salted many-to-one joins that spread skewed keys across tasks.

Every row gets a salt. A pre-aggregated bitmask records which salts occur with each key, and the
key's lookup row is replicated for those salts only. A rare key needs one copy, a hot key is spread
across all salts, and nothing has to be sampled, collected or broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr, lit, pmod, xxhash64

from lakepost.session import get_shuffle_partitions

SALT, MASKS = "_salt", "_salt_masks"
MAX_MASKS = 32


def with_group_aggregates(
    df: DataFrame,
    key: str,
    salt_by: str,
    *aggregates: Column,
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row, like a window function. Drop groups that fail ``having``."""
    salted_df, masks = _add_salt(df, salt_by)
    groups = salted_df.groupBy(key).agg(masks, *aggregates)
    if having is not None:
        groups = groups.filter(having)
    return salted_df.join(_replicate_per_salt(groups), [key, SALT]).drop(SALT)


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left-join ``df`` with a lookup table that has at most one row per key."""
    salted_df, masks = _add_salt(df, salt_by)
    matched_lookup_df = salted_df.groupBy(key).agg(masks).join(lookup_df, key)
    return salted_df.join(
        _replicate_per_salt(matched_lookup_df), [key, SALT], "left"
    ).drop(SALT)


def _add_salt(df: DataFrame, salt_by: str) -> tuple[DataFrame, Column]:
    # One salt per three shuffle partitions is enough to balance a key with a third of all rows.
    n_masks = min(MAX_MASKS, 1 + get_shuffle_partitions(df.sparkSession) // (3 * 64))
    salt = pmod(xxhash64(salt_by), lit(64 * n_masks)).cast("int")
    masks = [
        expr(f"bit_or(if({SALT} div 64 = {i}, shiftleft(1L, {SALT} % 64), 0L))")
        for i in range(n_masks)
    ]
    return df.withColumn(SALT, salt), array(*masks).alias(MASKS)


def _replicate_per_salt(groups: DataFrame) -> DataFrame:
    salts = expr(
        f"filter(sequence(0, 64 * size({MASKS}) - 1), s -> getbit({MASKS}[s div 64], s % 64) = 1)"
    )
    return groups.withColumn(SALT, explode(salts)).drop(MASKS)
