"""Salted joins for skewed join keys.

Spark's built-in skew handling does not apply when one side of the join is an aggregate, and only
triggers for partitions several times the typical size. Hot keys are therefore detected and salted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from lakepost.functions.sql_text import hash_is_in
from lakepost.session import is_small_input, get_shuffle_partitions

MAX_SALTS = 1000
SAMPLES_PER_SALT = 100


class HotKeys:
    """High-frequency values of ``key``, detected by sampling.

    Sampling affects a join's partition balance but not its result. Detection scans the input twice.
    """

    def __init__(self, df: DataFrame, key: str):
        spark = df.sparkSession
        self.n_rows = df.count()
        self._salts = min(MAX_SALTS, 8 * get_shuffle_partitions(spark))
        hot_key_hashes = []
        if not is_small_input(spark, self.n_rows):
            sample_df = df.sample(
                min(1.0, SAMPLES_PER_SALT * self._salts / self.n_rows), seed=1
            )
            key_counts_df = sample_df.groupBy(xxhash64(key)).count()
            # The number of keys above this threshold is roughly bounded by the number of salts.
            hot_key_hashes = [
                row[0]
                for row in key_counts_df.filter(
                    col("count") > SAMPLES_PER_SALT
                ).collect()
            ]
        self._is_hot = (
            expr(hash_is_in([key], hot_key_hashes)) if hot_key_hashes else None
        )

    def join(
        self, df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
    ) -> DataFrame:
        """Perform an inner, left or semi join with a lookup table that has one row per join key.

        ``on`` must include ``key``. Rows with a hot key are salted by content hash, so task retries
        assign the same salts, and the matching lookup row is replicated for every salt.
        """
        if self._is_hot is None:
            return df.join(lookup_df, list(on), how)
        n_salts = when(self._is_hot, self._salts).otherwise(1)
        salted_df = df.withColumn("_salt", pmod(F.hash(*df.columns), n_salts))
        replicated_df = lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), n_salts - 1))
        )
        return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")
