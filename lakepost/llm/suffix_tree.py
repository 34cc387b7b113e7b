"""A probabilistic suffix tree (Ron, Singer and Tishby, 1996), built one level at a time.

A state is a context: the symbols immediately preceding a position. It stores the smoothed
probability of each frequent successor, and backs off to its longest proper suffix for the remaining
mass. A context becomes a state only if its distribution diverges enough from that suffix's.

Each level is stored as a delta from the previous one. A symbol's log10 probability under the
longest matching state is its log10 probability at the root, plus the ``log_escape`` of every state
that ends just before it, plus the ``gain`` of every sequence that ends with it.

``build_next_level`` builds a level from a DataFrame of counts. ``branch_gains`` computes the same
level for contexts whose occurrences are all in one task, and applies it to them immediately.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log, log10, struct, when


class Smoothing(NamedTuple):
    """Parameters for probability smoothing and context pruning.

    ``discount`` is subtracted from each frequent successor's count. The discounted mass and
    ``strength`` pseudo-counts are redistributed according to the suffix's distribution. A context
    is retained if its KL divergence from its suffix, in nats, is at least ``min_divergence``.
    """

    discount: float = 1.0
    strength: float = 100.0
    min_divergence: float = 0.005


def build_next_level(
    previous_level: DataFrame, sequences: DataFrame, smoothing: Smoothing
) -> DataFrame:
    """Build the level after ``previous_level``, which has ``key``, count ``n`` and ``chance``.

    ``sequences`` holds the frequent sequences that are one symbol longer: ``key``, ``n``, and the
    keys of their ``context`` (without the last symbol) and ``suffix`` (without the first).

    Returns ``key``, ``n``, the probability ``chance``, and ``gain`` if the context is a state. One
    row per state also has ``state``, a struct of its ``key``, ``n`` and ``log_escape``.
    """
    # A context has one row per distinct successor, regardless of how often it occurs.
    context_window = Window.partitionBy("context")

    def sum_by_context(value: Column) -> Column:
        return F.sum(value).over(context_window)

    n, n_context, backoff_prob, prob, escape = map(
        col, "n n_context inherited own escape".split()
    )
    suffixes = previous_level.select(
        col("key").alias("suffix"), col("chance").alias("inherited")
    )
    contexts = previous_level.select(col("key").alias("context"), n.alias("n_context"))
    total_mass = n_context + smoothing.strength
    backoff_mass = smoothing.strength + smoothing.discount * sum_by_context(lit(1))
    n_rare = n_context - sum_by_context(n)
    rare_backoff_prob = when(n_rare > 0, 1 - sum_by_context(backoff_prob)).otherwise(
        1.0
    )
    smoothed_df = (
        sequences.join(suffixes, "suffix")
        .join(contexts, "context")
        .select(
            "*",
            ((n - smoothing.discount + backoff_mass * backoff_prob) / total_mass).alias(
                "own"
            ),
            ((n_rare / rare_backoff_prob + backoff_mass) / total_mass).alias("escape"),
            (col("key") == F.min("key").over(context_window)).alias("is_first"),
        )
    )
    divergence = sum_by_context(prob * log(prob / backoff_prob)) + (
        1 - sum_by_context(prob)
    ) * log(escape)
    is_retained = col("retained")
    state = struct(
        col("context").alias("key"),
        n_context.alias("n"),
        log10(escape).alias("log_escape"),
    )
    return smoothed_df.withColumn(
        "retained", divergence >= smoothing.min_divergence
    ).select(
        "key",
        "n",
        when(is_retained, prob).otherwise(backoff_prob).alias("chance"),
        when(is_retained, log10(prob / backoff_prob / escape)).alias("gain"),
        when(is_retained & col("is_first"), state).alias("state"),
    )


def branch_gains(
    contexts: np.ndarray,
    sequences: np.ndarray,
    training: np.ndarray,
    log_chances: np.ndarray,
    min_count: int,
    smoothing: Smoothing,
) -> np.ndarray:
    """Return each position's log10 probability gain over the previous level's ``log_chances``.

    Each position has a context key and a sequence key (the context plus its symbol). The input must
    include every position that follows these contexts. Only ``training`` positions are counted.
    """
    context_ids = pd.factorize(contexts)[0]
    sequence_ids = pd.factorize(sequences)[0]
    n_context = np.bincount(context_ids, training)
    sequence_counts = np.bincount(sequence_ids, training)
    sequence_positions = np.empty(len(sequence_counts), np.int64)
    sequence_positions[sequence_ids] = np.arange(len(sequence_ids))
    frequent_ids = np.flatnonzero(sequence_counts >= min_count)
    n = sequence_counts[frequent_ids]
    state_ids = context_ids[sequence_positions[frequent_ids]]
    backoff_prob = 10 ** log_chances[sequence_positions[frequent_ids]]

    def sum_by_context(values: np.ndarray) -> np.ndarray:
        return np.bincount(state_ids, values, len(n_context))

    total_mass = n_context + smoothing.strength
    backoff_mass = smoothing.strength + smoothing.discount * sum_by_context(
        np.ones(len(n))
    )
    n_rare = n_context - sum_by_context(n)
    rare_backoff_prob = np.where(n_rare > 0, 1 - sum_by_context(backoff_prob), 1.0)
    prob = (
        n - smoothing.discount + backoff_mass[state_ids] * backoff_prob
    ) / total_mass[state_ids]
    escape = (n_rare / rare_backoff_prob + backoff_mass) / total_mass
    divergence = sum_by_context(prob * np.log(prob / backoff_prob)) + (
        1 - sum_by_context(prob)
    ) * np.log(escape)
    gains = np.log10(escape)[context_ids[sequence_positions]]
    gains[frequent_ids] = np.log10(prob / backoff_prob)
    return np.where(
        (divergence >= smoothing.min_divergence)[context_ids], gains[sequence_ids], 0.0
    )
