"""Train a span classifier from labeler votes, without any labelled data.

Spark counts the candidates for each combination of votes and categorical features. These counts are
sufficient statistics for training, and there are at most 19,440 of them for any corpus.
Expectation-maximisation estimates each labeler's reliability (Dawid and Skene, 1979), giving each
combination a soft label. A logistic regression on the votes and features is fitted to those labels.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import inline, lit

from lakepost.llm.expressions import sanitise_text
from lakepost.llm.pii.labelers import (
    ABSTAIN,
    FEATURE_CARDINALITIES,
    FOR,
    LABELERS,
    extract_candidates,
)

# Prior probability that a candidate is PII, which applies when every labeler abstains.
CLASS_BALANCE = 0.3
# Prior on labeler reliability, and its weight in the estimate. A prior is needed because
# votes alone cannot distinguish a labeler that is always right from one that is always wrong.
PRIOR_RELIABILITY = 0.9
PRIOR_SHARE = 0.3
# Weight of the training examples with a masked vote, relative to the unmasked ones.
VOTE_DROPOUT_RATE = 0.2
L2_PENALTY = 0.01
MAX_ROUNDS, TOLERANCE = 200, 1e-9


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression weights and the estimated labeler reliabilities used to train them."""

    reliabilities: dict[str, float]
    bias: float
    vote_weights: dict[str, float]
    category_weights: dict[str, list[float]]

    def accepts(self, features: Column) -> Column:
        """Return whether the predicted PII probability for these features exceeds 0.5."""
        vote_terms = [
            features[name] * weight for name, weight in self.vote_weights.items()
        ]
        category_terms = [
            lit(weights)[features[name]]
            for name, weights in self.category_weights.items()
        ]
        return sum(vote_terms + category_terms, lit(self.bias)) > 0


def learn_span_classifier(
    documents: DataFrame, text_col: str = "text"
) -> SpanClassifier:
    """Train on all candidate spans in the corpus, falling back to the priors if there are none."""
    features_df = documents.select(
        inline(extract_candidates(sanitise_text(text_col))["features"])
    )
    count_rows = (
        features_df.groupBy(*LABELERS, *FEATURE_CARDINALITIES).count().collect()
    )
    return fit({tuple(row[:-1]): row["count"] for row in sorted(count_rows)})


def fit(counts: Mapping[tuple[int, ...], int]) -> SpanClassifier:
    """Fit a classifier to counts keyed by votes then categorical features, in declared order."""
    n_votes = len(LABELERS)
    vote_counts: Counter[tuple[int, ...]] = Counter()
    for combination, count in counts.items():
        vote_counts[combination[:n_votes]] += count
    reliabilities = estimate_reliabilities(vote_counts, n_votes)

    features = np.array(list(counts), int).reshape(
        -1, n_votes + len(FEATURE_CARDINALITIES)
    )
    one_hot = [
        np.eye(n)[values]
        for n, values in zip(FEATURE_CARDINALITIES.values(), features.T[n_votes:])
    ]
    design = np.column_stack([np.ones(len(features)), features[:, :n_votes], *one_hot])
    prior_weights = np.zeros(design.shape[1])
    prior_weights[: 1 + n_votes] = [
        _logit(prob) for prob in (CLASS_BALANCE, *reliabilities)
    ]
    labels = np.array(
        [
            _posterior_probability(combination[:n_votes], reliabilities)
            for combination in counts
        ]
    )
    weights = _fit_logistic_regression(
        design, labels, np.array(list(counts.values())), prior_weights
    )

    bias, vote_weights, *category_weights = np.split(
        weights, np.cumsum([1, n_votes, *FEATURE_CARDINALITIES.values()])[:-1]
    )
    return SpanClassifier(
        dict(zip(LABELERS, reliabilities)),
        bias.item(),
        dict(zip(LABELERS, vote_weights.tolist())),
        {
            name: values.tolist()
            for name, values in zip(FEATURE_CARDINALITIES, category_weights)
        },
    )


def estimate_reliabilities(
    counts: Mapping[tuple[int, ...], int], n_labelers: int
) -> list[float]:
    """Estimate each labeler's accuracy when it does not abstain, using expectation-maximisation."""
    reliabilities = [PRIOR_RELIABILITY] * n_labelers
    for _ in range(MAX_ROUNDS):
        expected_correct, vote_totals = [0.0] * n_labelers, [0] * n_labelers
        for votes, count in counts.items():
            posterior = _posterior_probability(votes, reliabilities)
            for labeler, vote in enumerate(votes):
                if vote != ABSTAIN:
                    expected_correct[labeler] += count * (
                        posterior if vote == FOR else 1 - posterior
                    )
                    vote_totals[labeler] += count
        accuracies = [
            correct / n if n else PRIOR_RELIABILITY
            for correct, n in zip(expected_correct, vote_totals)
        ]
        updated = [
            PRIOR_SHARE * PRIOR_RELIABILITY + (1 - PRIOR_SHARE) * accuracy
            for accuracy in accuracies
        ]
        if math.dist(updated, reliabilities) < TOLERANCE:
            break
        reliabilities = updated
    return reliabilities


def _posterior_probability(votes: tuple[int, ...], reliabilities: list[float]) -> float:
    log_likelihood_ratio = sum(
        vote * _logit(prob) for vote, prob in zip(votes, reliabilities)
    )
    return 1 / (1 + math.exp(-_logit(CLASS_BALANCE) - log_likelihood_ratio))


def _logit(prob: float) -> float:
    return math.log(prob / (1 - prob))


def _fit_logistic_regression(
    design: np.ndarray, labels: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression to soft labels by Newton's method, regularised towards ``prior``.

    The data is augmented with copies of each example that mask one vote at a time. Otherwise the
    model would only reproduce the votes and learn nothing about spans where a labeler abstains.
    """
    n_votes = len(LABELERS)
    masked_designs = [
        design * (np.arange(design.shape[1]) != 1 + vote_idx)
        for vote_idx in range(n_votes)
    ]
    sample_weights = counts / max(counts.sum(), 1)
    design, labels = np.vstack([design, *masked_designs]), np.tile(labels, 1 + n_votes)
    sample_weights = np.concatenate(
        [sample_weights, np.tile(sample_weights * VOTE_DROPOUT_RATE / n_votes, n_votes)]
    )
    weights = prior.copy()
    for _ in range(MAX_ROUNDS):
        probs = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (sample_weights * (probs - labels)) + L2_PENALTY * (
            weights - prior
        )
        hessian = (design.T * sample_weights * probs * (1 - probs)) @ design
        step = np.linalg.solve(hessian + L2_PENALTY * np.eye(len(weights)), gradient)
        weights -= step
        if np.abs(step).max() < TOLERANCE:
            break
    return weights
