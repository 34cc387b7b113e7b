"""Labeling functions and feature extraction for candidate PII spans."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    coalesce,
    least,
    length,
    lit,
    lower,
    struct,
    transform,
    when,
)

from lakepost.llm.pii import gazetteers
from lakepost.llm.pii.finders import (
    PII_KINDS,
    PiiDetector,
    regex_alternation,
    find_candidates,
    extract_digits,
)

FOR, ABSTAIN, AGAINST = 1, 0, -1

LABELERS = ("form", "boundary", "gazetteer", "context")
# Number of distinct values of each categorical feature.
FEATURE_CARDINALITIES = {
    "kind": len(PII_KINDS),
    "length": 4,
    "digits": 3,
    "introduced": 2,
}


def extract_candidates(text: Column) -> Column:
    """Return all candidate spans with their ``start``, ``end``, ``from_base`` and ``features``.

    ``features`` is a struct of the labeler votes and categorical features, all small integers.
    """
    return transform(find_candidates(text, _build_candidate), _with_features)


def _build_candidate(finder: PiiDetector, match: Column) -> Column:
    """Build a candidate struct with the detector-specific fields for a match."""
    value = match["value"]
    before = lower(match["before"])
    return _struct(
        match=match,
        kind=lit(PII_KINDS.index(finder.kind)),
        from_base=lit(finder.base),
        form=_format_vote(finder, value),
        gazetteer=_vote(lower(value), finder.listed, finder.harmless),
        cued=_has_preceding_keyword(before, finder.cues) if finder.cues else lit(False),
    )


def _with_features(candidate: Column) -> Column:
    """Add the features shared by all detectors, so they appear only once in the query plan."""
    match = candidate["match"]
    value, before = match["value"], match["before"]
    n_chars = length(value)
    features = {
        "form": candidate["form"],
        "boundary": _boundary_vote(before, match["after"]),
        "gazetteer": candidate["gazetteer"],
        "context": _context_vote(lower(before), candidate["cued"]),
        "kind": candidate["kind"],
        "length": least(n_chars / 8, lit(FEATURE_CARDINALITIES["length"] - 1)),
        "digits": ceil(2 * length(extract_digits(value)) / n_chars),
        "introduced": before.rlike(r"""[:=] ?["']?\z"""),
    }
    return _struct(
        start=match["start"],
        end=match["end"],
        from_base=candidate["from_base"],
        features=_struct(
            **{name: column.cast("int") for name, column in features.items()}
        ),
    )


def _struct(**fields: Column) -> Column:
    return struct(*(column.alias(name) for name, column in fields.items()))


def _format_vote(finder: PiiDetector, value: Column) -> Column:
    """Vote on whether the span passes the detector's format or checksum validation."""
    if finder.check is None:
        return lit(ABSTAIN)
    return coalesce(2 * finder.check(value).cast("int") - 1, lit(ABSTAIN))


def _boundary_vote(before: Column, after: Column) -> Column:
    """Vote against a span that is embedded in a longer word or number."""
    continues_after = after.rlike(r"^(?:[\p{L}0-9]|[.-][0-9])")
    is_embedded = before.rlike(r"(?:[\p{L}0-9]|[0-9][.-])\z") | continues_after
    return when(is_embedded, AGAINST).otherwise(ABSTAIN)


def _context_vote(before: Column, has_pii_cue: Column) -> Column:
    """Vote against a span after a non-personal identifier cue, otherwise for it after a PII cue."""
    has_identifier_cue = _has_preceding_keyword(
        before, regex_alternation(gazetteers.IDENTIFIER_CUES)
    )
    return when(has_identifier_cue, AGAINST).when(has_pii_cue, FOR).otherwise(ABSTAIN)


def _has_preceding_keyword(before: Column, keyword_pattern: str) -> Column:
    """Check whether a keyword precedes the span, allowing one short word in between."""
    gap_pattern = r"(?:\P{L}{1,3}\p{L}{1,6})?[^\p{L}0-9]{0,5}"
    return before.rlike(rf"(?<!\p{{L}})(?:{keyword_pattern}){gap_pattern}\z")


def _vote(
    text: Column, positive_pattern: str | None, negative_pattern: str | None
) -> Column:
    vote = lit(ABSTAIN)
    for pattern, label in ((positive_pattern, FOR), (negative_pattern, AGAINST)):
        if pattern:
            vote = when(text.rlike(pattern), label).otherwise(vote)
    return vote
