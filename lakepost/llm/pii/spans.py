"""Detect and redact PII spans in text. Neither operation requires a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_max,
    array_prepend,
    concat_ws,
    greatest,
    length,
    lit,
    make_valid_utf8,
    printf,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from lakepost.llm.expressions import extract_spans, let, prefix_scan, sanitise_text
from lakepost.llm.pii.finders import PII_KINDS
from lakepost.llm.pii.labelers import FOR, extract_candidates
from lakepost.llm.pii.learning import SpanClassifier


def detect_pii_spans(text: Column | str, classifier: SpanClassifier) -> Column:
    """Return an array of (``kind``, ``start``, ``end``, ``base``) sorted by start, then by kind.

    Offsets are in code points and ends are exclusive. Base spans are valid email addresses, IPv4
    addresses, card numbers and international phone numbers; they are always reported, even if they
    overlap. Other spans accepted by the classifier are added unless contained in a span already
    reported. Null or empty text has no spans. The result depends only on the full text, whatever
    its length, so other columns and duplicate rows have no effect.
    """

    def is_base(span: Column) -> Column:
        return span["from_base"] & (span["features"]["form"] == FOR)

    accepted = F.filter(
        extract_candidates(sanitise_text(text)),
        lambda span: is_base(span) | classifier.accepts(span["features"]),
    )
    spans = transform(
        accepted,
        lambda span: struct(
            span["start"].alias("start"),
            span["features"]["kind"].alias("kind"),
            span["end"].alias("end"),
            is_base(span).alias("base"),
        ),
    )
    reported = F.filter(
        _with_previous_max_end(spans),
        lambda entry: entry["span"]["base"] | (entry["span"]["end"] > entry["reach"]),
    )
    return transform(
        sort_array(reported["span"]),
        lambda span: struct(
            lit(list(PII_KINDS))[span["kind"]].alias("kind"),
            *(span[name].alias(name) for name in ("start", "end", "base")),
        ),
    )


def redact_text(text: Column | str, spans: Column) -> Column:
    """Replace each span in the text with a tag such as ``[EMAIL]``. Null text stays null.

    Overlapping spans are merged and take the tag of the first.
    """
    valid_text = make_valid_utf8(text)

    def replace_spans(all_spans: Column, leading_spans: Column) -> Column:
        gaps = transform(
            leading_spans, lambda entry: _span(entry["reach"], entry["span"]["start"])
        )
        tail = _span(array_max(all_spans["end"]), length(valid_text))
        tags = transform(
            leading_spans, lambda entry: printf(lit("[%S]"), entry["span"]["kind"])
        )
        unredacted_parts = extract_spans(valid_text, array_append(gaps, tail))
        tagged_parts = zip_with(
            unredacted_parts, tags, lambda part, tag: concat_ws("", part, tag)
        )
        return array_join(tagged_parts, "")

    def redact(all_spans: Column) -> Column:
        leading_spans = F.filter(
            _with_previous_max_end(all_spans),
            lambda entry: entry["span"]["start"] >= entry["reach"],
        )
        redacted = let(
            leading_spans, lambda bound_spans: replace_spans(all_spans, bound_spans)
        )
        return when(size(all_spans) > 0, redacted).otherwise(valid_text)

    return let(spans, redact)


def redact_documents(
    documents: DataFrame, classifier: SpanClassifier, text_col: str = "text"
) -> DataFrame:
    """Replace the PII in ``text_col`` with tags, preserving all rows and columns."""
    return documents.withColumn(
        text_col, redact_text(text_col, detect_pii_spans(text_col, classifier))
    )


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _with_previous_max_end(spans: Column) -> Column:
    """Pair each ``span`` with ``reach``, the maximum end offset of the preceding spans.

    Spans are sorted by start, then longest first.
    """

    def with_sort_key(span: Column) -> Column:
        key = array(span["start"], -span["end"], (~span["base"]).cast("int"))
        return struct(key.alias("key"), span.alias("span"))

    def zip_with_max_end(sorted_spans: Column) -> Column:
        previous_ends = F.slice(
            array_prepend(sorted_spans["end"], 0), 1, size(sorted_spans)
        )
        return zip_with(
            sorted_spans,
            prefix_scan(previous_ends, greatest),
            lambda span, max_end: struct(span.alias("span"), max_end.alias("reach")),
        )

    return let(sort_array(transform(spans, with_sort_key))["span"], zip_with_max_end)
