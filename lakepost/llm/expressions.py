"""Array and string column expressions that run in near-linear time in the row size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    floor,
    get,
    greatest,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    substr,
    transform,
    when,
)

CHUNK_CHARS = 512


def sanitise_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` once per row for ``body``, avoiding per-element re-evaluation in lambdas."""
    return transform(array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array in a logarithmic number of passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(items: Column) -> Column:
        last_level = log2(greatest(size(items), lit(1))).cast("int")
        return aggregate(sequence(lit(0), last_level), items, scan_step)

    return let(values, scan)


def extract_spans(text: Column, spans: Column) -> Column:
    """Extract the substring for each span, with ``start`` and ``end`` given in code points.

    The text is split into chunks first, because ``substr`` scans its input from the beginning.
    """

    def extract_span(chunks: Column, span: Column) -> Column:
        first_chunk, last_chunk = (
            floor(span[bound] / CHUNK_CHARS).cast("int") for bound in ("start", "end")
        )
        span_chunks = transform(
            sequence(first_chunk, last_chunk), lambda i: get(chunks, i)
        )
        chunk_text = array_join(span_chunks, "")
        return substr(
            chunk_text, span["start"] % CHUNK_CHARS + 1, span["end"] - span["start"]
        )

    return let(
        regexp_extract_all(text, lit(f"(?s).{{1,{CHUNK_CHARS}}}+"), 0),
        lambda chunks: transform(spans, lambda span: extract_span(chunks, span)),
    )
