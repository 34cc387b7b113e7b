"""Fingerprints as threshold-scaled sketches, in SQL functions only.

A sketch keeps every shingle hash in the lowest fraction of the hash range. It therefore grows with
its text, and samples the same shingles from every text. So the sketch of several texts is the union
of theirs, and the share of one sketch found in another estimates containment however unequal the
texts are, which a sketch of fixed size cannot do.

That fraction of a short text may be nothing, so a sketch is filled up with the next lowest hashes.
Two sketches are compared on all of the range that both cover: for two short texts, exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    concat,
    concat_ws,
    count,
    explode,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from lakepost.errors import OptionError
from lakepost.llm.expressions import let, sanitise_text
from lakepost.llm.skew import salted_left_join

HASH_BITS = 60
# A sketch has at least so many hashes, or else all of its text's.
MIN_HASHES = 64


def build_sketch(
    text: Column | str, fraction: float = 1 / 8, shingle_words: int = 5
) -> Column:
    """A struct of the sorted, distinct ``hashes`` in the fraction, and a ``digest`` of all words.

    ``extra`` fills them up to ``MIN_HASHES``. Together they are the text's hashes below ``bound``.

    Words are lower-cased and split at white space. A text shorter than a shingle is one shingle; a
    null or blank one has none, and only its sketch is empty.
    The result depends on the whole text alone, so other columns and rows make no difference.
    """
    if not 0 < fraction <= 1 or shingle_words < 1:
        raise OptionError("the fraction must be in (0, 1], and shingles need a word")

    limit = int(fraction * 2**HASH_BITS)

    def of_words(words: Column) -> Column:
        def shingle(start: Column) -> Column:
            mixed = xxhash64(
                *(get(words, start + shift) for shift in range(shingle_words))
            )
            return shiftrightunsigned(mixed, 64 - HASH_BITS)

        def of_hashes(ordered: Column) -> Column:
            lowest = F.slice(ordered, 1, MIN_HASHES)
            next_lowest = coalesce(get(ordered, MIN_HASHES), lit(2**HASH_BITS))
            return struct(
                xxhash64(words).alias("digest"),
                F.filter(ordered, lambda value: value < limit).alias("hashes"),
                F.filter(lowest, lambda value: value >= limit).alias("extra"),
                greatest(next_lowest, lit(limit)).alias("bound"),
            )

        starts = sequence(lit(0), greatest(size(words) - shingle_words, lit(0)))
        hashes = transform(F.slice(starts, 1, size(words)), shingle)
        return let(sort_array(array_distinct(hashes)), of_hashes)

    words = regexp_extract_all(lower(sanitise_text(text)), lit(r"\S+"), 0)
    return let(transform(words, lambda word: xxhash64(word)), of_words)


def format_sketch(sketched: Column) -> Column:
    """The digest, a colon and the comma-separated hashes, in hexadecimal."""
    hashes = array_join(transform(_held(sketched), lambda value: F.hex(value)), ",")
    return concat_ws(":", F.hex(sketched["digest"]), hashes)


def merge_sketches(one: Column, other: Column) -> Column:
    """The sketch of both texts' shingles together."""
    digests = sort_array(array(one["digest"], other["digest"]))
    digest = when(one["digest"] == other["digest"], one["digest"]).otherwise(
        xxhash64(digests)
    )
    hashes = sort_array(array_union(one["hashes"], other["hashes"]))
    bound = least(one["bound"], other["bound"])
    extra = _filter_hashes_below(
        sort_array(array_union(one["extra"], other["extra"])), bound
    )
    return struct(
        digest.alias("digest"),
        hashes.alias("hashes"),
        extra.alias("extra"),
        bound.alias("bound"),
    )


def containment(part: Column, whole: Column) -> Column:
    """The estimated share of the first text's shingles that the second has too.

    For a blank first text, whether the second is blank too. It is null if the sketches cannot tell:
    when the first text is so short that none of its hashes is in the range that the second covers.
    """
    own, others = _hashes_in_common_range(part, whole)
    estimate = try_divide(size(array_intersect(own, others)), size(own))
    return when(size(_held(part)) > 0, estimate).otherwise(
        _digest_match_score(part, whole)
    )


def jaccard_similarity(one: Column, other: Column) -> Column:
    """The estimated Jaccard similarity, which is 1 for two blank texts."""
    own, others = _hashes_in_common_range(one, other)
    n_common = size(array_intersect(own, others))
    estimate = try_divide(n_common, size(own) + size(others) - n_common)
    return coalesce(estimate, _digest_match_score(one, other))


def containment_in_collection(parts: DataFrame, collection: DataFrame) -> DataFrame:
    """For each ``doc_id`` of ``parts``, its ``containment`` in all of ``collection`` merged.

    Both have a column ``sketch``. The merged sketch stays a table, so the collection may have any
    size. The result is null for a document with no hash in the sketches' fraction.
    """
    union = collection.select(explode("sketch.hashes").alias("hash")).distinct()
    wanted = parts.select("doc_id", explode_outer("sketch.hashes").alias("hash"))
    found = salted_left_join(
        wanted, union.withColumn("found", lit(True)), "hash", "doc_id"
    )
    share = try_divide(count("found"), count("hash"))
    return found.groupBy("doc_id").agg(share.alias("containment"))


def _held(sketched: Column) -> Column:
    return concat(sketched["hashes"], sketched["extra"])


def _filter_hashes_below(hashes: Column, bound: Column) -> Column:
    return let(bound, lambda limit: F.filter(hashes, lambda value: value < limit))


def _hashes_in_common_range(one: Column, other: Column) -> tuple[Column, Column]:
    """The hashes of each sketch in the range that both cover."""
    return _filter_hashes_below(_held(one), other["bound"]), _filter_hashes_below(
        _held(other), one["bound"]
    )


def _digest_match_score(one: Column, other: Column) -> Column:
    return (one["digest"] == other["digest"]).cast("double")
