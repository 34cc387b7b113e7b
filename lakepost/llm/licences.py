"""Licence detection by matching digests of normalised text.

Text is normalised to ignore case, punctuation, layout, copyright lines and spelling variants, and
its digest is joined against the digests of known licences. Each document is looked up as a whole
and by paragraph and line, which detects notices embedded in other text. A unit (document, paragraph
or line) must match in full, because changing a single word makes it a different licence.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    broadcast,
    col,
    collect_set,
    concat,
    inline,
    lit,
    lower,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from lakepost.llm.expressions import let, sanitise_text
from lakepost.llm.licence_texts import FULL_TEXT_DIGESTS, iter_licence_texts
from lakepost.llm.skew import salted_left_join
from lakepost.workspace import materialize

MAX_BROADCAST_DIGESTS = 500_000

# Maps spelling variants in licence texts to their canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authorisation": "authorization",
    "authorised": "authorized",
    "behaviour": "behavior",
    "centre": "center",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "organisation": "organization",
    "per cent": "percent",
    "programme ": "program ",
    "share alike": "sharealike",
    "sub licens": "sublicens",
    "whilst": "while",
}

# These patterns expect lower-cased text. Lines that merely start with "copyright notice" are kept.
_LINE_START = r"\n[^\p{L}\p{N}\n©(]*+"
_COPYRIGHT = r"copyright:? *+(?:\(c\)|©|[0-9]{4}|[<\[{])|©|\(c\) *+[0-9]{4}"
COPYRIGHT_LINE = f"{_LINE_START}(?:{_COPYRIGHT}).*+"
RIGHTS_RESERVED_LINE = _LINE_START + r"all rights reserved[^\p{L}\p{N}\n]*+(?=\n)"
LIST_MARKER = _LINE_START + r"\(?(?:[0-9]{1,2}|[a-z])[.)](?= +\p{L})"
# Matches variants of "licensed under" at the start of a notice.
GRANT_PREFIX = (
    r"^(?:this (?:work|software|program|project|library|file|code|document|content|text) is )?"
    r"(?:licensed|released|distributed|published|available) under (?:the terms of )?"
)


def licence_digests(licence_texts: DataFrame) -> DataFrame:
    """Return the ``licence`` and canonical ``digest`` for each row of ``licence`` and ``text``."""
    return licence_texts.select(
        "licence", _digest(_canonical_text_units(col("text"))[0]).alias("digest")
    )


def built_in_licences(spark: SparkSession) -> DataFrame:
    """Return the digests of the licences and notices that ship with the library."""

    def create_df(pairs: Iterable[tuple[str, str]], value_col: str) -> DataFrame:
        return spark.createDataFrame(
            pa.table(list(zip(*pairs)), ["licence", value_col])
        )

    computed_digests = licence_digests(create_df(iter_licence_texts(), "text"))
    return computed_digests.union(create_df(FULL_TEXT_DIGESTS, "digest"))


def read_licence_folder(spark: SparkSession, path: str) -> DataFrame:
    """Compute digests from a folder with one text file per licence, named like ``EPL-2.0.txt``."""
    licence_name = regexp_replace(col("_metadata.file_name"), r"\.txt$", "")
    files = spark.read.text(path, wholetext=True).select(licence_name, "value")
    return licence_digests(files.toDF("licence", "text"))


def scan_licences(
    documents: DataFrame,
    known_licences: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Match each document against the ``licence`` and ``digest`` pairs in ``known_licences``.

    Returns ``doc_id``; the ``digest`` of the full canonical text; the matching
    ``whole_text_licence``, or null; and the sorted ``licences`` matched by the full text, its
    paragraphs or its lines. Null or blank text gets the digest of the empty string and no licence.
    Rows are deduplicated. If a digest maps to several licences, the first in sort order is used.
    Texts are never truncated, null ids are kept, other columns are ignored, and empty input
    returns no rows.
    """
    by_digest = known_licences.groupBy(col("digest").alias("unit_digest"))
    deduplicated = by_digest.agg(F.min("licence").alias("licence"))
    digests = materialize(
        deduplicated.filter(col("unit_digest") != _digest(lit(""))), "licences"
    )

    def add_document_digest(unit_digests: Column) -> Column:
        return transform(
            unit_digests,
            lambda digest: struct(
                unit_digests[0].alias("digest"), digest.alias("unit_digest")
            ),
        )

    units = let(
        transform(_canonical_text_units(col(text_col)), _digest), add_document_digest
    )
    is_full_text = col("unit_digest") == col("digest")
    return (
        _with_licence(
            documents.select(col(id_col).alias("doc_id"), inline(units)), digests
        )
        .filter(is_full_text | col("licence").isNotNull())
        .groupBy("doc_id", "digest")
        .agg(
            F.min(when(is_full_text, col("licence"))).alias("whole_text_licence"),
            sort_array(collect_set("licence")).alias("licences"),
        )
    )


def _with_licence(units: DataFrame, digests: DataFrame) -> DataFrame:
    """Left join each unit's ``licence``, broadcasting or salting to avoid skew on common lines."""
    if digests.count() <= MAX_BROADCAST_DIGESTS:
        return units.join(broadcast(digests), "unit_digest", "left")
    return salted_left_join(
        materialize(units, "units"), digests, "unit_digest", "doc_id"
    )


def _canonical_text_units(text: Column) -> Column:
    """Return the normalised full text followed by its distinct paragraphs and lines."""
    lowercased = concat(lit("\n"), lower(sanitise_text(text)), lit("\n"))
    for variant, canonical in {"\r\n": "\n", "\r": "\n", "&": " and "}.items():
        lowercased = replace(lowercased, lit(variant), lit(canonical))
    ignore_pattern = f"{COPYRIGHT_LINE}(?:{RIGHTS_RESERVED_LINE})?|{LIST_MARKER}"
    body = regexp_replace(lowercased, rf"(?=\n)(?:{ignore_pattern})", "\n")
    # Skip single spaces between words: they are the common case and need no replacement.
    normalised = regexp_replace(
        body, r"[^\p{L}\p{N}\n](?:[^\p{L}\p{N}\n]++|(?<! ))", " "
    )

    def build_units(lines: Column) -> Column:
        paragraphs = transform(
            split(array_join(lines, "\n"), "\n{2,}"),
            lambda paragraph: trim(replace(paragraph, lit("\n"), lit(" "))),
        )
        full_text = array_join(array_remove(lines, ""), " ")
        return array_distinct(concat(array(full_text), paragraphs, lines))

    return let(transform(split(normalised, "\n"), lambda line: trim(line)), build_units)


def _digest(unit: Column) -> Column:
    normalised = concat(lit(" "), unit, lit(" "))
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        normalised = replace(normalised, lit(variant), lit(canonical))
    return sha2(regexp_replace(trim(normalised), GRANT_PREFIX, "licensed under "), 256)
