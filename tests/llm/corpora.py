"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "id item group row key n length score digest address bytes spans ids salt _salt".split()

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " \t\r\n\v\f",
        "one",
        "One\tTWO",
        "one two",
        "\0",
        "no\u00a0break \u2028 \u0085 x",
    ),
    *(
        "ÉCOLE école",
        "İı ß ǅ",
        "😀😀 a😀",
        "it's  we'll\n\n  'tis\n",
        "日本語のテキスト",
        "a\x1c \x1f b",
    ),
    "<|endoftext|> 1234567 ... --- aaaaaaa",
]

Texts = Mapping[int, str | None] | Iterable[tuple[int | None, str | None]]


def generate_text(n_words: int, seed: int) -> str:
    """Generate random words that are very unlikely to collide across seeds."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, mark: object = "") -> str:
    """Replace the words at the given positions with placeholders ending in ``mark``."""
    words = text.split()
    for position in positions:
        words[position] = f"changed{position}{mark}"
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, texts: Texts, **extra_columns: list
) -> DataFrame:
    """Build a DataFrame of document IDs and texts, with extra columns to expose name collisions."""
    pairs = list(texts.items() if isinstance(texts, Mapping) else texts)
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in pairs], pa.int64()),
            "text": pa.array([text for _, text in pairs], pa.string()),
            **{
                name: pa.array(values, pa.string())
                for name, values in extra_columns.items()
            },
        }
    )
    df = spark.createDataFrame(table).coalesce(2)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))
