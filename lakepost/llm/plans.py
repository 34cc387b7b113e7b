"""Preconfigured corpus pipelines for a directory with ``documents`` and ``embeddings`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    substr,
    transform,
)

from lakepost.llm import licences, packing
from lakepost.llm.bpe import BytePairCodec
from lakepost.llm.language_id import identify_language, train_language_model
from lakepost.llm.lm_scoring import score_documents
from lakepost.llm.near_duplicates import SimilaritySettings, cluster_near_duplicates
from lakepost.llm.neighbours import nearest_neighbours
from lakepost.llm.pii.finders import BASE_PII_KINDS
from lakepost.llm.pii.learning import learn_span_classifier
from lakepost.llm.pii.spans import detect_pii_spans
from lakepost.llm.segments import ID_BYTES, resolve_tokenizer_path
from lakepost.llm.sharding import SHARD_COLUMNS, write_shards
from lakepost.workspace import make_unique_path

SHARD_BYTES = 32 << 20
SEQUENCE_TOKENS = 1024
END_OF_TEXT_ID = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and flag the ones to keep."""
    return cluster_near_duplicates(
        read_documents(spark, data_dir), SimilaritySettings(shingle_words=4)
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a suffix tree model trained with a seventh of them held out."""
    scored_df = score_documents(read_documents(spark, data_dir), _fold_id(7) != 2)
    return scored_df.select(
        "doc_id",
        (~col("training")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards of at most 32 MiB of text and return the shard assignments."""
    output_dir = make_unique_path(spark, "shards")
    sharded_df = write_shards(read_documents(spark, data_dir), output_dir, SHARD_BYTES)
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    prefix = substr(F.bin("shard_id"), lit(2))
    return sharded_df.select(
        "doc_id", n_bytes.alias("n_bytes"), *SHARD_COLUMNS, prefix.alias("shard_prefix")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans, holding out a fifth of them from training."""
    documents = read_documents(spark, data_dir)
    held_out = _fold_id(5) == 0
    language = identify_language(
        spark, "text", train_language_model(documents.filter(~held_out))
    )
    predictions_df = documents.select(
        "doc_id", held_out.alias("held_out"), language.alias("found")
    )
    return predictions_df.select(
        "doc_id",
        "held_out",
        col("found.lang").alias("lang_pred"),
        "found.score",
        "found.spans",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a hash of its base spans."""
    documents = read_documents(spark, data_dir)
    spans = detect_pii_spans("text", learn_span_classifier(documents))
    base_spans = F.filter("found", lambda span: span["base"])

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(span_array: Column) -> Column:
        formatted = transform(
            span_array, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return documents.select("doc_id", spans.alias("found")).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_PII_KINDS),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours among all embeddings for each id divisible by 100."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(embeddings, embeddings.filter(col("vec_id") % 100 == 0))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text with the multilingual vocabulary and hash both results."""
    ranks_path = resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    codec = BytePairCodec.from_rank_file(spark, ranks_path)
    round_trip_df = read_documents(spark, data_dir).select(
        "doc_id", codec.round_trip("text").alias("trip")
    )
    return round_trip_df.select(
        "doc_id",
        (octet_length("trip.ids") / ID_BYTES).cast("long").alias("n_tokens"),
        sha2("trip.ids", 256).alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 1,024-token sequences and return the position of each chunk."""
    return sequence_layout(read_documents(spark, data_dir))


def sequence_layout(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each chunk with its sequence position, replacing its token ids with a checksum."""
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    chunks = packing.tokenize_and_chunk(
        documents, tokenizer_path, END_OF_TEXT_ID, SEQUENCE_TOKENS
    )
    return packing.pack_sequences(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical hash and comma-separated licences it matches or declares."""
    known_licences = licences.built_in_licences(spark)
    scanned_df = licences.scan_licences(read_documents(spark, data_dir), known_licences)
    return scanned_df.withColumns(
        {"n_licences": size("licences"), "licences": array_join("licences", ",")}
    )


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
