"""BPE encoding matches tiktoken's token ids, and decoding restores the original text."""

import hashlib
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import lit

from lakepost.errors import OptionError
from lakepost.llm import blocks, plans, segments
from lakepost.llm.bpe import BytePairCodec
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text

SINGLE_BYTE_TOKENS = [bytes([byte]) for byte in range(256)]


def assert_matches_tiktoken(
    spark, ranks: dict[bytes, int], texts: list[str | None]
) -> None:
    codec = BytePairCodec(spark, ranks)
    reference_encoding = brute_force.make_tiktoken_encoding(ranks)
    df = make_documents_df(spark, [(None, text) for text in texts])
    df = df.withColumn("ids", codec.encode("text"))
    rows = df.select("text", "ids", codec.decode("ids")).collect()
    assert len(rows) == len(texts)
    for text, ids, decoded in rows:
        assert ids == brute_force.pack_token_ids(
            reference_encoding.encode_ordinary(text or "")
        ), text
        assert decoded == (text or "").encode()


def test_sample_corpus_round_trip_matches_tiktoken(spark, data_dir, sample_texts):
    reference_encoding = brute_force.make_tiktoken_encoding(
        brute_force.load_multilingual_ranks()
    )
    expected = []
    for doc_id, text in sorted(sample_texts.items()):
        ids = reference_encoding.encode_ordinary(text)
        contents = brute_force.pack_token_ids(ids), text.encode()
        digests = (hashlib.sha256(content).hexdigest() for content in contents)
        expected.append((doc_id, len(ids), *digests))
    assert sorted(plans.token_round_trip(spark, data_dir).collect()) == expected


def test_edge_case_and_long_texts_match_tiktoken_with_small_blocks_and_cache(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 5000)
    monkeypatch.setattr(segments, "MEMO_BYTES", 5000)
    rng = Random(0)
    characters = "  \n\t\r'slt1.é語😀\x1c\x85\xa0\u2003\u2028\u3000\u180e\u0301"
    random_texts = [
        "".join(rng.choices(characters, k=rng.randrange(20))) for _ in range(2000)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a" * 20_001,
        " " * 999,
        generate_text(30_000, 0),
    ]
    assert_matches_tiktoken(spark, brute_force.load_multilingual_ranks(), texts)


@pytest.mark.parametrize("seed", range(3))
def test_vocabulary_with_shuffled_ranks_matches_tiktoken(spark, seed):
    rng = Random(seed)
    tokens = [
        bytes(token)
        for length in (2, 3, 4, 5)
        for token in product(b"ab", repeat=length)
    ]
    ranks = {
        token: rank
        for rank, token in enumerate(SINGLE_BYTE_TOKENS + rng.sample(tokens, 45))
    }
    texts = ["".join(rng.choices("aab", k=rng.randrange(40))) for _ in range(1500)]
    assert_matches_tiktoken(spark, ranks, texts)


def test_handles_empty_input_and_unknown_ids_and_rejects_incomplete_vocabulary(spark):
    ranks = {token: rank for rank, token in enumerate(SINGLE_BYTE_TOKENS)}
    for texts in ([], [None, ""]):
        assert_matches_tiktoken(spark, ranks, texts)
    decoded = BytePairCodec(spark, ranks).decode(
        lit(brute_force.pack_token_ids([97, 2**32 - 1]))
    )
    assert spark.range(1).select(decoded).first()[0] == "a\ufffd".encode()
    with pytest.raises(OptionError):
        BytePairCodec(spark, {b"a": 0})
