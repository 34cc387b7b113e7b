"""Language identification: held-out accuracy, spans, scripts and Viterbi decoding."""

import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from lakepost.llm import plans
from lakepost.llm.language_id import (
    viterbi_decode,
    identify_language,
    filter_identified_documents,
    train_language_model,
)
from tests.builders import read_rows, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df

ENGLISH_TEXT = "the weather was fine and the children were playing with their friends"
GERMAN_TEXT = "das Wetter war schön und die Kinder spielten mit ihren Freunden draußen"
RUSSIAN_TEXT = "погода была хорошая и дети играли со своими друзьями"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        ENGLISH_TEXT,
        ENGLISH_TEXT,
        GERMAN_TEXT,
        RUSSIAN_TEXT,
        None,
        "123",
        "λόγος",
    ]
    labels = ["en", "en", "de", "ru", "de", "digits", None]
    return train_language_model(make_documents_df(spark, enumerate(texts), lang=labels))


def predict_languages(spark, model, texts) -> list:
    df = make_documents_df(spark, enumerate(texts))
    rows = df.select("doc_id", identify_language(spark, "text", model)).collect()
    return [prediction for _, prediction in sorted(rows)]


def test_identifies_held_out_sample_documents(spark, data_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(data_dir, "documents")}
    rows = plans.document_languages(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_spans_split_on_language_change_but_not_on_single_foreign_word_in_same_script(
    spark, model
):
    parts = [f"{ENGLISH_TEXT} und {ENGLISH_TEXT}", GERMAN_TEXT, "дети", "λόγος λόγος"]
    text = "😀 " + " - 42\n".join(parts)
    (prediction,) = predict_languages(spark, model, [text])
    assert [
        (text[span.start : span.end], span.lang) for span in prediction.spans
    ] == list(zip(parts, ["en", "de", "ru", "und"]))
    assert prediction.lang == "en" and 0.5 < prediction.score < 0.7


def test_only_texts_without_letters_are_undetermined(spark, model):
    assert model.languages == ["en", "de", "ru"]
    texts = [*EDGE_CASE_TEXTS, f"{GERMAN_TEXT} " * 3000]
    for text, prediction in zip(texts, predict_languages(spark, model, texts)):
        assert (prediction.lang == "und") == (
            not any(map(str.isalpha, text or ""))
        ), text
        assert 0 <= prediction.score <= 1
    assert tuple(predict_languages(spark, model, [None])[0]) == ("und", 0.0, [])


def test_filter_drops_unidentified_rows_and_preserves_others(spark, model):
    df = make_documents_df(
        spark,
        [
            (None, GERMAN_TEXT),
            (1, ENGLISH_TEXT),
            (1, ENGLISH_TEXT),
            (2, "λόγος"),
            (3, None),
        ],
    )
    assert (
        collect_sorted_rows(filter_identified_documents(df, model))
        == collect_sorted_rows(df)[:3]
    )


@pytest.mark.parametrize("others", [{}, {"ru": RUSSIAN_TEXT}])
def test_identifies_language_in_minority_script(spark, others):
    # Synthetic Serbian texts, 1% of which are in Cyrillic.
    latin = "juče je đak učio njihovu ćirilicu"
    cyrillic = "јуче је ђак учио њихову ћирилицу"
    texts = [*[latin] * 99, cyrillic, *others.values()]
    labels = [*["sr"] * 100, *others]
    model = train_language_model(
        make_documents_df(spark, enumerate(texts), lang=labels)
    )
    predictions = predict_languages(spark, model, [cyrillic, *others.values()])
    assert [prediction.lang for prediction in predictions] == ["sr", *others]
    assert all(prediction.score > 0.9 for prediction in predictions)
    assert collect_sorted_rows(
        filter_identified_documents(make_documents_df(spark, {1: cyrillic}), model),
        "doc_id",
    ) == [(1,)]


def test_untrained_model_predicts_undetermined(spark):
    untrained_model = train_language_model(make_documents_df(spark, {}, lang=[]))
    assert predict_languages(spark, untrained_model, [ENGLISH_TEXT])[0][:2] == (
        "und",
        0.0,
    )
    assert predict_languages(spark, untrained_model, []) == []
    filtered_df = filter_identified_documents(
        make_documents_df(spark, {1: ENGLISH_TEXT, 2: "12", 3: None}), untrained_model
    )
    assert collect_sorted_rows(filtered_df, "doc_id") == [(1,)]


def test_viterbi_path_matches_brute_force():
    scores = np.random.default_rng(0).normal(size=(20, 3))
    offsets = np.array([0, 0, 7, 8, 8, 14, 20])
    decoded_states = viterbi_decode(scores, offsets, penalty=0.8)
    for start, end in pairwise(offsets):

        def score_path(path) -> float:
            n_switches = sum(
                previous != current for previous, current in pairwise(path)
            )
            return (
                sum(scores[start + n, state] for n, state in enumerate(path))
                - 0.8 * n_switches
            )

        assert tuple(decoded_states[start:end]) == max(
            product(range(3), repeat=end - start), key=score_path
        )
