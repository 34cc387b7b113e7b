"""Language identification with support for mixed-language texts.

A word's script restricts its candidates to the languages that use that script. Each candidate is
scored on the word's character n-grams, and the Viterbi algorithm finds the best label sequence,
with a penalty for every language switch. The model is trained on labelled texts in a single
aggregation; its size depends only on the number of languages.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, arrow_udf, col, desc, lit

from lakepost.errors import OptionError
from lakepost.llm.blocks import (
    iter_block_slices,
    iter_blocks,
    limit_arrow_batch_size,
    bytes_and_offsets,
    lengths_to_offsets,
    offsets_to_segment_ids,
    split_words,
)
from lakepost.llm.expressions import sanitise_text
from lakepost.llm.scripts import N_SCRIPTS, NO_LETTER, get_script_ids
from lakepost.workspace import materialize

UNDETERMINED = "und"
PREDICTION = (
    "lang string, score double, spans array<struct<start:long,end:long,lang:string>>"
)

MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 16
N_FEATURES = 1 << FEATURE_BITS
# Caps the size of the broadcast model at 64 MB.
MAX_LANGUAGES = 256
# Fraction of each language's probability mass that is distributed uniformly over all features.
SMOOTHING = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """Per-language n-gram and script statistics, with the most frequent language first."""

    languages: list[str]
    log_chances: np.ndarray
    """Log probabilities, indexed by feature and language."""
    written_in: np.ndarray
    """Boolean mask indexed by script and language, true where the language uses the script."""


def train_language_model(
    documents: DataFrame, text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel:
    """Train a model by counting n-grams and scripts in all labelled texts that contain a letter.

    If there are no such texts, the model has no languages and always predicts ``und``.
    """
    limit_arrow_batch_size(documents.sparkSession)
    labelled = documents.select(
        col(lang_col).cast("string").alias("lang"),
        sanitise_text(text_col).alias("text"),
    ).filter(col("lang").isNotNull())
    partial_counts = labelled.mapInArrow(
        _count_features, "lang string, feature long, n double"
    )
    totals = materialize(
        partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n")), "grams"
    )
    lang_totals = (
        totals.groupBy("lang").agg(F.sum("n").alias("n")).orderBy(desc("n"), "lang")
    )
    languages = [row.lang for row in lang_totals.take(MAX_LANGUAGES + 1)]
    if len(languages) > MAX_LANGUAGES:
        raise OptionError(f"{lang_col} has more than {MAX_LANGUAGES} values")

    lang_index = array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    table = totals.select("feature", lang_index.alias("lang"), "n").toArrow()
    counts = np.zeros((N_FEATURES + N_SCRIPTS, len(languages)))
    counts[table["feature"].to_numpy(), table["lang"].to_numpy()] = table[
        "n"
    ].to_numpy()
    ngram_counts = counts[:N_FEATURES]
    script_counts = counts[N_FEATURES:]
    probs = (1 - SMOOTHING) * ngram_counts / ngram_counts.sum(
        axis=0
    ) + SMOOTHING / N_FEATURES
    # Rare scripts need no minimum count, because their n-grams already have low probabilities.
    script_mask = script_counts > 0
    return LanguageModel(languages, np.log(probs).astype(np.float32), script_mask)


def identify_language(
    spark: SparkSession,
    text: Column | str,
    model: LanguageModel,
    switch_penalty: float = 12.0,
) -> Column:
    """Return a struct of the text's main ``lang``, a ``score`` from 0 to 1 and its ``spans``.

    Each span covers a run of words in one language, in code point offsets with an exclusive end.
    The main language is the one with the most letters. The score is its fraction of the letters
    times its probability for those words; letters in an unknown script count towards no language.
    A null text, or one without letters, returns ``und`` with score 0 and no spans.
    ``switch_penalty`` is in nats, and ties go to the more frequent language. The result depends
    only on the text, at any length, and is unaffected by other columns or duplicate rows.
    """
    limit_arrow_batch_size(spark)
    broadcast_model = spark.sparkContext.broadcast(vars(model))

    @arrow_udf(PREDICTION)
    def language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = LanguageModel(**broadcast_model.value)
        for texts in batches:
            # A block's score matrix uses memory proportional to words times languages.
            for block_slice in iter_block_slices(
                texts, parts=1 + len(local_model.languages) // 8
            ):
                yield _predict(local_model, texts[block_slice], switch_penalty)

    return language(sanitise_text(text))


def filter_identified_documents(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return, unchanged, the rows whose text is in a known language with at least ``min_score``.

    If the model has no languages, only texts without letters are filtered out.
    """
    if not model.languages:
        return documents.filter(col(text_col).rlike(r"\p{L}"))
    score = identify_language(documents.sparkSession, text_col, model)["score"]
    return documents.filter(score >= min_score)


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the per-word states that maximise each text's total score minus switch penalties.

    ``scores`` is indexed by word and state, and ``offsets`` marks the text boundaries. Texts are
    decoded together: words are packed by position, longest text first, so each step is one slice.
    """
    lengths = np.diff(offsets)
    text_ids = offsets_to_segment_ids(offsets)
    positions = np.arange(len(scores)) - offsets[text_ids]
    bounds = lengths_to_offsets(np.bincount(positions))
    packed_indices = (
        bounds[positions] + np.argsort(np.argsort(-lengths, kind="stable"))[text_ids]
    )
    path_scores = np.empty(scores.shape[::-1])
    path_scores[:, packed_indices] = scores.T

    steps = list(zip(bounds[:-2].tolist(), bounds[1:-1].tolist(), bounds[2:].tolist()))
    for prev_start, start, end in steps:
        prev_scores = path_scores[:, prev_start : prev_start + end - start]
        path_scores[:, start:end] += np.maximum(
            prev_scores, prev_scores.max(axis=0) - penalty
        )

    states = path_scores.argmax(axis=0)
    indices = np.arange(len(scores))
    keep_state = path_scores >= path_scores.max(axis=0) - penalty
    for prev_start, start, end in reversed(steps):
        prev_slice = slice(prev_start, prev_start + end - start)
        next_states = states[start:end]
        np.copyto(
            states[prev_slice],
            next_states,
            where=keep_state[next_states, indices[prev_slice]],
        )
    return states[packed_indices]


class _NormalisedWords:
    """Lower-cased words in one flat code point array, with non-letters replaced by spaces."""

    def __init__(self, words: pa.Array):
        padded = pc.binary_join_element_wise(
            "", pc.utf8_lower(words.cast(pa.string())), "", " "
        )
        text = bytes_and_offsets(padded)[0].tobytes().decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        script_ids = get_script_ids(code_points)
        self.lengths = pc.utf8_length(padded).to_numpy()
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        self.is_letter = script_ids != NO_LETTER
        self.points = np.where(self.is_letter, code_points, np.uint32(ord(" ")))
        self.n_letters = np.add.reduceat(self.is_letter, self.starts, dtype=np.int64)
        self.script = np.maximum.reduceat(script_ids, self.starts)

    def grams(self) -> Iterator[np.ndarray]:
        """For each n, yield the feature index of the n-gram ending at each character.

        N-grams that cross a word boundary or contain no letters get the sentinel ``N_FEATURES``.
        """
        hashes = np.zeros_like(self.points)
        has_letter = np.zeros_like(self.is_letter)
        in_word = np.ones_like(self.is_letter)
        for _ in range(MAX_NGRAM_LENGTH):
            hashes = (np.roll(hashes, 1) + self.points) * np.uint32(0x9E3779B1)
            has_letter = np.roll(has_letter, 1) | self.is_letter
            yield np.where(
                in_word & has_letter, hashes >> (32 - FEATURE_BITS), N_FEATURES
            )
            in_word = np.roll(in_word, 1)
            in_word[self.starts] = False


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's counts per language: n-gram counts, then word counts per script."""
    counts: dict[str, np.ndarray] = {}
    for block in iter_blocks(batches):
        for lang in block["lang"].unique():
            words = split_words(block["text"].filter(pc.equal(block["lang"], lang)))
            vocab = _NormalisedWords(words.distinct)
            word_counts = np.bincount(words.codes)
            lang_counts = counts.setdefault(
                lang.as_py(), np.zeros(N_FEATURES + N_SCRIPTS)
            )
            weights = np.repeat(word_counts.astype(float), vocab.lengths)
            for features in vocab.grams():
                lang_counts[:N_FEATURES] += np.bincount(features, weights, N_FEATURES)[
                    :N_FEATURES
                ]
            script_weights = word_counts * (vocab.n_letters > 0)
            lang_counts[N_FEATURES:] += np.bincount(
                vocab.script, script_weights, N_SCRIPTS
            )
            if len(counts) > MAX_LANGUAGES:
                yield _counts_to_batch(*counts.popitem())
    yield from starmap(_counts_to_batch, counts.items())


def _counts_to_batch(lang: str, counts: np.ndarray) -> pa.RecordBatch:
    features = np.flatnonzero(counts)
    return pa.record_batch(
        {
            "lang": pa.repeat(lang, len(features)),
            "feature": features,
            "n": counts[features],
        }
    )


def _score_words(
    model: LanguageModel, vocab: _NormalisedWords
) -> tuple[np.ndarray, np.ndarray]:
    """Return a word-by-language score matrix and a mask of the words with a known script."""
    scores = np.zeros((len(vocab.starts), len(model.languages)), np.float32)
    candidates = model.written_in[vocab.script]
    for features in vocab.grams():
        for lang in np.flatnonzero(candidates.any(axis=0)):
            log_probs = np.append(model.log_chances[:, lang], np.float32(0))
            scores[:, lang] += np.add.reduceat(log_probs.take(features), vocab.starts)
    # Normalise, because each letter was counted once per n-gram length.
    scores = np.where(candidates, scores / MAX_NGRAM_LENGTH, -np.inf)
    has_known_script = candidates.any(axis=1)
    scores[~has_known_script] = 0
    return scores, has_known_script


def _predict(model: LanguageModel, texts: pa.Array, penalty: float) -> pa.StructArray:
    if not model.languages:
        model = LanguageModel(
            [UNDETERMINED], model.log_chances, np.zeros((N_SCRIPTS, 1), bool)
        )
    n_texts = len(texts)
    n_languages = len(model.languages)
    words = split_words(texts)
    vocab = _NormalisedWords(words.distinct)
    word_scores, has_known_script = _score_words(model, vocab)

    has_letter = vocab.n_letters[words.codes] > 0
    codes = words.codes[has_letter]
    offsets = lengths_to_offsets(has_letter)[words.offsets]
    scores = word_scores[codes]
    text_ids = offsets_to_segment_ids(offsets)
    letter_counts = vocab.n_letters[codes]
    states = viterbi_decode(scores, offsets, penalty)

    weights = letter_counts * has_known_script[codes]
    flat_counts = np.bincount(
        text_ids * n_languages + states, weights, n_texts * n_languages
    )
    letters_by_language = flat_counts.reshape(n_texts, n_languages)
    main_lang = letters_by_language.argmax(axis=1)
    n_letters = np.bincount(text_ids, letter_counts, n_texts)
    is_main = states == main_lang[text_ids]
    log_likelihoods = np.array(
        [
            np.bincount(text_ids[is_main], lang_scores, n_texts)
            for lang_scores in scores[is_main].T
        ]
    )
    likelihood_ratios = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
    probability = likelihood_ratios[
        main_lang, np.arange(n_texts)
    ] / likelihood_ratios.sum(axis=0)
    score = probability * letters_by_language.max(axis=1) / np.maximum(n_letters, 1)

    label_names = pa.array([*model.languages, UNDETERMINED])
    labels = np.where(has_known_script[codes], states, n_languages)
    first_idx = np.flatnonzero(
        np.diff(text_ids * len(label_names) + labels, prepend=-1)
    )
    last_idx = np.flatnonzero(np.diff(text_ids * len(label_names) + labels, append=-1))
    starts, ends = (bounds[has_letter] for bounds in _word_bounds(texts, words.offsets))
    spans = pa.StructArray.from_arrays(
        [starts[first_idx], ends[last_idx], label_names.take(labels[first_idx])],
        ["start", "end", "lang"],
    )
    return pa.StructArray.from_arrays(
        [
            label_names.take(np.where(n_letters > 0, main_lang, n_languages)),
            score,
            pa.ListArray.from_arrays(np.searchsorted(first_idx, offsets), spans),
        ],
        ["lang", "score", "spans"],
    )


def _word_bounds(
    texts: pa.Array, word_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start and end offsets within its text, in code points."""
    data, _ = bytes_and_offsets(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    lead_bytes = data[(data & 0xC0) != 0x80]
    in_word = (lead_bytes != 0x20) & ((lead_bytes < 0x09) | (lead_bytes > 0x0D))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    text_starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)[
        offsets_to_segment_ids(word_offsets)
    ]
    return boundaries[0::2] - text_starts, boundaries[1::2] - text_starts
