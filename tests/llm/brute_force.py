"""Plain Python reference implementations of the corpus operators."""

from __future__ import annotations

import base64
import math
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from lakepost.llm.segments import SPLIT_PATTERN, resolve_tokenizer_path

BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def split_words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def extract_shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = split_words(text)
    starts = range(max(len(words) - shingle_size, 0) + 1) if words else ()
    return {tuple(words[start : start + shingle_size]) for start in starts}


def find_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_duplicate_clusters(
    texts: dict[int, str | None], shingle_size: int
) -> dict[int, tuple[int, int, bool]]:
    shingles = {
        doc_id: set(map(hash, extract_shingles(text, shingle_size)))
        for doc_id, text in texts.items()
    }

    def meets_jaccard_threshold(left: set, right: set) -> bool:
        min_size, max_size = sorted((len(left), len(right)))
        return 0 < 4 * max_size <= 5 * min_size and 5 * len(left & right) >= 4 * len(
            left | right
        )

    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if meets_jaccard_threshold(shingles[a], shingles[b])
    ]
    return {
        doc_id: (len(shingles[doc_id]), cluster_id, cluster_id == doc_id)
        for doc_id, cluster_id in find_connected_components(shingles, edges).items()
    }


def compute_unigram_scores(
    texts: dict[int, str | None], is_training
) -> dict[int, tuple]:
    tokens = {doc_id: [*split_words(text), None] for doc_id, text in texts.items()}
    counts = Counter(
        token for doc_id in tokens if is_training(doc_id) for token in tokens[doc_id]
    )
    total = counts.total()
    denominator = total + len(counts) + 1
    return {
        doc_id: (
            len(doc_tokens),
            sum(counts[token] > 0 for token in doc_tokens),
            total,
            math.fsum(
                math.log10((counts[token] + 1) / denominator) for token in doc_tokens
            ),
        )
        for doc_id, doc_tokens in tokens.items()
    }


def compute_suffix_tree_scores(
    texts: dict[int, str | None],
    is_training,
    discount: float,
    strength: float,
    min_divergence: float,
) -> dict[int, float]:
    def extract_ngrams(text: str | None) -> list[tuple]:
        tokens = (" ", *split_words(text), None)
        return [(tokens[max(i - 3, 0) : i], tokens[i]) for i in range(1, len(tokens))]

    counts_by_context = defaultdict(Counter)
    for doc_id in filter(is_training, texts):
        for history, token in extract_ngrams(texts[doc_id]):
            for start in range(len(history) + 1):
                counts_by_context[history[start:]][token] += 1
    root_denominator = counts_by_context[()].total() + len(counts_by_context[()]) + 1

    @cache
    def fit_context(context: tuple) -> tuple[dict, float]:
        counts = {token: n for token, n in counts_by_context[context].items() if n >= 2}
        parent_probs = {token: get_probability(context[1:], token) for token in counts}
        denominator = counts_by_context[context].total() + strength
        parent_weight = strength + discount * len(counts)
        probs = {
            t: (n - discount + parent_weight * parent_probs[t]) / denominator
            for t, n in counts.items()
        }
        remaining_mass = 1 - sum(probs.values())
        backoff = remaining_mass / (1 - sum(parent_probs.values()))
        divergence = sum(
            p * math.log(p / parent_probs[token]) for token, p in probs.items()
        )
        return (
            (probs, backoff)
            if divergence + remaining_mass * math.log(backoff) >= min_divergence
            else ({}, 1)
        )

    def get_probability(context: tuple, token: str | None) -> float:
        if not context:
            return (counts_by_context[()][token] + 1) / root_denominator
        probs, backoff = fit_context(context)
        return probs.get(token) or backoff * get_probability(context[1:], token)

    return {
        doc_id: math.fsum(
            math.log10(get_probability(*ngram)) for ngram in extract_ngrams(text)
        )
        for doc_id, text in texts.items()
    }


def find_base_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid_match(pii_type: str, value: str) -> bool:
        digits = [int(char) for char in reversed(value) if char.isdigit()]
        if pii_type == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if pii_type == "card":
            luhn_sum = sum(digits[::2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[1::2]
            )
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return pii_type == "email" or 9 <= len(digits) <= 15

    spans = [
        (pii_type, *match.span())
        for pii_type, pattern in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid_match(pii_type, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def find_nearest_neighbours(
    vectors: dict[int, list[float]], query_id: int, k: int
) -> list[tuple[float, int]]:
    ids = list(vectors)
    matrix = np.array(list(vectors.values()), np.float64)
    distances = np.sqrt(
        ((matrix - np.array(vectors[query_id], np.float64)) ** 2).sum(axis=1)
    )
    return sorted(pair for pair in zip(distances.tolist(), ids) if pair[1] != query_id)[
        :k
    ]


def load_multilingual_ranks() -> dict[bytes, int]:
    lines = (
        Path(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def make_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def make_json_tokenizer() -> Tokenizer:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer


def pack_token_ids(token_ids: list[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()
