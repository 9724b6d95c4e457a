"""Naive reference implementations of the corpus operators, and synthetic document builders."""

import random
import re
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from tallymill.llm.pieces import SPLIT_PATTERN
from tests.support import table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "?!",
    "one",
    "It's 2024 -- naïve Straße, ΟΔΟΣ; 日本語の文 🙂🙂\u00a0x\u2003y\x00z\x1c",
    "J\u030c e\u0301 \u0301a  we'll   see\n\n\nI'M done \n",
    "<|endoftext|> and<|startoftext|>more",
    "a" * 5_000 + " " * 3_000 + "é" * 2_000,
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame from the texts, with ``doc_id`` starting at 0."""
    return table(spark, "doc_id BIGINT, text STRING", enumerate(texts))


def generate_random_text(
    seed: int, num_words: int, syllables: str = "ka lo mi nu pe ra si tu vo ze"
) -> str:
    """Generate a text of random words with up to three syllables each."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def _words(text: str | None, pattern: bytes) -> tuple[bytes, ...]:
    return tuple(re.findall(pattern, (text or "").encode().lower()))


def _runs(words: tuple, n: int) -> set[tuple]:
    return {words[start : start + n] for start in range(max(len(words) - n, 0) + 1)} - {
        ()
    }


def compute_jaccard_clusters(
    texts: list, threshold_percent: int = 75, shingle_size: int = 5
) -> list[tuple[int, int, int]]:
    """Return each text's index, shingle count and cluster id, using all-pairs Jaccard similarity."""
    shingle_sets = [
        _runs(_words(text, rb"[^\x20\x09-\x0D]+"), shingle_size) for text in texts
    ]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if not left.isdisjoint(right)
        and 100 * len(left & right) >= threshold_percent * len(left | right)
    ]
    cluster_ids = find_connected_components(range(len(shingle_sets)), edges)
    return [
        (index, len(shingles), cluster_ids[index])
        for index, shingles in enumerate(shingle_sets)
    ]


def leaks(
    text: str | None, benchmark_items: list[tuple], ngram_size: int
) -> tuple[int, int, int, list[str]]:
    """Measure a text's benchmark contamination by brute-force n-gram matching.

    Return the word count, matched word count, longest match in words and matched item ids.
    """
    word_pattern = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    words = _words(text, word_pattern)
    matched_positions = set()
    matched_ids = set()
    longest_match = 0
    for item_id, item_text in benchmark_items:
        item_words = _words(item_text, word_pattern)
        ngrams = _runs(item_words, ngram_size)
        length = min(ngram_size, len(item_words))
        for start in range(len(words)):
            if words[start : start + length] in ngrams:
                matched_positions.update(range(start, start + length))
                matched_ids.add(item_id)
        while longest_match < min(len(item_words), len(words)) and (
            _runs(item_words, longest_match + 1) & _runs(words, longest_match + 1)
        ):
            longest_match += 1
    return (
        len(words),
        len(matched_positions),
        longest_match,
        sorted(map(str, matched_ids - {None})),
    )


def find_base_secrets(
    text: str | None, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    """Find the three basic secret types, using one regex search per type.

    Spans cover the secret value, or the entire match if ``whole_matches`` is set.
    """
    key_pattern = r"(?i:password|passwd|secret|token|api_?key)"
    rules = [
        (
            "assign",
            key_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            12,
        ),
        ("access", r"(AKIA[A-Z0-9]+)", 18),
        ("hex", r"([0-9a-f]+)", 16),
    ]
    secrets = [
        (secret_type, *match.span(0 if whole_matches else 1))
        for secret_type, pattern, min_length in rules
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[1]) >= min_length
    ]
    return sorted(secrets, key=lambda secret: secret[1])


def compute_cosine_clusters(
    vectors: np.ndarray, labels: np.ndarray
) -> list[tuple[int, int, int]]:
    """Return each vector's index, neighbor count and cluster id by comparing all pairs.

    Two vectors are neighbors if they share a label and their cosine similarity is at least 0.93.
    """
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    cluster_ids = find_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (index, int(row.sum()), cluster_ids[index])
        for index, row in enumerate(adjacency)
    ]


def build_tiktoken_encoder(ranks: dict[bytes, int]):
    """Return a tiktoken encode function for the given BPE merge ranks."""
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary
