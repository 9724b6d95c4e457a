"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random

import pytest

from tallymill.llm import jaccard_join, postings
from tallymill.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from tests.llm.by_hand import (
    EDGE_CASE_TEXTS,
    documents,
    compute_jaccard_clusters,
    generate_random_text,
)
from tests.support import to_multiset, collect_rows, table


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(3)] = [f"new{rng.randrange(5)}"]
    return " ".join(words)


@pytest.mark.parametrize(
    "percent, width, orders, fan_out", [(75, 5, 3, 4_096), (50, 2, 5, 2)]
)
def test_clusters_match_brute_force_near_similarity_threshold(
    spark, monkeypatch, percent, width, orders, fan_out
):
    monkeypatch.setattr(postings, "FAN_OUT", fan_out)
    rng = random.Random(percent)
    shared_passage = generate_random_text(99, 60)
    texts = [generate_random_text(seed, rng.randrange(20, 150)) for seed in range(30)]
    texts += [
        f"{generate_random_text(seed, seed - 30)} {shared_passage}"
        for seed in range(30, 70)
    ]
    while len(texts) < 500:
        texts.append(
            apply_random_edits(
                rng, rng.choice(texts), rng.randrange(4 if width == 5 else 14)
            )
        )
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "A b", "a\tB\n", "a b c", "É", "é"]
    texts += ["x " * 9, "x " * 5, "x " * 4]
    texts += [
        generate_random_text(0, 20_000),
        apply_random_edits(rng, generate_random_text(0, 20_000), 200),
    ]
    rng.shuffle(texts)
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), percent / 100, width, orders
    )
    assert sorted(collect_rows(clusters_df)) == compute_jaccard_clusters(
        texts, percent, width
    )


def test_dense_cluster_is_connected_with_few_comparisons(
    spark, as_if_large, monkeypatch
):
    rng, comparison_counts = random.Random(0), []
    texts = [
        apply_random_edits(rng, generate_random_text(0, 200), rng.randrange(6))
        for _ in range(700)
    ]
    texts += [generate_random_text(1, 100)] * 300 + [
        f"{generate_random_text(2, 60)} {generate_random_text(n, 90)}"
        for n in range(3, 400)
    ]
    original_links = jaccard_join._Verifier.links
    monkeypatch.setattr(
        jaccard_join._Verifier,
        "links",
        lambda self, pairs_df: comparison_counts.append(pairs_df.count())
        or original_links(self, pairs_df),
    )
    clusters_df = cluster_near_duplicates(documents(spark, texts))
    assert sorted(collect_rows(clusters_df)) == compute_jaccard_clusters(texts)
    assert sum(comparison_counts) < 5 * len(texts)


def test_matches_at_exact_threshold_and_handles_null_and_duplicate_keys(spark):
    words = [f"w{i}" for i in range(8)]
    rows = [(5, " ".join(words)), (-2, " ".join(words[:7])), (6, " ".join(words[:6]))]
    rows += [(7, "a b"), (7, "a b"), (7, "c d"), (None, "a b"), (8, None), (9, None)]
    schema = "doc_id INT, text STRING, doc INT, n_shingles INT"
    docs_df = table(spark, schema, [(*row, 0, 0) for row in rows])
    assert to_multiset(cluster_near_duplicates(docs_df)) == to_multiset(
        [
            (5, 4, -2),
            (-2, 3, -2),
            (6, 2, 6),
            *[(7, 2, 7)] * 3,
            (None, None, None),
            (8, 0, 8),
            (9, 0, 9),
        ]
    )
    assert to_multiset(drop_near_duplicates(docs_df)) == to_multiset(
        (*row, 0, 0) for row in set(rows[1:])
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(cluster_near_duplicates(documents(spark, []))) == []
