"""Tests for the toxicity model on synthetic texts with placeholder toxic words and word pairs."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallymill.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.by_hand import EDGE_CASE_TEXTS, documents, generate_random_text
from tests.support import to_multiset, collect_rows, table

TOXIC_PHRASES = ["Grumbo!", "wet blanket", "you {} turnip"]
NON_TOXIC_PHRASES = [
    "",
    "wet",
    "blanket",
    "blanket wet",
    "you {}",
    "{} turnip",
    "turnip {} you",
]


def example(number: int) -> tuple[str, int]:
    rng = random.Random(number)
    is_toxic = int(rng.random() < 0.25)
    phrase = rng.choice(TOXIC_PHRASES if is_toxic else NON_TOXIC_PHRASES).format(
        generate_random_text(number, 1)
    )
    return (
        f"{generate_random_text(2 * number, 30)} {phrase} {generate_random_text(2 * number + 1, 30)}",
        is_toxic,
    )


@pytest.fixture(scope="module")
def corpus(spark):
    texts, labels = zip(*map(example, range(1_200)))
    edge_case_labels = [(None, 1), (0, None), (1, 7), (9_999, 1), (2, labels[2])]
    docs_df = documents(spark, [*texts, None])
    return docs_df.union(docs_df), table(
        spark, "doc_id BIGINT, toxic INT", [*enumerate(labels), *edge_case_labels]
    )


@pytest.fixture(scope="module")
def model(corpus):
    return fit_toxicity(*corpus)


def test_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(model):
    texts, labels = zip(*map(example, range(5_000, 5_500)))
    assert np.mean((model.scores(pa.array(texts)) >= 0.5) == labels) >= 0.97
    assert len(model.slots) < 2_000


def test_generalizes_to_unseen_inflections(spark):
    insults = [
        f"snorfel{suffix}"
        for suffix in ("s", "ing", "ed", "er", "ish", "y", "ous", "est")
    ]
    labels = [int(i % 4 == 0) for i in range(400)]
    texts = [
        f"{generate_random_text(n, 40)} {insults[n // 4 % 8] * is_toxic}"
        for n, is_toxic in enumerate(labels)
    ]
    labels_df = table(spark, "doc_id BIGINT, toxic INT", list(enumerate(labels)))
    fitted_model = fit_toxicity(documents(spark, texts), labels_df)
    toxic_score, non_toxic_score = fitted_model.scores(
        pa.array(
            [
                f"{generate_random_text(999, 40)} Snorfelhood",
                generate_random_text(999, 40),
            ]
        )
    )
    assert toxic_score > 0.5 > non_toxic_score


@pytest.mark.parametrize("label", [0, 1])
def test_model_trained_on_single_class_always_predicts_that_class(corpus, label):
    docs_df, labels_df = corpus
    fitted_model = fit_toxicity(
        docs_df, labels_df.filter(f"toxic = {label}"), TrainingConfig(max_per_label=50)
    )
    assert (
        fitted_model.scores(pa.array([generate_random_text(1, 30), "", None]))
        .round()
        .tolist()
        == [label] * 3
    )


def test_scores_full_text_and_handles_edge_case_rows(spark, model):
    non_toxic_text = "calm " * 200_000
    docs_df = documents(
        spark, [non_toxic_text + "GRUMBO", non_toxic_text, *EDGE_CASE_TEXTS]
    ).selectExpr("*", "9 AS toxicity")
    scores = [row.toxicity for row in sorted(score_toxicity(docs_df, model).collect())]
    assert scores[0] > 0.5 and all(0 <= score < 0.5 for score in scores[1:])
    assert scores[2] == scores[3]
    assert to_multiset(drop_toxic(docs_df, model)) == to_multiset(
        docs_df.filter("doc_id > 0")
    )


def test_capped_training_sample_is_independent_of_partitioning(corpus):
    docs_df, labels_df = corpus
    config = TrainingConfig(max_per_label=20, l1=0.01)
    model_a, model_b = (
        fit_toxicity(docs_df.repartition(n), labels_df.repartition(n), config)
        for n in (1, 3)
    )
    assert (
        np.array_equal(model_a.weights, model_b.weights)
        and 0 < len(model_a.slots) <= 40 * 4 * 63
    )


def test_model_without_training_data_flags_nothing_as_toxic(spark, corpus):
    docs_df, labels_df = corpus
    empty_model = fit_toxicity(docs_df, labels_df.limit(0))
    assert collect_rows(drop_toxic(documents(spark, ["Grumbo!"]), empty_model)) == [
        (0, "Grumbo!")
    ]
    assert (
        score_toxicity(
            docs_df.limit(0), fit_toxicity(docs_df.limit(0), labels_df)
        ).count()
        == 0
    )
