"""Tests for graph-based embedding deduplication, checked against all-pairs cosine similarity."""

import math

import numpy as np
import pytest

from tallymill.llm.embedding_dedup import GraphSearchConfig, embedding_classes
from tallymill.llm.proximity_graph import build_graph, range_search, normalize_rows
from tallymill.llm.tasks import prepare_tasks
from tallymill.llm.vector_shards import assign_overlapping_shards
from tests.llm.by_hand import compute_cosine_clusters
from tests.support import to_multiset, collect_rows, table

EMBEDDING_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"


def generate_similar_vectors(rng, vectors: np.ndarray, similarity: float) -> np.ndarray:
    """Return a random unit vector with the given cosine similarity to each input unit vector."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(noise - np.vecdot(noise, vectors)[:, None] * vectors)
    return similarity * vectors + math.sqrt(1 - similarity**2) * orthogonal


def get_actual_and_expected_clusters(
    spark, vectors, labels, config=GraphSearchConfig()
):
    vectors = vectors.astype(np.float32)
    embeddings_df = table(
        spark,
        EMBEDDING_SCHEMA,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
    )
    return sorted(
        embedding_classes(embeddings_df, search=config).collect()
    ), compute_cosine_clusters(vectors, labels)


def test_greedy_search_finds_neighbors_of_unindexed_queries_without_full_scan():
    rng = np.random.default_rng(0)
    nodes = normalize_rows(rng.normal(size=(1_500, 24))).astype(np.float32)
    edges = build_graph(nodes, degree=16, alpha=1.2)
    similarities = range_search(
        nodes,
        edges,
        generate_similar_vectors(rng, nodes, 0.95).astype(np.float32),
        0.9,
        beam=8,
    )
    assert edges.sum(axis=1).max() <= 16 and not edges.diagonal().any()
    assert (
        np.isfinite(similarities.diagonal()).mean() > 0.9
        and np.isfinite(similarities).mean() < 0.2
    )


def test_clusters_borderline_pairs_duplicates_and_dense_group_across_shards_and_blocks(
    spark,
):
    rng = np.random.default_rng(1)
    base_vectors = normalize_rows(rng.normal(size=(1_200, 32)))
    dense_cluster = generate_similar_vectors(
        rng, np.repeat(base_vectors[:1], 900, axis=0), 0.99
    )
    borderline_vectors = [
        generate_similar_vectors(rng, base_vectors[100:400], 0.935),
        generate_similar_vectors(rng, base_vectors[400:600], 0.925),
    ]
    vectors = np.vstack(
        [
            base_vectors,
            *borderline_vectors,
            dense_cluster,
            base_vectors[100:120],
            base_vectors[100:105],
            base_vectors[700:750],
        ]
    )
    labels = (np.arange(len(vectors)) >= len(vectors) - 50).astype(int)
    actual, expected = get_actual_and_expected_clusters(
        spark, vectors, labels, GraphSearchConfig(shard_size=128)
    )
    assert all(
        row.n_links <= expected_links
        for row, (_, expected_links, _) in zip(actual, expected, strict=True)
    )
    assert all(
        expected[row.component_id][2] == expected[row.vec_id][2] for row in actual
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual)
    recall = np.mean(
        [
            row.n_links / expected_links
            for row, (_, expected_links, _) in zip(actual, expected)
            if expected_links
        ]
    )
    assert recall > 0.95 and actual[0].audit_recall == pytest.approx(recall, abs=0.02)
    assert {row.component_id for row in actual[1_700:2_600]} == {0}


def test_failed_recall_audit_retries_with_wider_search(spark):
    rng = np.random.default_rng(2)
    base_vectors = normalize_rows(rng.normal(size=(400, 32)))
    vectors = np.vstack(
        [base_vectors, generate_similar_vectors(rng, base_vectors, 0.935)]
    )
    low_recall_config = GraphSearchConfig(shard_size=128, overlap=1, attempts=1)
    with pytest.warns(UserWarning, match="recall of only"):
        actual, _ = get_actual_and_expected_clusters(
            spark, vectors, np.zeros(800, int), low_recall_config
        )
    assert actual[0].audit_recall < 0.9
    actual, _ = get_actual_and_expected_clusters(
        spark, vectors, np.zeros(800, int), GraphSearchConfig(128, overlap=1)
    )
    assert np.mean([row.n_links for row in actual]) >= 0.95


def test_recall_audit_expands_sample_when_duplicates_are_rare(spark):
    rng = np.random.default_rng(3)
    base_vectors = normalize_rows(rng.normal(size=(490, 32)))
    vectors = np.vstack(
        [base_vectors, generate_similar_vectors(rng, base_vectors[:2], 0.95)]
    )
    config = GraphSearchConfig(audit_vectors=5)
    actual, expected = get_actual_and_expected_clusters(
        spark, vectors, np.zeros(492, int), config
    )
    assert [row[:3] for row in actual] == expected and actual[0].audit_recall == 1


def test_dense_cluster_does_not_mask_missed_pairs_in_recall_audit(spark):
    rng = np.random.default_rng(4)
    base_vectors = normalize_rows(rng.normal(size=(1_500, 32)))
    dense_cluster = generate_similar_vectors(
        rng, np.repeat(base_vectors[-1:], 1_000, axis=0), 0.999
    )
    vectors = np.vstack(
        [
            base_vectors,
            generate_similar_vectors(rng, base_vectors[:40], 0.935),
            dense_cluster,
        ]
    )
    low_recall_config = GraphSearchConfig(shard_size=128, overlap=1, attempts=1)
    with pytest.warns(UserWarning, match="recall of only"):
        actual, _ = get_actual_and_expected_clusters(
            spark, vectors, np.zeros(len(vectors), int), low_recall_config
        )
    assert actual[0].audit_recall > low_recall_config.min_recall


def test_borderline_pairs_share_a_shard_among_a_thousand_clusters(spark):
    rng = np.random.default_rng(5)
    base_vectors = normalize_rows(rng.normal(size=(20_000, 64)))
    vectors = np.vstack(
        [base_vectors, generate_similar_vectors(rng, base_vectors, 0.935)]
    ).tolist()
    rows = [(vec_id, "a", vector) for vec_id, vector in enumerate(vectors)]
    prepare_tasks(spark)
    vectors_df = table(spark, "id BIGINT, space STRING, vector ARRAY<FLOAT>", rows)
    assignments_df = assign_overlapping_shards(
        vectors_df, shard_size=80, overlap=2, threshold=0.93
    )
    pair_counts_df = (
        assignments_df.selectExpr("id % 20000 AS pair", "cell")
        .groupBy("pair", "cell")
        .count()
    )
    assert (
        pair_counts_df.filter("count = 2").select("pair").distinct().count() / 20_000
        > 0.95
    )


def test_invalid_rows_stay_unmatched_and_clustering_is_transitive(spark):
    chained_rows = [
        (vec_id, [math.cos(0.3 * vec_id), math.sin(0.3 * vec_id)], 0)
        for vec_id in (3, 1, 2)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    singleton_rows = [
        (10 + n, vector, 0) for n, vector in enumerate(2 * invalid_vectors)
    ]
    singleton_rows += [
        (30, chained_rows[0][1], None),
        (31, chained_rows[0][1], None),
        (32, [*chained_rows[0][1], 0.0], 0),
    ]
    scaled_rows = [
        (40, [3e38, 3e38], 1),
        (41, [1e-40, 1e-40], 1),
        (41, [1e-40, 1e-40], 1),
    ]
    embeddings_df = table(
        spark,
        EMBEDDING_SCHEMA,
        [*chained_rows, *singleton_rows, *scaled_rows, (None, chained_rows[0][1], 0)],
    )
    clusters_df = embedding_classes(
        embeddings_df.selectExpr("*", "1 AS id", "2 AS kept")
    ).drop("audit_recall")
    assert to_multiset(clusters_df) == to_multiset(
        [(1, 1, 1, True), (2, 2, 1, False), (3, 1, 1, False), (None, 0, None, True)]
        + [(40, 1, 40, True), (41, 1, 40, False), (41, 1, 40, False)]
        + [(vec_id, 0, vec_id, True) for vec_id, _, _ in singleton_rows]
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(embedding_classes(table(spark, EMBEDDING_SCHEMA, []))) == []
