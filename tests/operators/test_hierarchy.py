"""Compare hierarchy traversals with a naive reference that follows one parent link at a time."""

import random
from collections import Counter

import pytest

from tallymill.operators import hierarchy
from tests.support import to_multiset, table


def make_chain(start: int, length: int, head_parent: int | None) -> dict:
    return {start: head_parent} | {
        node: node - 1 for node in range(start + 1, start + length)
    }


def make_cycle(start: int, length: int) -> dict:
    return make_chain(start, length, start + length - 1)


def make_random_edges(seed: int) -> dict:
    choose = random.Random(seed).choice
    return {node: choose([None, *range(-20, 205)]) for node in range(-15, 200)}


GRAPH_CASES = {
    "nobody": {},
    "no links": {1: None, 2: -1},
    "only a tree": {node: node // 3 for node in range(1, 90)},
    "only a ring": make_cycle(1, 8),
    "mixed": make_chain(1, 37, -1)
    | make_cycle(100, 1)
    | make_cycle(110, 2)
    | make_cycle(200, 21)
    | make_chain(50, 9, 207)
    | make_chain(300, 3, 100)
    | dict.fromkeys(range(400, 500), 5),
    "random": make_random_edges(3),
}


def get_ancestors(parents: dict, node: int) -> list[int]:
    """Return the node followed by its ancestors, stopping before any node repeats."""
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


def make_edges_df(spark, parents: dict):
    return table(spark, "node BIGINT, parent BIGINT", parents.items())


@pytest.mark.parametrize("shape", GRAPH_CASES)
def test_roots_and_depths_match_reference(spark, either_size, shape):
    parents, expected = GRAPH_CASES[shape], []
    for node in parents:
        *path, root = get_ancestors(parents, node)
        expected.append(
            (node, None, None) if parents[root] in parents else (node, root, len(path))
        )
    assert to_multiset(
        hierarchy.find_roots(make_edges_df(spark, parents))
    ) == to_multiset(expected)


@pytest.mark.parametrize("shape", GRAPH_CASES)
def test_child_and_descendant_counts_match_reference(spark, either_size, shape):
    parents = GRAPH_CASES[shape]
    child_counts = Counter(parent for node, parent in parents.items() if parent != node)
    descendant_counts = Counter(
        ancestor for node in parents for ancestor in get_ancestors(parents, node)[1:]
    )
    expected = [(node, child_counts[node], descendant_counts[node]) for node in parents]
    assert to_multiset(
        hierarchy.count_descendants(make_edges_df(spark, parents))
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "walk, far_end",
    [
        (hierarchy.find_roots, (1000, 1, 999)),
        (hierarchy.count_descendants, (1, 1, 999)),
    ],
)
def test_iteration_count_is_logarithmic_in_depth(spark, monkeypatch, walk, far_end):
    materialize_calls = []
    original_materialize = hierarchy.materialize
    monkeypatch.setattr(
        hierarchy,
        "materialize",
        lambda df: materialize_calls.append(1) or original_materialize(df),
    )
    assert far_end in to_multiset(walk(make_edges_df(spark, make_chain(1, 1000, None))))
    assert len(materialize_calls) <= 13
