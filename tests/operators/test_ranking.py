"""Tests for dense ranking and selecting the latest row per key."""

import random

import pytest

from tallymill.operators.latest import latest_per_key
from tallymill.operators.ranking import dense_ranks, dense_ranks_in_large_groups
from tests.support import to_multiset, get_physical_plan, table

SCORE_SCHEMA = "team STRING, score BIGINT"


def scores() -> list[tuple]:
    """Return rows covering ties, nulls, BIGINT bounds and nearby values in the same bucket."""
    choose = random.Random(1).choice
    values = [
        None,
        -(2**63),
        -65_537,
        -65_536,
        -1,
        0,
        1,
        2,
        65_535,
        65_536,
        10**12,
        2**63 - 1,
    ]
    values += [2**63 - 2]
    rows = [(choose(["a", "b", None]), choose(values)) for _ in range(60)]
    return [*rows, ("alone", 5), ("void", None), ("void", None)]


def compute_expected_ranks(rows: list[tuple], grouped: bool) -> list[tuple]:
    def sort_key(score):
        return (score is not None, score or 0)

    result = []
    for team, score in rows:
        distinct_keys = sorted(
            {sort_key(s) for t, s in rows if t == team or not grouped}
        )
        index = distinct_keys.index(sort_key(score))
        result.append((team, score, len(distinct_keys) - index, index + 1))
    return result


@pytest.mark.parametrize("rank", [dense_ranks, dense_ranks_in_large_groups])
def test_dense_ranks_within_groups(spark, either_size, rank):
    ranked_df = rank(table(spark, SCORE_SCHEMA, scores()), ["team"], "score")
    assert to_multiset(ranked_df) == to_multiset(
        compute_expected_ranks(scores(), grouped=True)
    )


def test_dense_ranks_without_grouping_keys(spark, either_size):
    ranked_df = dense_ranks_in_large_groups(
        table(spark, SCORE_SCHEMA, scores()), [], "score"
    )
    assert to_multiset(ranked_df) == to_multiset(
        compute_expected_ranks(scores(), grouped=False)
    )


def test_latest_per_key_deduplicates_and_treats_null_as_oldest(spark):
    rows = [("a", 1), ("a", None), ("a", 3), ("a", 3), ("b", None), (None, 2)]
    latest_df = latest_per_key(table(spark, SCORE_SCHEMA, rows), ["team"], ["score"])
    assert "Partial" in get_physical_plan(latest_df).split("Exchange")[1]
    assert to_multiset(latest_df) == to_multiset([("a", 3), ("b", None), (None, 2)])
