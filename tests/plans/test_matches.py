"""Tests for football match parsing and team statistics, using synthetic data."""

import pytest

from tallymill.plans import matches
from tests.support import to_multiset, make_numbered_lines_df, collect_rows

LINES = [
    "1::1990-91::01::Reds::O'Blues::1::2::01/09/1990::1  ",
    "2::1989-90::2::Reds::O'Blues::2::2::01/09/1989::2::extra",
    "3::1991-92::3::O'Blues::Reds::-::::01/09/1991::",
    '4::1990-91::4::"Solo"::"Solo"::3::0::01/10/1990::4',
    "5::1992-93::5::Reds::O'Blues::0::9::01/09/1992",
    "",
]


@pytest.fixture
def played(spark):
    return matches.parse(make_numbered_lines_df(spark, LINES))


def test_parse_drops_incomplete_lines_and_trims_only_last_field(played):
    result_df = played.orderBy("line_no").select(
        "matchday", "home_goals", "away_goals", "epoch_seconds"
    )
    assert collect_rows(result_df) == [
        ("01", 1, 2, "1"),
        ("2", 2, 2, "2"),
        ("3", None, None, ""),
        ("4", 3, 0, "4"),
    ]


def test_comparison_includes_all_requested_teams_and_breaks_ties_by_earliest_season(
    played,
):
    assert to_multiset(
        matches.compare_teams(played, ["O'Blues", "Reds", "Nobody"])
    ) == to_multiset(
        [
            ("O'Blues", 3, "1989-90", 2),
            ("Reds", 3, None, None),
            ("Nobody", 0, None, None),
        ]
    )


def test_season_records_count_scored_matches_for_both_teams(played):
    assert to_multiset(matches.compute_season_records(played)) == to_multiset(
        [
            ("1990-91", "Reds", 1, 0, 0, 1, 1, 2),
            ("1990-91", "O'Blues", 1, 1, 0, 0, 2, 1),
            ("1989-90", "Reds", 1, 0, 1, 0, 2, 2),
            ("1989-90", "O'Blues", 1, 0, 1, 0, 2, 2),
            ("1990-91", '"Solo"', 2, 1, 0, 1, 3, 3),
        ]
    )
