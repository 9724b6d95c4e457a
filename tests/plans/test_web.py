"""Tests for the web log and account plans. All input lines are synthetic."""

import pytest

from tallymill.plans import account_history, accounts, web
from tests.samples import make_account_line, make_log_line
from tests.support import to_multiset, make_numbered_lines_df, collect_rows


@pytest.fixture
def log_lines(spark):
    lines = [
        make_log_line("b", "7"),
        make_log_line("b", "7"),
        make_log_line("a", "7", request="GET /cat.jpg HTTP/1.1"),
        make_log_line("c", "8", request="GET /LOUD.HTML?cat.JPG HTTP/1.1"),
        make_log_line("d", "-"),
        "e -  /empty-user.html",
        "short.html",
        "",
    ]
    return make_numbered_lines_df(spark, lines)


@pytest.fixture
def account_lines(spark):
    lines = [
        make_account_line("7", "Zoe", postcode="1"),
        make_account_line("7", "Zoe", postcode="1"),
        make_account_line("7", "Zoe", postcode=""),
        make_account_line("07", "Éva", postcode="1"),
        make_account_line("9", "Al", street="2 Oak Way, flat 2"),
        "",
    ]
    return make_numbered_lines_df(spark, lines)


def test_substring_filter_is_literal_and_case_sensitive(log_lines):
    assert collect_rows(web.filter_lines_containing(log_lines).select("line_no")) == [
        (3,)
    ]


def test_tokenization_is_lossless(spark):
    tokens_df = web.tokenize_lines(
        make_numbered_lines_df(spark, ["", " a  😀\t "])
    ).select("n_chars", "tokens")
    assert collect_rows(tokens_df) == [(0, [""]), (7, ["", "a", "", "😀\t", ""])]


def test_null_empty_and_anonymous_users_are_counted_separately(log_lines):
    assert collect_rows(web.sort_users_by_hits(log_lines)) == [
        ("7", 2),
        (None, 1),
        ("", 1),
        ("-", 1),
    ]


def test_ips_are_sorted_and_aligned_with_request_counts(log_lines):
    by_user = {
        user: (ips, requests)
        for user, ips, requests in collect_rows(web.collect_ips_by_user(log_lines))
    }
    assert by_user["7"] == (["a", "b"], [1, 2])
    assert by_user[None] == (["", "short.html"], [1, 1])


def test_distinct_users_are_compared_as_exact_strings(log_lines, account_lines):
    users_df = web.get_distinct_users(log_lines, account_lines)
    assert sorted(collect_rows(users_df)) == [("-",), ("07",), ("7",), ("8",), ("9",)]


def test_each_account_row_is_joined_with_total_user_hits(
    log_lines, account_lines, either_size
):
    activity_df = web.join_accounts_with_hits(log_lines, account_lines)
    assert to_multiset(activity_df.select("line_no", "hits")) == to_multiset(
        [(1, 2), (2, 2), (3, 2), (6, 1)]
    )


def test_account_holder_is_counted_once_per_postcode(
    log_lines, account_lines, either_size
):
    traffic_df = web.aggregate_traffic_by_postcode(log_lines, account_lines)
    assert to_multiset(traffic_df) == to_multiset(
        [("1", 2, 1, 2), ("", 1, 1, 2), ("WI", 1, 0, 0)]
    )


def test_names_are_sorted_by_code_point_and_keep_duplicates(account_lines):
    assert dict(accounts.collect_names_by_postcode(account_lines).collect()) == {
        "1": ["Ruiz,Zoe", "Ruiz,Zoe", "Ruiz,Éva"],
        "": ["Ruiz,Zoe"],
        "WI": ["Ruiz,Al"],
    }


def test_records_are_keyed_by_field_position_and_malformed_rows_are_kept(account_lines):
    *_, shifted_row, blank_row = (
        accounts.keyed_by_postcode(account_lines).orderBy("line_no").collect()
    )
    assert (shifted_row.postcode, shifted_row.street, len(shifted_row.account)) == (
        "WI",
        "2 Oak Way",
        11,
    )
    assert (blank_row.postcode, blank_row.user_id, blank_row.account) == (
        None,
        "",
        [""],
    )


@pytest.mark.parametrize("chunk_lines", [1, 2, 1_000])
def test_account_versions_are_independent_of_chunk_size(spark, chunk_lines):
    def make_account_file_df(file_name, names):
        return make_numbered_lines_df(
            spark, [make_account_line(7, name) for name in names], file_name
        )

    lines_df = (
        make_account_file_df("a", "xxyyyx")
        .union(make_account_file_df("b", "xxx"))
        .union(make_account_file_df("c", "xxz"))
    )
    versions_df = account_history.build_versions(lines_df, chunk_lines).drop(
        "user_id", "account"
    )
    assert sorted(collect_rows(versions_df)) == [
        (1, "a", 1, [], "a"),
        (2, "a", 3, [3], "a"),
        (3, "a", 6, [3], "c"),
        (4, "c", 3, [3], None),
    ]
