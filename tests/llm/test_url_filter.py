"""Tests for list-based URL filtering and association rule mining. All URLs are synthetic."""

import random
from itertools import combinations

import pytest

from tallymill.llm.queries import LISTED_SITES
from tallymill.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlListEntry,
    classify_urls,
    mine_rules,
    assign_weak_labels,
)
from tests.support import to_multiset, get_physical_plan, collect_rows, table

RULE_SCHEMA = "tokens ARRAY<STRING>, anchor STRING, support DOUBLE, confidence DOUBLE"


def test_classify_urls_uses_longest_match_then_falls_back_to_mined_rules(
    spark, either_size
):
    expected = {
        "https://WWW.Example.com/en/a?x=/b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://a.b.example.com/en/": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "http://myexample.com/en/win": ("myexample.com", "/en/win", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://example.com?/en/": ("example.com", "", None, ALLOW),
        "x://net/fr/y://z\n": ("net", "/fr/y://z\n", "net/fr/", BLOCK),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, ALLOW),
        "http://a.org/WIN-2/en": ("a.org", "/WIN-2/en", None, BLOCK),
        "http://a.org/"
        + "win/" * 20_000: ("a.org", "/" + "win/" * 20_000, None, ALLOW),
        "example.com/en/win": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rules_df = table(
        spark, RULE_SCHEMA, [(["path:en", "path:win"], "path:win", 0.1, 1.0)]
    )
    pages_df = table(spark, "url STRING", zip(2 * list(expected))).selectExpr(
        "*", "1 AS host"
    )
    classified_df = classify_urls(pages_df, LISTED_SITES, rules_df)
    assert to_multiset(classified_df.drop("mined_rule")) == to_multiset(
        2 * [(url, *row) for url, row in expected.items()]
    )
    assert not any(
        operator in get_physical_plan(classified_df)
        for operator in ("Python", "Arrow", "NestedLoop")
    )


def test_block_takes_precedence_for_equal_length_matches(spark):
    entries = [UrlListEntry(ALLOW, "a.org", "/"), UrlListEntry(BLOCK, "org", "/x/")]
    pages_df = table(spark, "url STRING", [("http://a.org/x/",)])
    rules_df = table(spark, RULE_SCHEMA, [])
    assert collect_rows(
        classify_urls(pages_df, entries, rules_df).select("rule", "verdict")
    ) == [("org/x/", BLOCK)]


def test_mined_rules_are_minimal_itemsets_meeting_thresholds(spark):
    rng, pages = random.Random(0), []
    for _ in range(600):
        site = rng.choice(["news", "news", "shop", "luck"])
        section = rng.choice(["a", "b", "c"])
        topic = rng.choice(["cars", "pills", "cats"])
        blocked = (
            site == "luck" or (site, topic) == ("shop", "pills") or rng.random() < 0.05
        )
        tokens = {f"host:{site}", "host:org", f"path:{section}", f"path:{topic}"}
        pages.append(
            (f"http://{site}.org/{section}/{topic}/{len(pages)}", blocked, tokens)
        )
    expected = {}
    for size in (1, 2, 3):
        for rule in combinations(
            sorted(set().union(*(page[2] for page in pages))), size
        ):
            labels = [
                blocked for _, blocked, tokens in pages if tokens.issuperset(rule)
            ]
            is_minimal = not any(
                set(existing_rule) < set(rule) for existing_rule in expected
            )
            if is_minimal and sum(labels) >= max(6, 0.9 * len(labels)):
                expected[rule] = (sum(labels) / 600, sum(labels) / len(labels))
    labelled_df = table(
        spark, "url STRING, blocked BOOLEAN", [*(p[:2] for p in pages), ("x://y", None)]
    )
    rules_df = mine_rules(labelled_df, min_support=0.01, min_confidence=0.9)
    assert {
        tuple(row.tokens): (row.support, row.confidence) for row in rules_df.collect()
    } == expected
    assert {("host:luck",), ("host:shop", "path:pills")} <= expected.keys()


def mine_rules_from_paths(spark, pages, **thresholds) -> dict:
    """Mine rules from (path tokens, blocked) pairs and return {rule: (support, confidence)}."""
    rows = [("x:///" + "-".join(tokens), blocked) for tokens, blocked in pages]
    return {
        tuple(token.removeprefix("path:") for token in row.tokens): (
            row.support,
            row.confidence,
        )
        for row in mine_rules(
            table(spark, "url STRING, blocked BOOLEAN", rows), **thresholds
        ).collect()
    }


def test_low_confidence_tokens_form_a_rule_across_long_and_short_urls(
    spark, either_size
):
    template = ["t" * length for length in range(1, 41)]
    pages = 2 * [([*template, "free", "spins"], True), (["free", "spins"], True)]
    pages += 5 * [(template, True), (template, False)] + 38 * [(["free"], False)]
    pages += 48 * [(["spins"], False)]
    assert mine_rules_from_paths(spark, pages) == {("free", "spins"): (0.04, 1.0)}


@pytest.mark.parametrize("padding", ["", "klmnopqrstuv"])
def test_mines_five_token_rule(spark, padding):
    pages = 5 * [("abcde" + padding, True)]
    pages += [("".join(subset) + padding, False) for subset in combinations("abcde", 4)]
    assert mine_rules_from_paths(spark, pages) == {tuple("abcde"): (0.5, 1.0)}


def test_mined_rules_match_brute_force_across_url_lengths(spark):
    rng = random.Random(1)
    vocabulary = "abcdefghijklm"
    baskets = [set(rng.sample(vocabulary, rng.randint(2, 12))) for _ in range(90)]
    pages = [
        (basket, basket >= set("abcd") or rng.random() < 0.2) for basket in baskets
    ]
    expected = {}
    for size in range(1, 14):
        for rule in combinations(vocabulary, size):
            labels = [blocked for basket, blocked in pages if basket.issuperset(rule)]
            if sum(labels) >= 3 and sum(labels) / len(labels) >= 0.8:
                if not any(
                    set(existing_rule) < set(rule) for existing_rule in expected
                ):
                    expected[rule] = (sum(labels) / 90, sum(labels) / len(labels))
    assert max(map(len, expected)) > 3
    assert mine_rules_from_paths(spark, pages, min_confidence=0.8) == expected


def test_weak_labels_prioritize_url_list_over_spam_keywords(spark):
    expected = {
        "x://casino.org/": True,
        "x://casino.com/": False,
        "x://a.net/fr/": True,
        None: False,
    }
    pages_df = table(spark, "url STRING", zip(expected))
    assert dict(collect_rows(assign_weak_labels(pages_df, LISTED_SITES))) == expected


@pytest.mark.parametrize("rows", [[], [(None, True)] * 5 + [("x://a/", False)]])
def test_mines_no_rules_without_usable_positive_examples(spark, rows):
    labelled_df = table(spark, "url STRING, blocked BOOLEAN", rows)
    rules_df = mine_rules(labelled_df)
    assert rules_df.count() == 0 and classify_urls(
        labelled_df, [], rules_df
    ).count() == len(rows)
