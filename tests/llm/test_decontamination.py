"""Tests for benchmark leak detection and removal, checked against a brute-force n-gram search."""

import random

import pytest

from tallymill.llm.decontamination import Benchmark, find_leaks, remove_leaks
from tests.llm import by_hand
from tests.llm.by_hand import EDGE_CASE_TEXTS, documents, generate_random_text
from tests.support import to_multiset, get_physical_plan, collect_rows, table

BENCHMARK_QUESTION = "Which señor sailed 3 ships over the wide blue sea in 1492?"


def items(spark, rows):
    return table(spark, "item_id BIGINT, text STRING", rows)


@pytest.mark.parametrize(
    "window, sizes",
    [(10, {}), (1, {}), (6, {"automaton_text_bytes": 300, "broadcast_bytes": 1})],
    ids=["one automaton", "single words", "several passes"],
)
def test_find_leaks_matches_brute_force_on_repetitive_texts(spark, window, sizes):
    rng = random.Random(window)

    def generate_repetitive_text(num_words: int, alphabet: str) -> str:
        return "".join(
            rng.choice(alphabet) + rng.choice([" ", ", ", "_"])
            for _ in range(num_words)
        )

    benchmark_rows = [
        (n % 12, generate_repetitive_text(rng.choice([4, 5, 7, 10, 11, 40]), "abAé"))
        for n in range(25)
    ]
    benchmark_rows += [
        (None, generate_repetitive_text(12, "ab")),
        (30, None),
        (31, "?!"),
        benchmark_rows[0],
    ]
    texts = [generate_repetitive_text(rng.randrange(80), "aabbBéz") for _ in range(150)]
    texts += [
        *EDGE_CASE_TEXTS,
        *(text for _, text in benchmark_rows),
        generate_repetitive_text(20_000, "abé"),
    ]
    leaks_df = find_leaks(
        documents(spark, texts),
        Benchmark(items(spark, benchmark_rows), window, **sizes),
    )
    metrics_df = leaks_df.orderBy("doc_id").select(
        "n_words", "n_hit", "longest_match", "item_ids"
    )
    assert collect_rows(metrics_df) == [
        by_hand.leaks(text, benchmark_rows, window) for text in texts
    ]


def test_matches_do_not_cross_document_or_item_boundaries(spark):
    first_half = "one two three four five six"
    second_half = "seven eight nine ten eleven twelve"
    benchmark = Benchmark(
        items(spark, [(1, f"{first_half} {second_half}"), (2, BENCHMARK_QUESTION)])
    )
    docs_df = documents(
        spark, [first_half, second_half, f"{second_half} {BENCHMARK_QUESTION[:30]}"]
    ).coalesce(1)
    assert to_multiset(
        find_leaks(docs_df, benchmark).select("n_hit", "longest_match")
    ) == {(0, 6): 3}


def test_spans_use_code_point_offsets_and_overwrite_existing_column_without_shuffle(
    spark,
):
    docs_df = documents(
        spark, [f"Añadir: {BENCHMARK_QUESTION.title()} Fin."] * 2
    ).selectExpr("*", "'x' AS spans")
    leaks_df = find_leaks(
        docs_df,
        Benchmark(items(spark, [(10, BENCHMARK_QUESTION), (9, BENCHMARK_QUESTION)])),
    )
    assert "Exchange" not in get_physical_plan(leaks_df)
    assert collect_rows(leaks_df.select("item_ids", "spans", "clean_text")) == 2 * [
        (["10", "9"], [(8, 7 + len(BENCHMARK_QUESTION), 1, 12)], "Añadir: ? Fin.")
    ]


def test_remove_leaks_strips_passages_drops_copies_and_preserves_clean_documents(spark):
    prefix = generate_random_text(1, 40)
    suffix = generate_random_text(2, 40)
    texts = [
        f"{prefix} {BENCHMARK_QUESTION} {suffix}",
        f"Quiz: {BENCHMARK_QUESTION}",
        prefix,
        None,
        "",
    ]
    docs_df = documents(spark, texts).selectExpr("*", "7 AS n_hit")
    assert to_multiset(
        remove_leaks(docs_df, Benchmark(items(spark, [(1, BENCHMARK_QUESTION)])))
    ) == to_multiset(
        [(0, f"{prefix} ? {suffix}", 7), (2, prefix, 7), (3, None, 7), (4, "", 7)]
    )


def test_remove_leaks_strips_matches_created_by_earlier_removal(spark):
    outer_words = generate_random_text(3, 12).split()
    text = " ".join(
        [
            generate_random_text(1, 40),
            "«",
            *outer_words[:6],
            BENCHMARK_QUESTION,
            *outer_words[6:],
            "»",
        ]
    )
    benchmark = Benchmark(
        items(spark, [(1, BENCHMARK_QUESTION), (2, " ".join(outer_words))])
    )
    assert collect_rows(remove_leaks(documents(spark, [text]), benchmark)) == [
        (0, f"{generate_random_text(1, 40)} «  »")
    ]


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_leaks(
            documents(spark, []), Benchmark(items(spark, [(1, BENCHMARK_QUESTION)]))
        ).count()
        == 0
    )
    leaks_df = find_leaks(
        documents(spark, [BENCHMARK_QUESTION]), Benchmark(items(spark, []))
    )
    assert collect_rows(leaks_df) == [
        (0, BENCHMARK_QUESTION, 12, 0, 0, [], [], BENCHMARK_QUESTION)
    ]
