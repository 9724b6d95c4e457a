"""Tests for the helpers shared by several corpus operators."""

import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallymill.llm import components
from tallymill.llm.lanes import run_automaton
from tallymill.llm.sampling import sample_per_group
from tallymill.llm.tasks import (
    BATCH_BYTES,
    annotate,
    prepare_tasks,
    slice_batches,
    to_strings,
)
from tallymill.llm.token_ids import TokenCache
from tallymill.llm.words import SPLIT_ON_WHITESPACE, Words
from tallymill.session import overridden
from tests.llm import by_hand
from tests.support import to_multiset, collect_rows, table


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAbé \n\x00", max_size=60), min_size=1))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    expected_words = [(text or "").encode().lower().split() for text in texts]
    words = Words.of(pa.array(texts, pa.string()), SPLIT_ON_WHITESPACE)
    actual_words = words.spellings().to_pylist()
    hashes = words.hashes().tolist()
    assert actual_words == sum(expected_words, []) and words.counts.tolist() == list(
        map(len, expected_words)
    )
    assert (
        len(set(zip(actual_words, hashes)))
        == len(set(actual_words))
        == len(set(hashes))
    )


@pytest.mark.parametrize("reset", [None, 0], ids=["never forgets", "seldom forgets"])
@pytest.mark.parametrize("length", [0, 1, 32, 33, 3_000])
def test_vectorized_automaton_matches_sequential_scan(length, reset):
    def transition(state, symbol):
        return (state + symbol) % 97 * (symbol != reset)

    symbols = np.random.default_rng(1).integers(100, size=length)
    expected = list(accumulate(symbols.tolist(), transition, initial=0))[1:]
    for scalar_transition in (None, transition):
        assert (
            run_automaton(transition, symbols, np.int64, scalar_transition).tolist()
            == expected
        )


def test_slice_batches_respects_limits_and_preserves_all_rows():
    texts = ["aaa", None, "", "b" * 20, "cc", "dd", "e", "", "", ""]
    slices = slice_batches(
        [pa.record_batch({"text": texts})], "text", max_bytes=4, max_rows=3
    )
    assert [batch["text"].to_pylist() for batch in slices] == [
        texts[:3],
        texts[3:4],
        texts[4:6],
        texts[6:9],
        texts[9:],
    ]


def test_prepare_tasks_limits_arrow_batch_size(spark):
    prepare_tasks(spark)
    text_df = spark.range(2_000, numPartitions=1).selectExpr("repeat('x', 10000)")
    batch_sizes_df = text_df.mapInArrow(
        lambda batches: (
            pa.record_batch({"size": [batch.nbytes]}) for batch in batches
        ),
        "size BIGINT",
    )
    assert max(row.size for row in batch_sizes_df.collect()) < 1.1 * BATCH_BYTES


def test_annotate_replaces_conflicting_columns_and_preserves_others(spark):
    df = spark.sql(
        "SELECT 'old' AS LENGTH, 'añb' AS `a.b`, 1 AS x, map(1, 2) AS x, NULL AS in0"
    )
    annotated_df = annotate(
        df,
        {"a.b": "STRING"},
        lambda texts: [list(map(len, to_strings(texts)))],
        "length INT",
    )
    assert annotated_df.columns == ["a.b", "x", "x", "in0", "length"]
    assert collect_rows(annotated_df) == [("añb", 1, {1: 2}, None, 3)]


def test_connected_components_handles_chains_hubs_and_self_loops_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "_LINKS_AT_ONCE", 30)
    nodes = random.Random(0).sample(range(-500, 500), 300)
    edges = [
        *zip(nodes[:60], nodes[1:60]),
        *((max(nodes[60:]), node) for node in nodes[100:]),
    ]
    edges += [(nodes[61], nodes[61]), *[(nodes[62], nodes[63])] * 9]
    with overridden(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        edges_df = table(spark, "a BIGINT, b BIGINT", edges).repartition(8)
        components_df = components.connected_components(edges_df)
    expected = by_hand.find_connected_components(nodes, edges)
    assert to_multiset(components_df) == to_multiset(
        (node, root) for node, root in expected.items() if node != root
    )


def test_sample_is_bounded_per_group_and_independent_of_partitioning(spark):
    group_col = (
        F.when(F.col("id") < 3, "rare").when(F.col("id") > 9, "hot").alias("group")
    )
    df = spark.range(5_000).select(group_col, (F.col("id") % 1_000).alias("value"))
    samples = [
        to_multiset(sample_per_group(df.repartition(n), "group", "value", 50))
        for n in (1, 5)
    ]
    assert samples[0] == samples[1] and set(samples[0].values()) == {1}
    assert to_multiset(row[:1] for row in samples[0]) == {("hot",): 50, ("rare",): 3}


def test_full_token_cache_keeps_oldest_entries_and_skips_long_keys():
    cache = TokenCache(4)
    for key in [*"abcdefg", "h" * 100]:
        assert cache.keep(key, b"ids") == b"ids"
    assert list(cache) == ["a", "b", "g"]
