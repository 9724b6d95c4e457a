"""Test that skew-resistant joins match plain joins and spread hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from tallymill.operators.joins import join_in_blocks, lookup_join
from tallymill.operators.skew import detect_hot_keys
from tallymill.session import overridden
from tallymill.storage import materialize
from tests.support import to_multiset, get_physical_plan, collect_rows, table


@pytest.fixture(scope="module")
def facts(spark):
    """Return a skewed fact table split equally between key 0, null keys and unique keys."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).when(row_id % 3 == 1, row_id)
    return materialize(spark.range(3_000).select(key.alias("key"), "id"))


@pytest.fixture(scope="module")
def names(spark):
    keys = [None, *range(0, 3_000, 2)]
    return materialize(
        table(spark, "key BIGINT, name STRING", [(k, f"n{k}") for k in keys])
    )


def get_max_partition_fraction(df) -> float:
    with overridden(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        partition_sizes = to_multiset(df.select(F.spark_partition_id())).values()
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_matches_plain_join(facts, names, either_size, how, match_nulls):
    names_by_key = {
        key: name for key, name in names.collect() if match_nulls or key is not None
    }
    expected = [
        (key, row_id, names_by_key.get(key))
        for key, row_id in facts.collect()
        if how == "left" or key in names_by_key
    ]
    assert to_multiset(
        lookup_join(facts, names, ["key"], how, match_nulls=match_nulls)
    ) == to_multiset(expected)


def test_lookup_join_respects_broadcast_threshold(spark, facts, names):
    assert "BroadcastHashJoin" in get_physical_plan(lookup_join(facts, names, ["key"]))
    with overridden(spark, "spark.sql.autoBroadcastJoinThreshold", "1k"):
        assert "Broadcast" not in get_physical_plan(lookup_join(facts, names, ["key"]))


def test_lookup_join_spreads_hot_keys_across_partitions(facts, names, as_if_large):
    assert get_max_partition_fraction(facts.join(names, "key", "left")) > 1 / 3
    assert get_max_partition_fraction(lookup_join(facts, names, ["key"])) < 0.2


def test_lookup_join_spreads_duplicate_rows_across_partitions(
    spark, names, as_if_large
):
    duplicates_df = spark.range(0, 6_400, numPartitions=64).select(
        (F.col("id") * 0).alias("key")
    )
    assert (
        get_max_partition_fraction(lookup_join(duplicates_df, names, ["key"])) < 1 / 3
    )


def test_salting_preserves_columns_of_any_name_and_type(facts, names, as_if_large):
    edge_case_df = facts.selectExpr(
        "*", "1 AS _salt", "map(1, 2) AS m", "3 AS `a.b`", "4 AS x", "5 AS x"
    )
    joined_df = lookup_join(edge_case_df, names, ["key"]).filter("id = 0")
    assert collect_rows(joined_df) == [(0, 0, 1, {1: 2}, 3, 4, 5, "n0")]


def test_lookup_join_rejects_mismatched_key_types(facts, names):
    with pytest.raises(ValueError, match="same types"):
        lookup_join(facts, names.withColumn("key", F.col("key").cast("int")), ["key"])


def test_detects_only_frequent_keys_as_hot(facts, as_if_large):
    assert set(
        to_multiset(facts.filter(detect_hot_keys(facts, ["key"])).select("key"))
    ) == {(0,), (None,)}
    assert detect_hot_keys(facts, ["id"]) is None
    assert detect_hot_keys(facts.filter("id < 0"), ["key"]) is None


def test_more_shuffle_partitions_lower_hot_key_threshold(spark, as_if_large):
    key = F.when(F.col("id") % 2 == 0, F.col("id") % 4_000).otherwise(-F.col("id"))
    df = spark.range(400_000).select(key.alias("key"))
    assert detect_hot_keys(df, ["key"]) is None
    with overridden(spark, "spark.sql.shuffle.partitions", "5000"):
        is_hot_key = detect_hot_keys(df, ["key"])
    assert collect_rows(
        df.filter(is_hot_key).agg(F.count_distinct("key"), F.min("key"))
    ) == [(2_000, 0)]


def test_join_in_blocks_returns_each_pair_once(spark, either_size):
    row_counts = {
        "wide": (40, 2),
        "tall": (1, 50),
        "both": (20, 30),
        "left": (3, 0),
        "right": (0, 3),
    }
    left = [
        (key, a)
        for key, (count, _) in row_counts.items()
        for a in [None, *range(count)][:count]
    ]
    right = [(key, b) for key, (_, count) in row_counts.items() for b in range(count)]
    joined_df = join_in_blocks(
        materialize(table(spark, "key STRING, a INT", left)),
        materialize(table(spark, "key STRING, b INT", right)),
        ["key"],
        block_rows=4,
    )
    assert to_multiset(joined_df) == to_multiset(
        (key, a, b) for key, a in left for right_key, b in right if key == right_key
    )
    assert get_max_partition_fraction(joined_df) < 1 / 3
