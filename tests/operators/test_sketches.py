"""Test that sketches stay within their error bounds on inputs far larger than the sketch size."""

from pyspark.sql import functions as F

from tallymill.operators.sketches import float_quantiles, frequent_items


def test_frequent_items_in_high_cardinality_input(spark):
    total, bucket = 400_000, F.col("id") % 1000
    item = (
        F.when(bucket < 300, "hot")
        .when(bucket < 302, "warm")
        .when(bucket < 303, "cool")
        .when(bucket >= 400, F.col("id").cast("string"))
    )
    rows = frequent_items(
        spark.range(0, total, numPartitions=5), item, 0.0015, 0.0004
    ).collect()
    estimates = {row.item: row.estimate for row in rows}
    assert estimates.keys() == {"hot", "warm"}
    assert abs(estimates["hot"] - 0.3 * total) <= 0.0004 * total
    assert abs(estimates["warm"] - 0.002 * total) <= 0.0004 * total
    assert {row.total for row in rows} == {total}


def test_quantiles_are_input_values_within_rank_error_bound(spark):
    sizes = [1, 7, 1_000_003]
    df = spark.range(0).select(
        F.lit(0).alias("size"), F.lit(0.0).cast("float").alias("value")
    )
    for size in sizes:
        permuted_value = (F.col("id") * 7919 % size + 1).cast("float")
        df = df.union(
            spark.range(0, size, numPartitions=6).select(F.lit(size), permuted_value)
        )
    quantiles = {"median": 0.5, "tail": 0.99}
    groups = float_quantiles(df, ["size"], "value", quantiles).collect()
    assert sorted(group.n for group in groups) == sizes
    for group in groups:
        for name, probability in quantiles.items():
            assert group[name].is_integer()
            assert abs(group[name] - probability * group.n) <= 0.001 * group.n + 1
