"""Single-pass approximate aggregations using fixed-size sketches."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

_MERGE_BUCKETS = 512

# A frequent-items sketch with m entries has a count error of at most 3.5 / m of all rows.
_ITEM_ERROR_FACTOR = 3.5

# A HyperLogLog sketch with 2^14 buckets has a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14

# A KLL sketch of this size has a normalized rank error below 0.02%, at 99% confidence.
_QUANTILE_SKETCH_SIZE = 16_000


def _group_by_merge_bucket(df: DataFrame, keys: Sequence[str] = ()) -> GroupedData:
    """Group by ``keys`` and a merge bucket derived from the input partition ID.

    Every input task produces a sketch. Merging within buckets first keeps any single task from
    having to merge the hundreds of thousands of sketches that a large scan produces.
    """
    return df.withColumn("_lane", F.spark_partition_id() % _MERGE_BUCKETS).groupBy(
        *keys, "_lane"
    )


def frequent_items(
    df: DataFrame, item: Column, share: float, error: float
) -> DataFrame:
    """Return the non-null items estimated to occur in at least ``share`` of the rows.

    The result has ``item``, ``estimate`` and the exact row count ``total``. An estimate is off by
    at most ``error * total``, so there are at most ``1 / (share - error)`` result rows.
    """
    if not 0 < error < share <= 1:
        raise ValueError("Expected 0 < error < share <= 1.")
    max_items = math.ceil(1 / (share - error))
    max_tracked = F.lit(max(max_items, math.ceil(_ITEM_ERROR_FACTOR / error)))
    partial_df = _group_by_merge_bucket(df.select(item.alias("item"))).agg(
        F.call_function("approx_top_k_accumulate", F.col("item"), max_tracked).alias(
            "sketch"
        ),
        F.count("*").alias("total"),
    )
    # Spark fails when combining zero sketches; a constant key makes empty input return no rows.
    merged_df = partial_df.groupBy(F.lit(True)).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("total").alias("total"),
    )
    top_items = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(max_items)
    )
    return merged_df.select(
        F.inline(top_items).alias("item", "estimate"), "total"
    ).filter(F.col("item").isNotNull() & (F.col("estimate") >= share * F.col("total")))


def distinct_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's exact row count ``n`` and a HyperLogLog ``sketch`` of ``value_col``."""
    partial_df = _group_by_merge_bucket(df.select(*keys, value_col), keys).agg(
        F.hll_sketch_agg(value_col, _DISTINCT_SKETCH_BITS).alias("sketch"),
        F.count("*").alias("n"),
    )
    return partial_df.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.hll_union_agg("sketch").alias("sketch")
    )


def float_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's exact row count ``n`` and an estimate for each named quantile.

    ``value_col`` must be a FLOAT column without nulls or NaN. Each estimate is an input value.
    """
    partial_df = _group_by_merge_bucket(df.select(*keys, value_col), keys).agg(
        F.kll_sketch_agg_float(value_col, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        F.count("*").alias("n"),
    )
    merged_df = partial_df.groupBy(*keys).agg(
        F.kll_merge_agg_float("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        F.sum("n").alias("n"),
    )
    estimates = [
        F.kll_sketch_get_quantile_float("sketch", F.lit(rank)).alias(name)
        for name, rank in quantiles.items()
    ]
    return merged_df.select(*keys, "n", *estimates)
