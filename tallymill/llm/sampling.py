"""Deterministic, bounded-size sampling for model training."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.operators.joins import lookup_join
from tallymill.storage import materialize

_HASH_RANGE = 1 << 52
# Oversample to compensate for sampling variance and error in the approximate distinct counts.
_OVERSAMPLING_FACTOR = 1.25


def draw(column: str) -> Column:
    """Hash the column's value to a deterministic pseudorandom number in [0, 1)."""
    return F.pmod(F.xxhash64(F.lit("draw"), column), F.lit(_HASH_RANGE)) / _HASH_RANGE


def sample_per_group(
    df: DataFrame, group_col: str, value_col: str, max_samples: int
) -> DataFrame:
    """Sample up to ``max_samples`` distinct values per non-null group, independent of partitioning.

    Rows are filtered map-side, so only about ``max_samples`` per group are shuffled, regardless of
    group size.
    """
    df = df.select(group_col, value_col)
    group_sizes = df.groupBy(group_col).agg(
        F.approx_count_distinct(value_col).alias("_size")
    )
    sample_window = Window.partitionBy(group_col).orderBy(draw(value_col), value_col)
    return (
        lookup_join(df, materialize(group_sizes), [group_col], "inner")
        .filter(
            draw(value_col) * F.col("_size") <= _OVERSAMPLING_FACTOR * max_samples + 16
        )
        .distinct()
        .withColumn("_place", F.row_number().over(sample_window))
        .filter(F.col("_place") <= max_samples)
        .select(group_col, value_col)
    )
