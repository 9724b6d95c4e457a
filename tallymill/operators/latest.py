"""Deduplicate records, keeping the latest version of each."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ranked by the ``order_by`` columns descending, nulls last.

    Spark applies the row-number limit both before and after the shuffle, so each map task emits
    at most one row per key regardless of how many duplicates it has.
    """
    window = Window.partitionBy(*keys).orderBy(*(F.desc(column) for column in order_by))
    ranked = df.withColumn("_age", F.row_number().over(window))
    return ranked.filter(F.col("_age") == 1).drop("_age")
