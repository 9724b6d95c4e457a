"""Candy counts by colour. Each input row is the count for one bag in one state."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tallymill.functions.text import empty_to_null
from tallymill.operators.breakdowns import label_rows

COLUMNS = "state_code STRING, color STRING, candy_count INT"

# Default states for the filtered report scopes.
DEFAULT_STATE = "CA"
LISTED_STATES = ("NV", "TX", "CA", "CO")


def count_records(candy_df: DataFrame, state: str = DEFAULT_STATE) -> DataFrame:
    """Count bags with a non-null count (not candies) per state and colour, in descending order.

    ``scope`` is ``all`` for the full result; rows for ``state`` are repeated with scope ``state``.
    """
    counts_df = _group_by_state_and_color(candy_df).agg(
        F.count("candy_count").alias("total")
    )
    scoped_df = _label_scopes(counts_df, state, [state])
    return scoped_df.orderBy("scope", F.desc("total"), "state_code", "color")


def compute_count_statistics(
    candy_df: DataFrame, states: Sequence[str] = LISTED_STATES
) -> DataFrame:
    """Compute min, max, mean and count of ``candy_count`` per state and colour, by ascending mean.

    ``scope`` is ``all`` for the full result; rows for ``states`` are repeated as ``listed``.
    """
    stats_df = _group_by_state_and_color(candy_df).agg(
        F.min("candy_count").alias("min_count"),
        F.max("candy_count").alias("max_count"),
        F.avg("candy_count").alias("avg_count"),
        F.count("candy_count").alias("total"),
    )
    scoped_df = _label_scopes(stats_df, "listed", states)
    return scoped_df.orderBy("scope", "avg_count", "state_code", "color")


def count_groups_per_scope(report_df: DataFrame) -> DataFrame:
    """Count the state and colour combinations in each scope of a report."""
    return report_df.groupBy("scope").agg(F.count("*").alias("n_groups"))


def _group_by_state_and_color(candy_df: DataFrame) -> GroupedData:
    keys = (empty_to_null(F.col(name)).alias(name) for name in ("state_code", "color"))
    return candy_df.groupBy(*keys)


def _label_scopes(
    aggregated_df: DataFrame, scope: str, states: Sequence[str]
) -> DataFrame:
    return label_rows(
        aggregated_df,
        "scope",
        {scope: F.col("state_code").isin(*states), "all": F.lit(True)},
    )
