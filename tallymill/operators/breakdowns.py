"""Compute multiple group-by reports in a single pass."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Breakdown(NamedTuple):
    """A report definition with a grouping expression ``item`` and an optional filter ``only``."""

    item: Column
    only: Column | None = None


def aggregate_breakdowns(
    df: DataFrame, reports: Mapping[str, Breakdown], *measures: Column
) -> DataFrame:
    """Aggregate ``measures`` by ``report`` name and ``item``, with ``item`` cast to string.

    All reports share one scan and one shuffle, with partial aggregation before the shuffle.
    """
    report_structs = [
        F.struct(
            F.lit(name).alias("report"),
            report.item.cast("string").alias("item"),
            (F.lit(True) if report.only is None else report.only).alias("_counts"),
        )
        for name, report in reports.items()
    ]
    return (
        df.select("*", F.inline(F.array(*report_structs)))
        .filter("_counts")
        .groupBy("report", "item")
        .agg(*measures)
    )


def label_rows(
    df: DataFrame, label_col: str, labels: Mapping[str, Column]
) -> DataFrame:
    """Emit each row once per matching label, with the label in a leading ``label_col`` column.

    Equivalent to a union of several filters on ``df``, without recomputing it for each filter.
    """
    matched_labels = F.array(
        *(F.when(condition, label) for label, condition in labels.items())
    )
    return df.select(F.explode(matched_labels).alias(label_col), "*").filter(
        F.col(label_col).isNotNull()
    )
