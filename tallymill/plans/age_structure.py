"""Resident age statistics at neighbourhood, district and city level."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.plans.census import AREA_KEYS, COUNT_COLUMNS

LEVELS = ("neighborhood", "district", "city")

_AREA_LEVEL_KEYS = ("area_level", *AREA_KEYS)


def age_structure(census_df: DataFrame) -> DataFrame:
    """Compute the four counts, ``mean_age`` and ``median_age`` per ``area_level`` and area.

    Only each neighbourhood's latest ``extract_month`` is used. A row is weighted by the sum of its
    counts, or by zero if that sum is negative or its age is null. The median is the lowest age at
    which the cumulative weight reaches half of the total.

    Rows are pre-aggregated by area, month and age, and all windows run over those aggregates.
    """
    sum_exprs = [F.sum(name).alias(name) for name in (*COUNT_COLUMNS, "people")]
    headcount = F.greatest(
        sum(F.col(name).cast("long") for name in COUNT_COLUMNS), F.lit(0)
    )
    recency_window = Window.partitionBy(*AREA_KEYS).orderBy(F.desc("extract_month"))
    latest_df = (
        census_df.withColumn(
            "people", F.when(F.col("age").isNotNull(), headcount).otherwise(0)
        )
        .groupBy(*AREA_KEYS, "extract_month", "age")
        .agg(*sum_exprs)
        .withColumn("recency", F.rank().over(recency_window))
        .filter(F.col("recency") == 1)
    )
    level = F.col("area_level")
    area_columns = {
        "district": F.when(level != "city", F.col("district")),
        "neighborhood": F.when(level == "neighborhood", F.col("neighborhood")),
    }
    age_counts_df = (
        latest_df.withColumn("area_level", F.explode(F.lit(list(LEVELS))))
        .withColumns(area_columns)
        .groupBy(*_AREA_LEVEL_KEYS, "age")
        .agg(*sum_exprs)
    )
    window = Window.partitionBy(*_AREA_LEVEL_KEYS)
    people = F.col("people")
    reaches_median = 2 * F.sum(people).over(window.orderBy("age")) >= F.sum(
        people
    ).over(window)
    weighted_age_sum = F.sum(F.col("age").cast("double") * people)
    return (
        age_counts_df.withColumn(
            "upper_age", F.when(reaches_median & (people > 0), F.col("age"))
        )
        .groupBy(*_AREA_LEVEL_KEYS)
        .agg(
            *sum_exprs,
            F.try_divide(weighted_age_sum, F.sum(people)).alias("mean_age"),
            F.min("upper_age").alias("median_age"),
        )
        .drop("people")
    )


def filter_district_neighborhoods(
    age_stats_df: DataFrame, districts: Sequence[str]
) -> DataFrame:
    """Filter an ``age_structure`` result to the neighbourhood-level rows of ``districts``."""
    in_districts = F.col("district").isin(*districts)
    return age_stats_df.filter((F.col("area_level") == "neighborhood") & in_districts)
