"""Individual 2018 reports on the ``fire_calls`` table, each with typed columns.

To run several reports at once or report on another year, use ``plans.fire_calls.year_report``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.plans import fire_calls
from tallymill.queries.fire_calls import CALLS_WITH_TIMESTAMPS_SQL
from tallymill.sources.tables import read_table

YEAR_CALLS_SQL = f"""
    SELECT * REPLACE (nullif(call_type, '') AS call_type, nullif(neighborhood, '') AS neighborhood)
    FROM ({CALLS_WITH_TIMESTAMPS_SQL}) WHERE year(incident_ts) = 2018
"""


def _build_year_report(spark: SparkSession, tables: str, report_name: str) -> DataFrame:
    return fire_calls.year_report(
        read_table(spark, tables, "fire_calls"), reports=[report_name]
    )


def fire_types_in_year(spark: SparkSession, tables: str) -> DataFrame:
    """Return the distinct call types for the year, including null."""
    return _build_year_report(spark, tables, "call_type").select(
        F.col("item").alias("call_type")
    )


FIRE_TYPES_IN_YEAR_SQL = f"SELECT DISTINCT call_type FROM ({YEAR_CALLS_SQL})"


def fire_busiest_months(spark: SparkSession, tables: str) -> DataFrame:
    """Count responses per month, sorted by count descending."""
    return _build_year_report(spark, tables, "month").select(
        F.col("item").cast("int").alias("month"), "n"
    )


FIRE_BUSIEST_MONTHS_SQL = f"""
    SELECT month(incident_ts)::INT AS month, count(*) AS n FROM ({YEAR_CALLS_SQL}) GROUP BY ALL
"""


def fire_busiest_weeks(spark: SparkSession, tables: str) -> DataFrame:
    """Count responses per ISO week, sorted by count descending."""
    return _build_year_report(spark, tables, "week").select(
        F.col("item").cast("int").alias("week"), "n"
    )


FIRE_BUSIEST_WEEKS_SQL = f"""
    SELECT week(incident_ts)::INT AS week, count(*) AS n FROM ({YEAR_CALLS_SQL}) GROUP BY ALL
"""


def fire_busiest_neighborhoods(spark: SparkSession, tables: str) -> DataFrame:
    """Responses per neighbourhood of San Francisco, the busiest first."""
    report_df = _build_year_report(spark, tables, "city_neighborhood")
    return report_df.select(F.col("item").alias("neighborhood"), "n")


FIRE_BUSIEST_NEIGHBORHOODS_SQL = f"""
    SELECT neighborhood, count(*) AS n FROM ({YEAR_CALLS_SQL})
    WHERE city = 'San Francisco' GROUP BY ALL
"""


def fire_slowest_neighborhoods(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the mean response delay per neighborhood, sorted by delay descending."""
    report_df = _build_year_report(spark, tables, "neighborhood_delay")
    return report_df.select(F.col("item").alias("neighborhood"), "avg_delay")


FIRE_SLOWEST_NEIGHBORHOODS_SQL = f"""
    SELECT neighborhood, avg(delay) AS avg_delay FROM ({YEAR_CALLS_SQL}) GROUP BY ALL
"""
