"""Nine individual traffic reports on the ``access_log`` table, each with typed columns.

To compute several reports in a single pass, use ``plans.access_log.traffic_report``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.text import field
from tallymill.plans import access_log
from tallymill.queries.access_log import LOG_PARSE_SQL
from tallymill.sources.tables import read_table


def _read_parsed_log(spark: SparkSession, tables: str) -> DataFrame:
    return access_log.parse(read_table(spark, tables, "access_log"))


def _build_traffic_report(log_df: DataFrame, report_name: str) -> DataFrame:
    return access_log.traffic_report(log_df, [report_name]).drop("report")


def _select_counts_by_int_key(report_df: DataFrame, key_name: str) -> DataFrame:
    return report_df.select(F.col("item").cast("int").alias(key_name), "n")


def _select_counts_by_day(report_df: DataFrame) -> DataFrame:
    month, day = (field(F.col("item"), "-", index).cast("int") for index in (0, 1))
    return report_df.select(day.alias("day"), month.alias("month"), "n")


def log_protocols(spark: SparkSession, tables: str) -> DataFrame:
    """Return the distinct protocols; an empty protocol indicates malformed lines."""
    return _build_traffic_report(_read_parsed_log(spark, tables), "protocol").select(
        F.col("item").alias("protocol")
    )


LOG_PROTOCOLS_SQL = f"SELECT DISTINCT protocol FROM ({LOG_PARSE_SQL})"


def log_status_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count requests per HTTP status code, sorted by status code."""
    return _select_counts_by_int_key(
        _build_traffic_report(_read_parsed_log(spark, tables), "status"), "status"
    )


LOG_STATUS_COUNTS_SQL = (
    f"SELECT status, count(*) AS n FROM ({LOG_PARSE_SQL}) GROUP BY ALL"
)


def log_method_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count requests per HTTP method, sorted by method."""
    return _build_traffic_report(_read_parsed_log(spark, tables), "method").toDF(
        "method", "n"
    )


LOG_METHOD_COUNTS_SQL = (
    f"SELECT method, count(*) AS n FROM ({LOG_PARSE_SQL}) GROUP BY ALL"
)


def log_top_hosts(spark: SparkSession, tables: str) -> DataFrame:
    """Count requests per host, sorted by count descending."""
    return _build_traffic_report(_read_parsed_log(spark, tables), "host").toDF(
        "host", "n"
    )


LOG_TOP_HOSTS_SQL = f"SELECT host, count(*) AS n FROM ({LOG_PARSE_SQL}) GROUP BY ALL"


def log_hourly_traffic(spark: SparkSession, tables: str) -> DataFrame:
    """Count requests per hour of the day, sorted by count descending."""
    return _select_counts_by_int_key(
        _build_traffic_report(_read_parsed_log(spark, tables), "hour"), "hour"
    )


LOG_HOURLY_TRAFFIC_SQL = f"""
    SELECT hour(ts)::INT AS hour, count(*) AS n FROM ({LOG_PARSE_SQL}) GROUP BY ALL
"""


def log_daily_traffic(spark: SparkSession, tables: str) -> DataFrame:
    """Count requests per day of the year, sorted by count descending."""
    return _select_counts_by_day(
        _build_traffic_report(_read_parsed_log(spark, tables), "day")
    )


LOG_DAILY_TRAFFIC_SQL = f"""
    SELECT day(ts)::INT AS day, month(ts)::INT AS month, count(*) AS n
    FROM ({LOG_PARSE_SQL}) GROUP BY ALL
"""


def log_daily_errors(spark: SparkSession, tables: str) -> DataFrame:
    """Count 404 errors per day of the year, sorted by count descending; omit days with none."""
    # This filter is pushed down to the scan, so most lines skip regex parsing.
    candidates_df = _read_parsed_log(spark, tables).filter(
        F.col("line").contains(str(access_log.NOT_FOUND))
    )
    return _select_counts_by_day(_build_traffic_report(candidates_df, "day_404"))


LOG_DAILY_ERRORS_SQL = f"""
    SELECT day(ts)::INT AS day, month(ts)::INT AS month, count(*) AS n
    FROM ({LOG_PARSE_SQL}) WHERE status = 404 GROUP BY ALL
"""


def log_top_resource(spark: SparkSession, tables: str) -> DataFrame:
    """Return the most requested resource."""
    return access_log.top_resource(_read_parsed_log(spark, tables))


LOG_TOP_RESOURCE_SQL = f"""
    SELECT resource, count(*) AS n FROM ({LOG_PARSE_SQL})
    GROUP BY ALL ORDER BY n DESC, resource LIMIT 1
"""


def log_largest_transfer(spark: SparkSession, tables: str) -> DataFrame:
    """Return the resource and size of the largest response."""
    return access_log.largest_transfer(_read_parsed_log(spark, tables))


LOG_LARGEST_TRANSFER_SQL = f"""
    SELECT resource, size FROM ({LOG_PARSE_SQL})
    WHERE size IS NOT NULL ORDER BY size DESC, resource LIMIT 1
"""
