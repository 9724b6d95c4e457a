"""Queries on the ``access_log`` table, parsed as Common Log Format."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.access_log import load_log_lines
from tallymill.plans import access_log
from tallymill.sources.tables import read_table
from tallymill.storage import create_scratch_path

PREVIEW_LINES = 5


def _read_parsed_log(spark: SparkSession, tables: str) -> DataFrame:
    return access_log.parse(read_table(spark, tables, "access_log"))


def log_preview(spark: SparkSession, tables: str) -> DataFrame:
    """Return five arbitrary log lines as a preview."""
    return read_table(spark, tables, "access_log").limit(PREVIEW_LINES)


def log_parse(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each log line into nine typed columns, keeping malformed lines."""
    return _read_parsed_log(spark, tables).select(
        "file_name", "line_no", *access_log.FIELDS
    )


LOG_PARSE_SQL = rf"""
    SELECT file_name, line_no, m.host, m.ident, m.user_id,
           CASE WHEN length(m.ts) = 20 THEN try_strptime(m.ts, '%d/%b/%Y:%H:%M:%S') END AS ts,
           m.method, m.resource, m.protocol,
           try_cast(regexp_extract(m.status, '^[+-]?\d+$') AS INT) AS status,
           try_cast(regexp_extract(m.size, '^[+-]?\d+$') AS BIGINT) AS size
    FROM (SELECT *, regexp_extract(line, '{access_log.REQUEST_PATTERN}',
                                   {list(access_log.FIELDS)}) AS m
          FROM access_log)
"""


def log_daily_health(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate requests, distinct hosts, bytes and 404 errors per calendar day."""
    return access_log.daily_health(_read_parsed_log(spark, tables))


LOG_DAILY_HEALTH_SQL = f"""
    SELECT ts::DATE AS log_date, count(*) AS requests, count(DISTINCT host) AS hosts,
           coalesce(sum(size), 0)::BIGINT AS bytes,
           count(*) FILTER (status = 404) AS not_found,
           not_found / requests AS not_found_share
    FROM ({LOG_PARSE_SQL}) WHERE ts IS NOT NULL GROUP BY 1
"""


def log_resource_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """Rank all resources by total bytes transferred."""
    return access_log.resource_bytes(_read_parsed_log(spark, tables))


LOG_RESOURCE_BYTES_SQL = f"""
    SELECT *, dense_rank() OVER (ORDER BY bytes DESC) AS bytes_rank
    FROM (SELECT resource, count(*) AS requests, coalesce(sum(size), 0)::BIGINT AS bytes,
                 max(size) AS max_size
          FROM ({LOG_PARSE_SQL}) WHERE host <> '' GROUP BY resource)
"""


def log_frequent_resources_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Return approximate counts for resources with roughly 0.2% or more of all requests."""
    return access_log.frequent_resources(_read_parsed_log(spark, tables))


def log_validated_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load valid log lines into a table partitioned by month and quarantine the rest.

    Returns line counts per file and outcome.
    """
    lines = read_table(spark, tables, "access_log")
    return load_log_lines(lines, create_scratch_path(spark, "log"))


LOG_VALIDATED_LOAD_SQL = f"""
    SELECT file_name,
           CASE WHEN host = '' THEN 'no_match' WHEN ts IS NULL THEN 'bad_time'
                WHEN status IS NULL THEN 'bad_status' ELSE 'loaded' END AS outcome,
           count(*) AS n
    FROM ({LOG_PARSE_SQL}) GROUP BY ALL
"""
