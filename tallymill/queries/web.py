"""Queries on ``access_log`` parsed by field position, alone or combined with ``account_lines``."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.web import search_log_lines
from tallymill.plans import web
from tallymill.queries.accounts import ACCOUNT_FIELDS_SQL
from tallymill.sources.tables import read_table
from tallymill.storage import create_scratch_path

VISITS_SQL = """
    SELECT *, string_split(line, ' ')[1] AS ip, string_split(line, ' ')[3] AS user_id
    FROM access_log
"""


def _read_log_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "access_log")


def _read_account_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "account_lines")


def web_asset_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Return the log lines that reference a JPEG image."""
    return search_log_lines(
        _read_log_lines(spark, tables), create_scratch_path(spark, "images")
    )


WEB_ASSET_REQUESTS_SQL = "SELECT * FROM access_log WHERE contains(line, '.jpg')"


def web_line_shape(spark: SparkSession, tables: str) -> DataFrame:
    """Return the length and space-separated tokens of each log line."""
    return web.tokenize_lines(_read_log_lines(spark, tables))


WEB_LINE_SHAPE_SQL = """
    SELECT file_name, line_no, length(line)::INT AS n_chars, string_split(line, ' ') AS tokens
    FROM access_log
"""


def web_html_visitors(spark: SparkSession, tables: str) -> DataFrame:
    """Return the IP address and user ID of each HTML page request."""
    return web.parse_page_visitors(_read_log_lines(spark, tables))


WEB_HTML_VISITORS_SQL = f"""
    SELECT file_name, line_no, ip, user_id FROM ({VISITS_SQL}) WHERE contains(line, '.html')
"""


def web_user_hits(spark: SparkSession, tables: str) -> DataFrame:
    """Count page requests per user, sorted by count descending."""
    return web.sort_users_by_hits(_read_log_lines(spark, tables))


WEB_USER_HITS_SQL = (
    f"SELECT user_id, count(*) AS hits FROM ({WEB_HTML_VISITORS_SQL}) GROUP BY 1"
)


def web_user_ip_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count requests by user and IP address."""
    return web.count_requests_by_user_and_ip(_read_log_lines(spark, tables))


WEB_USER_IP_COUNTS_SQL = f"""
    SELECT user_id, ip, count(*) AS requests FROM ({VISITS_SQL}) GROUP BY ALL
"""


def web_user_ips(spark: SparkSession, tables: str) -> DataFrame:
    """Collect each user's IPs into a sorted array, with a parallel array of request counts."""
    return web.collect_ips_by_user(_read_log_lines(spark, tables))


WEB_USER_IPS_SQL = f"""
    SELECT user_id, list(ip ORDER BY ip) AS ips, list(requests ORDER BY ip) AS requests
    FROM ({WEB_USER_IP_COUNTS_SQL}) GROUP BY user_id
"""


def web_known_users(spark: SparkSession, tables: str) -> DataFrame:
    """Return the distinct user IDs found in either the logs or the accounts."""
    return web.get_distinct_users(
        _read_log_lines(spark, tables), _read_account_lines(spark, tables)
    )


WEB_KNOWN_USERS_SQL = f"""
    SELECT user_id FROM ({VISITS_SQL}) WHERE user_id <> ''
    UNION
    SELECT user_id FROM ({ACCOUNT_FIELDS_SQL}) WHERE user_id <> ''
"""


def web_postcode_traffic(spark: SparkSession, tables: str) -> DataFrame:
    """Count account holders, active account holders and page requests per postcode."""
    return web.aggregate_traffic_by_postcode(
        _read_log_lines(spark, tables), _read_account_lines(spark, tables)
    )


WEB_POSTCODE_TRAFFIC_SQL = f"""
    SELECT postcode, count(*) AS n_holders, count(hits) AS n_active,
           coalesce(sum(hits), 0)::BIGINT AS hits
    FROM (SELECT DISTINCT user_id, postcode FROM ({ACCOUNT_FIELDS_SQL}) WHERE postcode IS NOT NULL)
    LEFT JOIN ({WEB_USER_HITS_SQL}) USING (user_id)
    GROUP BY postcode
"""
