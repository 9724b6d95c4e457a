"""Web traffic analytics over log lines, on their own and joined with accounts.

Fields are split on single spaces and read by position without validation, so malformed lines are
included.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numeric import sum_or_zero
from tallymill.functions.text import field, split_fields
from tallymill.operators.columns import with_computed
from tallymill.operators.joins import lookup_join
from tallymill.operators.sizing import materialize_if_large
from tallymill.plans import accounts

PAGE_EXTENSION = ".html"
IMAGE_EXTENSION = ".jpg"
_USER_FIELD_INDEX = 2


def filter_lines_containing(
    log_lines: DataFrame, substring: str = IMAGE_EXTENSION
) -> DataFrame:
    """Return lines containing ``substring``, using a literal, case-sensitive match."""
    return log_lines.filter(F.col("line").contains(substring))


def tokenize_lines(log_lines: DataFrame) -> DataFrame:
    """Replace ``line`` with its length ``n_chars`` and its ``tokens``, including empty tokens."""
    derived_columns = {
        "n_chars": F.length("line"),
        "tokens": split_fields(F.col("line"), " "),
    }
    return log_lines.withColumns(derived_columns).drop("line")


def with_client_ip(log_lines: DataFrame) -> DataFrame:
    """Add the client ``ip``, extracted from the text before the first space."""
    return log_lines.withColumn("ip", F.substring_index("line", " ", 1))


def parse_visitors(log_lines: DataFrame) -> DataFrame:
    """Replace ``line`` with ``ip`` and ``user_id``; ``user_id`` is null if the field is missing."""
    user_id = field(F.col("line"), " ", _USER_FIELD_INDEX)
    return with_computed(with_client_ip(log_lines), "user_id", user_id).drop("line")


def parse_page_visitors(log_lines: DataFrame) -> DataFrame:
    """Extract ``ip`` and ``user_id`` from each page request."""
    return parse_visitors(filter_lines_containing(log_lines, PAGE_EXTENSION))


def count_hits_per_user(log_lines: DataFrame) -> DataFrame:
    """Count page requests as ``hits`` per ``user_id``."""
    return (
        parse_page_visitors(log_lines)
        .groupBy("user_id")
        .agg(F.count("*").alias("hits"))
    )


def sort_users_by_hits(log_lines: DataFrame) -> DataFrame:
    """Return the output of ``count_hits_per_user`` sorted by descending ``hits``."""
    return count_hits_per_user(log_lines).orderBy(F.desc("hits"), "user_id")


def count_requests_by_user_and_ip(log_lines: DataFrame) -> DataFrame:
    """Count ``requests`` of all types per ``user_id`` and ``ip``."""
    return (
        parse_visitors(log_lines)
        .groupBy("user_id", "ip")
        .agg(F.count("*").alias("requests"))
    )


def collect_ips_by_user(log_lines: DataFrame) -> DataFrame:
    """Collect each user's sorted ``ips`` and their ``requests`` counts into parallel arrays.

    Requests are pre-aggregated, so each IP appears once, but a user's distinct IPs must fit in a
    single row. ``count_requests_by_user_and_ip`` has no such limit.
    """
    ip_counts = F.sort_array(F.collect_list(F.struct("ip", "requests")))
    return (
        count_requests_by_user_and_ip(log_lines)
        .groupBy("user_id")
        .agg(ip_counts.alias("counted"))
        .select("user_id", F.col("counted.ip").alias("ips"), "counted.requests")
    )


def get_distinct_users(log_lines: DataFrame, account_lines: DataFrame) -> DataFrame:
    """Return the distinct non-empty ``user_id`` values found in either the logs or the accounts."""
    user_ids = (
        parse_visitors(log_lines)
        .select("user_id")
        .unionByName(accounts.user_ids(account_lines))
    )
    return user_ids.filter(F.col("user_id") != "").distinct()


def join_accounts_with_hits(
    log_lines: DataFrame, account_lines: DataFrame
) -> DataFrame:
    """Inner join accounts with page ``hits`` per user, keeping the source file and line number."""
    account_records = accounts.parse(account_lines).select(
        "file_name",
        "line_no",
        "user_id",
        "first_name",
        "last_name",
        "street",
        "postcode",
    )
    return lookup_join(
        account_records, count_hits_per_user(log_lines), ["user_id"], "inner"
    )


def aggregate_traffic_by_postcode(
    log_lines: DataFrame, account_lines: DataFrame
) -> DataFrame:
    """Count account holders, holders with page requests, and total page requests per postcode.

    A user with accounts in multiple postcodes is counted in full in each.
    """
    account_holders = materialize_if_large(
        accounts.parse(account_lines)
        .filter(F.col("postcode").isNotNull())
        .select("user_id", "postcode")
        .distinct()
    )
    return (
        lookup_join(account_holders, count_hits_per_user(log_lines), ["user_id"])
        .groupBy("postcode")
        .agg(
            F.count("*").alias("n_holders"),
            F.count("hits").alias("n_active"),
            sum_or_zero("hits").alias("hits"),
        )
    )
