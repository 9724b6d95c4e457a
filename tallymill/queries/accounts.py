"""Queries on the ``account_lines`` table."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans import accounts
from tallymill.sources.tables import read_table

ACCOUNT_FIELDS_SQL = """
    SELECT file_name, line_no, line, string_split(line, ',') AS account, account[1] AS user_id,
           account[4] AS first_name, account[5] AS last_name, account[6] AS street,
           account[9] AS postcode
    FROM account_lines
"""


def account_records_by_postcode(spark: SparkSession, tables: str) -> DataFrame:
    """Return the full account records, keyed by postcode."""
    return accounts.keyed_by_postcode(read_table(spark, tables, "account_lines"))


ACCOUNT_RECORDS_BY_POSTCODE_SQL = f"""
    SELECT file_name, line_no, postcode, user_id, last_name, street, account
    FROM ({ACCOUNT_FIELDS_SQL})
"""


def account_name_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count accounts by postcode and account holder name."""
    return accounts.count_names_by_postcode(read_table(spark, tables, "account_lines"))


ACCOUNT_NAME_COUNTS_SQL = f"""
    SELECT postcode, last_name || ',' || first_name AS name, count(*) AS n
    FROM ({ACCOUNT_FIELDS_SQL}) WHERE postcode IS NOT NULL GROUP BY ALL
"""


def account_names_by_postcode(spark: SparkSession, tables: str) -> DataFrame:
    """Collect account holder names into a sorted array per postcode."""
    return accounts.collect_names_by_postcode(
        read_table(spark, tables, "account_lines")
    )


ACCOUNT_NAMES_BY_POSTCODE_SQL = f"""
    SELECT postcode, list_sort(list(last_name || ',' || first_name)) AS names
    FROM ({ACCOUNT_FIELDS_SQL}) WHERE postcode IS NOT NULL GROUP BY postcode
"""
