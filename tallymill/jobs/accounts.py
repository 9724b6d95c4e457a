"""Jobs that maintain the current web accounts table and its version history."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans import account_history, accounts
from tallymill.session import run_concurrently
from tallymill.sources.keyed_table import KeyedTable
from tallymill.sources.lines import NUMBERED_LINE_COLUMNS, read_numbered_lines
from tallymill.sources.reports import save_report
from tallymill.storage import join_path, scratch_released


@scratch_released()
def merge_account_files(spark: SparkSession, delivery: str, output: str) -> DataFrame:
    """Upsert account files into the current accounts. Updates ``accounts`` and ``rejected``."""
    return upsert_account_lines(read_numbered_lines(spark, delivery), output)


def upsert_account_lines(lines_df: DataFrame, output: str) -> DataFrame:
    """Upsert numbered account lines into the accounts table and return the updated table.

    The latest record per user id is kept, ordered by file name and line number, so merges are
    idempotent and order-independent. Incomplete lines are deduplicated and stored unchanged;
    read them with ``read_rejected_lines``.
    """
    spark = lines_df.sparkSession
    records_df = accounts.parse(lines_df.filter(accounts.is_complete())).select(
        *accounts.FIELDS, "file_name", "line_no"
    )
    incomplete_df = lines_df.filter(~accounts.is_complete()).select(
        "file_name", "line_no", "line"
    )
    account_table = _account_table(spark, output)
    rejected_table = _line_table(spark, output, "rejected")
    run_concurrently(
        spark,
        [
            lambda: account_table.merge(records_df),
            lambda: rejected_table.merge(incomplete_df),
        ],
    )
    return account_table.read()


@scratch_released()
def record_account_history(
    spark: SparkSession, delivery: str, output: str
) -> DataFrame:
    """Add account files to the version history. Updates ``history`` and ``rejected``."""
    return extend_history(read_numbered_lines(spark, delivery), output)


def extend_history(lines_df: DataFrame, output: str) -> DataFrame:
    """Add numbered account lines to the ``history`` table and return the updated history.

    Complete lines are deduplicated into ``accepted`` and the history is rebuilt from that table,
    so files can safely arrive late, out of order or more than once.
    """
    spark = lines_df.sparkSession
    lines_df = lines_df.select("file_name", "line_no", "line")
    accepted_table, rejected_table = (
        _line_table(spark, output, name) for name in ("accepted", "rejected")
    )
    complete_df = lines_df.filter(accounts.is_complete())
    incomplete_df = lines_df.filter(~accounts.is_complete())
    run_concurrently(
        spark,
        [
            lambda: accepted_table.merge(complete_df),
            lambda: rejected_table.merge(incomplete_df),
        ],
    )
    return save_report(
        output, "history", account_history.build_versions(accepted_table.read())
    )


def read_current_accounts(spark: SparkSession, output: str) -> DataFrame:
    """Read the current accounts table under ``output``."""
    return _account_table(spark, output).read()


def read_rejected_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read the lines rejected by merges into ``output``."""
    return _line_table(spark, output, "rejected").read()


def _account_table(spark: SparkSession, output: str) -> KeyedTable:
    columns_ddl = ", ".join(
        f"{name} STRING" for name in (*accounts.FIELDS, "file_name")
    )
    return KeyedTable(
        spark,
        join_path(output, "accounts"),
        f"{columns_ddl}, line_no BIGINT",
        accounts.current_records,
    )


def _line_table(spark: SparkSession, output: str, name: str) -> KeyedTable:
    return KeyedTable(
        spark, join_path(output, name), NUMBERED_LINE_COLUMNS, DataFrame.distinct
    )
