"""Jobs that process web server access logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.plans import web
from tallymill.sources.formats import TEXT, write_files
from tallymill.sources.lines import read_lines, read_numbered_lines
from tallymill.sources.reports import save_report
from tallymill.storage import scratch_released


def export_addresses(spark: SparkSession, logs: str, output: str) -> DataFrame:
    """Export the client IP address of every request as text files; fails if ``output`` exists.

    Returns the line count ``n`` for each ``ip`` in the written files.
    """
    ips_df = web.with_client_ip(read_lines(spark, logs)).select("ip")
    write_files(ips_df, output, TEXT, mode="errorifexists")
    written_df = read_lines(spark, output)
    return written_df.groupBy(F.col("line").alias("ip")).agg(F.count("*").alias("n"))


@scratch_released()
def report_account_activity(
    spark: SparkSession, logs: str, accounts: str, output: str
) -> DataFrame:
    """Join each user's page request count to their account records. Writes ``activity``."""
    activity_df = web.join_accounts_with_hits(
        read_lines(spark, logs), read_numbered_lines(spark, accounts)
    )
    return save_report(output, "activity", activity_df)


def search_log_files(
    spark: SparkSession, logs: str, output: str, text: str = web.IMAGE_EXTENSION
) -> DataFrame:
    """Find and count the log lines that contain ``text``. Writes ``lines`` and ``total``."""
    return search_log_lines(read_lines(spark, logs), output, text)


def search_log_lines(
    lines_df: DataFrame, output: str, text: str = web.IMAGE_EXTENSION
) -> DataFrame:
    """Save the lines that contain ``text`` as ``lines``, and their count as ``total``."""
    matches_df = save_report(
        output, "lines", web.filter_lines_containing(lines_df, text)
    )
    save_report(output, "total", matches_df.agg(F.count("*").alias("n_lines")))
    return matches_df
