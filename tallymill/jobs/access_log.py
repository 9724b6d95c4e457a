"""Jobs for web server logs in Common Log Format."""

import hashlib
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.plans import access_log, visits
from tallymill.sources.formats import (
    restore_write_order,
    read_parquet_or_empty,
    write_parquet,
)
from tallymill.sources.lines import (
    NUMBERED_LINE_COLUMNS,
    read_lines,
    read_numbered_lines,
)
from tallymill.sources.reports import save_report
from tallymill.storage import join_path, qualify_path, scratch_released


@scratch_released()
def report_traffic(
    spark: SparkSession,
    logs: str,
    output: str,
    reports: Sequence[str] = access_log.REPORTS,
    separate_years: bool = False,
    all_by_count: bool = False,
) -> DataFrame:
    """Compute up to nine traffic reports from raw log files. Writes ``traffic``."""
    log_df = access_log.parse(read_lines(spark, logs))
    traffic_df = access_log.traffic_report(
        log_df, reports, separate_years=separate_years, all_by_count=all_by_count
    )
    return restore_write_order(save_report(output, "traffic", traffic_df))


@scratch_released()
def report_visits(
    spark: SparkSession,
    logs: str,
    output: str,
    max_gap_seconds: int = visits.MAX_GAP_SECONDS,
) -> DataFrame:
    """Sessionize raw logs by visitor using an inactivity timeout. Writes ``visits``."""

    def parse(lines_df: DataFrame) -> DataFrame:
        return access_log.parse(lines_df).drop(
            "line", "ident", "method", "protocol", "status"
        )

    log_df = read_numbered_lines(spark, logs, parse)
    return save_report(output, "visits", visits.visits(log_df, max_gap_seconds))


@scratch_released()
def load_log_files(
    spark: SparkSession, logs: str, output: str, delivery: str | None = None
) -> DataFrame:
    """Load raw logs into a typed, month-partitioned table and a quarantine table under ``log``.

    Reloading a ``delivery`` overwrites only that batch. Its default name is derived from ``logs``.
    """
    delivery = (
        delivery or hashlib.sha256(qualify_path(spark, logs).encode()).hexdigest()[:16]
    )
    return load_log_lines(read_numbered_lines(spark, logs), output, delivery)


def load_log_lines(
    lines_df: DataFrame, output: str, delivery: str = "all"
) -> DataFrame:
    """Route a batch of numbered lines to the ``requests`` and ``quarantine`` tables.

    Both tables are partitions of a single write, so each line is parsed once and goes to exactly
    one table, and a rerun overwrites both together. Overwriting by month would be unsafe because
    late-arriving lines cross month boundaries. Logs are roughly time-ordered, so each task writes
    to few month partitions and no shuffle is needed.

    Returns the batch's written line count ``n`` per ``file_name`` and ``outcome``. Read the tables
    with ``read_loaded_requests`` and ``read_quarantined_lines``.
    """
    if not re.fullmatch(r"[\w.-]+", delivery, re.ASCII):
        raise ValueError(
            f"Name a delivery with letters, digits, dots and dashes, not {delivery!r}."
        )
    is_loaded = F.col("outcome") == "loaded"
    classified_df = access_log.parse(lines_df).withColumn(
        "outcome", access_log.outcome()
    )
    routed_df = classified_df.withColumns(
        {
            "line": F.when(~is_loaded, F.col("line")),
            "table": F.when(is_loaded, "requests").otherwise("quarantine"),
            "year": F.when(is_loaded, F.year("ts")),
            "month": F.when(is_loaded, F.month("ts")),
        }
    )
    saved_df = write_parquet(
        routed_df,
        join_path(output, "log", f"delivery={delivery}"),
        ["table", "year", "month"],
    )
    return saved_df.groupBy("file_name", "outcome").agg(F.count("*").alias("n"))


def read_loaded_requests(spark: SparkSession, output: str) -> DataFrame:
    """Read the typed requests from all batches, partitioned by ``year`` and ``month``."""
    requests_df = _read_log_table(spark, output, "requests")
    return requests_df.select(
        "file_name", "line_no", *access_log.FIELDS, "year", "month"
    )


def read_quarantined_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read the raw quarantined lines from all batches, with the rejection reason in ``outcome``."""
    quarantined_df = _read_log_table(spark, output, "quarantine")
    return quarantined_df.select("file_name", "line_no", "line", "outcome")


def _read_log_table(spark: SparkSession, output: str, table: str) -> DataFrame:
    schema = f"""
        {NUMBERED_LINE_COLUMNS}, {access_log.COLUMNS}, outcome STRING,
        delivery STRING, table STRING, year INT, month INT
    """
    return read_parquet_or_empty(spark, join_path(output, "log"), schema).filter(
        F.col("table") == table
    )
