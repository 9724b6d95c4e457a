"""End-to-end streaming jobs that read from a source and write to an output folder.

Each job blocks until its query is stopped or, with ``drain``, has processed all available data,
then returns the stored result. See ``intake.stream_lines`` for ``source`` and ``kind``.
"""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.sales import ORDER_COLUMNS
from tallymill.sources.lines import read_lines
from tallymill.streaming import archive, error_feed, revenue, running_totals, word_count
from tallymill.streaming.intake import (
    TRIGGER_INTERVAL_SECONDS,
    TriggerConfig,
    stream_lines,
    create_file_stream_reader,
)


def stream_word_counts(
    spark: SparkSession,
    source: str,
    output: str,
    kind: str = "text",
    files_per_batch: int | None = None,
    interval_seconds: float = TRIGGER_INTERVAL_SECONDS,
    drain: bool = False,
) -> DataFrame:
    """Count words per micro-batch of a text stream and return the totals. Writes ``batches``."""
    lines = stream_lines(spark, source, kind, files_per_batch)
    word_count.start_word_count_stream(
        lines, output, TriggerConfig(interval_seconds, drain)
    ).awaitTermination()
    return word_count.read_word_totals(spark, output)


def stream_to_archive(
    spark: SparkSession,
    source: str,
    output: str,
    kind: str = "text",
    files_per_batch: int | None = None,
    interval_seconds: float = TRIGGER_INTERVAL_SECONDS,
    drain: bool = False,
) -> DataFrame:
    """Archive every line of a stream exactly once. Writes ``archive``."""
    lines = stream_lines(spark, source, kind, files_per_batch)
    archive.start_archive(
        lines, output, TriggerConfig(interval_seconds, drain)
    ).awaitTermination()
    return archive.read_archive(spark, output)


def stream_hourly_status(
    spark: SparkSession,
    source: str,
    output: str,
    kind: str = "text",
    files_per_batch: int | None = None,
    interval_seconds: float = TRIGGER_INTERVAL_SECONDS,
    drain: bool = False,
) -> DataFrame:
    """Aggregate a log stream's requests and bytes by hour and status. Writes ``hourly_status``."""
    lines = stream_lines(spark, source, kind, files_per_batch)
    trigger = TriggerConfig(interval_seconds, drain)
    running_totals.start_hourly_status_stream(lines, output, trigger).awaitTermination()
    return running_totals.hourly_status(spark, output)


def stream_user_hits(
    spark: SparkSession,
    source: str,
    accounts: str,
    output: str,
    kind: str = "text",
    files_per_batch: int | None = None,
    interval_seconds: float = TRIGGER_INTERVAL_SECONDS,
    drain: bool = False,
) -> DataFrame:
    """Count logged page requests per user and flag account holders. Writes ``account_hits``."""
    lines = stream_lines(spark, source, kind, files_per_batch)
    trigger = TriggerConfig(interval_seconds, drain)
    account_lines = read_lines(spark, accounts)
    running_totals.start_account_hits_stream(
        lines, account_lines, output, trigger
    ).awaitTermination()
    return running_totals.account_hits(spark, output)


def stream_error_feed(
    spark: SparkSession,
    source: str,
    output: str,
    kind: str = "text",
    files_per_batch: int | None = None,
    interval_seconds: float = TRIGGER_INTERVAL_SECONDS,
    drain: bool = False,
) -> DataFrame:
    """Capture 404 responses and malformed lines with file name and line number. Writes ``feed``."""
    lines = stream_lines(spark, source, kind, files_per_batch)
    trigger = TriggerConfig(interval_seconds, drain)
    error_feed.start_error_feed(lines, output, trigger).awaitTermination()
    return error_feed.read_error_feed(spark, output)


def stream_revenue(
    spark: SparkSession,
    source: str,
    products: str,
    output: str,
    files_per_batch: int | None = None,
    interval_seconds: float = TRIGGER_INTERVAL_SECONDS,
    drain: bool = False,
) -> DataFrame:
    """Deduplicate incoming Parquet orders and aggregate by day and seller. Writes ``revenue``."""
    orders_df = (
        create_file_stream_reader(spark, files_per_batch)
        .schema(ORDER_COLUMNS)
        .parquet(source)
    )
    trigger = TriggerConfig(interval_seconds, drain)
    revenue.start_revenue_stream(
        orders_df, spark.read.parquet(products), output, trigger
    ).awaitTermination()
    return revenue.revenue(spark, output)
