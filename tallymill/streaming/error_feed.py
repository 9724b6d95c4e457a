"""A streaming feed of access log errors: 404 responses and malformed lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallymill.plans import access_log
from tallymill.sources.formats import read_parquet_or_empty
from tallymill.storage import join_path
from tallymill.streaming.intake import TriggerConfig, numbered, start_append_sink

_COLUMNS = "file_name STRING, line_no BIGINT, problem STRING, line STRING"


def start_error_feed(
    lines: DataFrame, output: str, trigger: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Append each micro-batch's error lines to the feed, with file names and line numbers."""
    return start_append_sink(lines, _filter_error_lines, output, "feed", trigger)


def read_error_feed(spark: SparkSession, output: str) -> DataFrame:
    """Read the error lines written so far. ``problem`` is ``not_found`` or ``no_match``."""
    return read_parquet_or_empty(spark, join_path(output, "feed"), _COLUMNS).drop(
        "batch_id"
    )


def _filter_error_lines(batch: DataFrame) -> DataFrame:
    return numbered(batch, _classify_lines).filter(F.col("problem").isNotNull())


def _classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``problem`` and null out ``line`` on non-error rows, which only matter for numbering."""
    labeled_df = access_log.parse(lines).select(
        *lines.columns, access_log.problem().alias("problem")
    )
    return labeled_df.withColumn(
        "line", F.when(F.col("problem").isNotNull(), F.col("line"))
    )
