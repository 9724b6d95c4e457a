"""Archive a stream of lines with exactly-once semantics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallymill.sources.formats import read_parquet_or_empty
from tallymill.sources.lines import NUMBERED_LINE_COLUMNS
from tallymill.storage import join_path
from tallymill.streaming.intake import TriggerConfig, numbered, start_append_sink


def start_archive(
    lines: DataFrame, output: str, trigger: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Append each micro-batch to a Parquet archive, with file names and line numbers."""
    return start_append_sink(lines, numbered, output, "archive", trigger)


def read_archive(spark: SparkSession, output: str) -> DataFrame:
    """Read the archive. ``file_name`` and ``line_no`` are null for lines from a socket source."""
    return read_parquet_or_empty(
        spark, join_path(output, "archive"), NUMBERED_LINE_COLUMNS
    ).drop("batch_id")
