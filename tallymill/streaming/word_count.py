"""Stateless streaming word counts per micro-batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallymill.plans import words
from tallymill.sources.formats import read_parquet_or_empty
from tallymill.storage import join_path
from tallymill.streaming.intake import TriggerConfig, start_append_sink


def start_word_count_stream(
    lines: DataFrame, output: str, trigger: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Start a stream that writes each micro-batch's case-sensitive word counts under its batch id.

    Each micro-batch is counted independently, so the query is stateless.
    """
    count_words = partial(words.count_words, characters=words.WORD_CHARACTERS)
    text_df = lines.select(F.col("line").alias("text"))
    return start_append_sink(text_df, count_words, output, "batches", trigger)


def read_batch_counts(spark: SparkSession, output: str) -> DataFrame:
    """Read the stored count ``n`` for each ``word`` and ``batch_id``."""
    return read_parquet_or_empty(
        spark, join_path(output, "batches"), "word STRING, n BIGINT, batch_id BIGINT"
    )


def read_word_totals(spark: SparkSession, output: str) -> DataFrame:
    """Return the total count of each word across all stored batches."""
    return read_batch_counts(spark, output).groupBy("word").agg(F.sum("n").alias("n"))
