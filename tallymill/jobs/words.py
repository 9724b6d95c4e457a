"""Jobs that compute word and line counts for text corpora."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.numeric import sum_or_zero
from tallymill.plans import words
from tallymill.sources.formats import restore_write_order
from tallymill.sources.lines import read_lines, source_file_name
from tallymill.sources.reports import save_report


def report_top_words(
    spark: SparkSession,
    texts: str,
    stop_words: str,
    output: str,
    k: int = 10,
    characters: str = words.ASCII_LETTERS,
    text_column: str | None = None,
) -> DataFrame:
    """Find the most frequent words in a corpus, given a stop-word file. Writes ``top_words``.

    ``texts`` is read as plain text files, or as a Parquet table if ``text_column`` is set.
    """
    if text_column:
        texts_df = spark.read.parquet(texts).select(text_column)
    else:
        texts_df = read_lines(spark, texts)
    top_words_df = words.top_words(
        texts_df.toDF("text"),
        words.parse_stop_words(read_lines(spark, stop_words)),
        k,
        characters,
    )
    return restore_write_order(save_report(output, "top_words", top_words_df))


def count_file_lines(spark: SparkSession, texts: str, output: str) -> DataFrame:
    """Count the lines in each non-empty text file. Writes ``line_counts`` and ``total``."""
    lines_by_file = spark.read.text(texts).groupBy(
        source_file_name().alias("file_name")
    )
    return _save_line_counts(lines_by_file.agg(F.count("*").alias("n_lines")), output)


def count_document_lines(documents_df: DataFrame, output: str) -> DataFrame:
    """Save per-document line counts as ``line_counts``, and their sum as ``total``."""
    return _save_line_counts(words.line_counts(documents_df), output)


def _save_line_counts(counts_df: DataFrame, output: str) -> DataFrame:
    saved_df = save_report(output, "line_counts", counts_df)
    save_report(output, "total", saved_df.agg(sum_or_zero("n_lines").alias("n_lines")))
    return saved_df
