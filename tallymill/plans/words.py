"""Word frequencies and line counts for a text corpus."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.text import split_fields, line_count, extract_char_runs
from tallymill.operators.ranking import dense_ranks_in_large_groups

# Regex character classes used for tokenization.
ASCII_LETTERS = "A-Za-z"
ALL_LETTERS = r"\p{L}"
WORD_CHARACTERS = "A-Za-z0-9_"

# Default stop words, in the same comma-separated format as a stop-word file.
STOP_WORDS = (
    "an, and, as, at, be, by, for, in, is, it, of, on, that, the, to, was, with"
)


def parse_stop_words(lines: DataFrame) -> DataFrame:
    """Explode comma-separated lines into one ``word`` per row, with spaces removed."""
    return lines.select(
        F.explode(split_fields(F.replace("line", F.lit(" ")), ",")).alias("word")
    )


def get_default_stop_words(spark: SparkSession) -> DataFrame:
    """Return ``STOP_WORDS`` as a DataFrame."""
    return parse_stop_words(spark.sql("SELECT :words AS line", {"words": STOP_WORDS}))


def count_words(
    texts: DataFrame, characters: str, by: Sequence[str] = (), lower_case: bool = False
) -> DataFrame:
    """Count occurrences of each ``word`` as ``n``, grouped by the ``by`` columns.

    A word is a maximal run of ``characters`` in ``text``. Lowercasing is applied after an initial
    aggregation, so it runs once per distinct spelling rather than once per occurrence.
    """
    words = texts.select(
        *by, F.explode(extract_char_runs(F.col("text"), characters)).alias("word")
    )
    counts = words.groupBy(*by, "word").agg(F.count("*").alias("n"))
    if not lower_case:
        return counts
    lowercase_word = _lower_case(F.col("word"), characters).alias("word")
    return counts.groupBy(*by, lowercase_word).agg(F.sum("n").alias("n"))


def top_words(
    texts: DataFrame,
    stop_words: DataFrame,
    k: int = 10,
    characters: str = ASCII_LETTERS,
) -> DataFrame:
    """Return the ``k`` most frequent lowercased words, excluding stop words and single letters."""
    counts = _filter_content_words(
        count_words(texts, characters, lower_case=True), stop_words
    )
    return counts.orderBy(F.desc("n"), "word").limit(k)


def vocabulary(texts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return each content word's count and dense ``word_rank`` per ``lang``, preserving accents."""
    counts = _filter_content_words(
        count_words(texts, ALL_LETTERS, ["lang"], lower_case=True), stop_words
    )
    ranked = dense_ranks_in_large_groups(counts, ["lang"], "n")
    return ranked.select("lang", "word", "n", F.col("rank_desc").alias("word_rank"))


def line_counts(documents: DataFrame) -> DataFrame:
    """Count the lines in ``text`` as ``n_lines`` for each ``doc_id``."""
    return documents.select("doc_id", line_count(F.col("text")).alias("n_lines"))


def _lower_case(word: Column, characters: str) -> Column:
    # Avoid Spark's lower() for ASCII: it takes seconds per executor to initialize Unicode tables.
    if characters == ASCII_LETTERS:
        return F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return F.lower(word)


def _filter_content_words(counts: DataFrame, stop_words: DataFrame) -> DataFrame:
    return counts.filter(F.length("word") > 1).join(stop_words, "word", "left_anti")
