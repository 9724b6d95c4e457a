"""Queries on the ``documents`` table."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.words import count_document_lines
from tallymill.plans import words
from tallymill.sources.tables import read_table
from tallymill.storage import create_scratch_path

IS_CONTENT_WORD_SQL = f"""
    length(word) > 1 AND NOT list_contains(string_split('{words.STOP_WORDS}', ', '), word)
"""


def text_line_count(spark: SparkSession, tables: str) -> DataFrame:
    """Count the lines in each document, including blank lines."""
    documents_df = read_table(spark, tables, "documents")
    return count_document_lines(documents_df, create_scratch_path(spark, "lines"))


TEXT_LINE_COUNT_SQL = r"""
    SELECT doc_id,
           coalesce(len(regexp_extract_all(text, '[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+')), 0) AS n_lines
    FROM documents
"""


def text_vocabulary(spark: SparkSession, tables: str) -> DataFrame:
    """Rank words by frequency within each language, excluding stop words."""
    documents_df = read_table(spark, tables, "documents")
    return words.vocabulary(documents_df, words.get_default_stop_words(spark))


TEXT_VOCABULARY_SQL = rf"""
    SELECT lang, word, count(*) AS n,
           dense_rank() OVER (PARTITION BY lang ORDER BY count(*) DESC) AS word_rank
    FROM (SELECT lang, lower(unnest(regexp_extract_all(text, '\pL+'))) AS word FROM documents)
    WHERE {IS_CONTENT_WORD_SQL}
    GROUP BY lang, word
"""
