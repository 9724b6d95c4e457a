"""Jobs for candy tallies in CSV files with headers. Set ``multiline`` if values contain newlines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans import candy
from tallymill.sources import catalog
from tallymill.sources.formats import (
    CSV,
    apply_schema_by_position,
    restore_write_order,
    read_csv_preserving_strings,
)
from tallymill.sources.reports import save_report

_TABLE_TOTALS_SQL = """
    SELECT table_kind, state_code, color, count(*) AS n_rows, sum(candy_count) AS total
    FROM (SELECT 'managed' AS table_kind, * FROM IDENTIFIER(:managed)
          UNION ALL
          SELECT 'external', * FROM IDENTIFIER(:external))
    GROUP BY table_kind, state_code, color
"""


def count_candy(
    spark: SparkSession,
    tallies: str,
    output: str,
    state: str = candy.DEFAULT_STATE,
    multiline: bool = False,
) -> DataFrame:
    """Count records by state and colour. Writes ``counts`` and ``counts_groups``."""
    return _write_report(
        output, "counts", candy.count_records(_read(spark, tallies, multiline), state)
    )


def describe_candy(
    spark: SparkSession,
    tallies: str,
    output: str,
    states: Sequence[str] = candy.LISTED_STATES,
    multiline: bool = False,
) -> DataFrame:
    """Compute statistics by state and colour. Writes ``statistics`` and ``statistics_groups``."""
    stats_df = candy.compute_count_statistics(_read(spark, tallies, multiline), states)
    return _write_report(output, "statistics", stats_df)


def build_candy_catalog(
    spark: SparkSession,
    tallies: str,
    output: str,
    database: str = "candy",
    multiline: bool = False,
) -> DataFrame:
    """Rebuild a database with managed and external tables of the tallies, and query both.

    ``managed_tallies`` is a Parquet copy under ``output``, deleted when the table is dropped.
    ``external_tallies`` reads the CSV files in place and never deletes them.
    """
    managed_table = f"{database}.managed_tallies"
    external_table = f"{database}.external_tallies"
    csv_format = CSV.having(multiLine=multiline)
    catalog.rebuild_database(spark, database, output)
    catalog.create_table(spark, managed_table, candy.COLUMNS)
    catalog.load_files(spark, managed_table, tallies, csv_format)
    catalog.register_external_table(
        spark, external_table, candy.COLUMNS, csv_format, tallies
    )
    tables = {
        "managed": catalog.identifier(managed_table),
        "external": catalog.identifier(external_table),
    }
    return spark.sql(_TABLE_TOTALS_SQL, tables)


def _read(spark: SparkSession, tallies: str, multiline: bool) -> DataFrame:
    raw_df = read_csv_preserving_strings(spark, tallies, candy.COLUMNS, multiline)
    return apply_schema_by_position(raw_df, candy.COLUMNS)


def _write_report(output: str, name: str, report_df: DataFrame) -> DataFrame:
    saved_df = save_report(output, name, report_df)
    save_report(output, f"{name}_groups", candy.count_groups_per_scope(saved_df))
    return restore_write_order(saved_df)
