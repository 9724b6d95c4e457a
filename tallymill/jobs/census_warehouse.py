"""Build a census warehouse in stages, each stored as a table that can be queried with SQL."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.plans import census
from tallymill.sources import catalog
from tallymill.sources.formats import CSV
from tallymill.sources.lines import read_numbered_lines
from tallymill.storage import scratch_released

_TEXT_TABLE_FORMAT = CSV.having(sep=";", header=False)

_DISTRICT_TOTALS_SQL = """
    SELECT district, neighborhood,
           sum(CAST(native_men AS INT)) AS native_men,
           sum(CAST(native_women AS INT)) AS native_women,
           sum(CAST(foreign_men AS INT)) AS foreign_men,
           sum(CAST(foreign_women AS INT)) AS foreign_women
    FROM {table}
    WHERE district IN ({markers})
    GROUP BY district, neighborhood
"""


@scratch_released()
def build_census_warehouse(
    spark: SparkSession,
    extracts: str,
    output: str,
    database: str = "census_warehouse",
    districts: Sequence[str] = census.SELECTED_DISTRICTS,
) -> DataFrame:
    """Load raw census files into a new four-table database and query totals for ``districts``.

    * ``raw_text``: unmodified source fields, excluding header rows.
    * ``clean_text``: trimmed names, with blank or non-numeric counts set to zero.
    * ``residents``: a typed Parquet copy of ``clean_text``.
    * ``residents_by_area``: ``residents`` partitioned by district and neighbourhood.

    Any database from a previous run is dropped. The source files are left in place.
    """
    raw_table = f"{database}.raw_text"
    clean_table = f"{database}.clean_text"
    residents_table = f"{database}.residents"
    partitioned_table = f"{database}.residents_by_area"

    def read_table(table: str) -> DataFrame:
        return spark.table(catalog.identifier(table))

    catalog.rebuild_database(spark, database, output)
    catalog.create_table(spark, raw_table, census.RAW_COLUMNS, _TEXT_TABLE_FORMAT)
    raw_df = census.filter_data_rows(
        read_numbered_lines(spark, extracts, census.raw_fields)
    )
    catalog.append_rows(raw_df, raw_table)

    trimmed_df = read_table(raw_table).withColumns(
        {name: F.trim(name) for name in census.AREA_KEYS}
    )
    catalog.save_table(trimmed_df, clean_table, _TEXT_TABLE_FORMAT)
    int_counts_df = census.cast_fields(
        read_table(clean_table), dict.fromkeys(census.COUNT_COLUMNS, "int")
    )
    zero_filled_df = int_counts_df.withColumns(
        {name: F.col(name).cast("string") for name in census.COUNT_COLUMNS}
    )
    catalog.replace_contents(zero_filled_df, clean_table)

    catalog.save_table(census.cast_fields(read_table(clean_table)), residents_table)
    catalog.create_table(
        spark, partitioned_table, census.TYPED_COLUMNS, partition_by=census.AREA_KEYS
    )
    catalog.overwrite_partitions(read_table(residents_table), partitioned_table)
    return district_totals(spark, partitioned_table, districts)


def district_totals(
    spark: SparkSession,
    table: str,
    districts: Sequence[str] = census.SELECTED_DISTRICTS,
) -> DataFrame:
    """Sum the four count columns per neighbourhood in ``districts``, from any cleaned table."""
    placeholders = ", ".join("?" for _ in districts)
    query = _DISTRICT_TOTALS_SQL.format(
        table=catalog.identifier(table), markers=placeholders
    )
    return spark.sql(query, list(districts))
