"""Jobs that clean census files and write reports and partitioned datasets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.numeric import to_integer
from tallymill.plans import census
from tallymill.plans.age_structure import age_structure, filter_district_neighborhoods
from tallymill.session import run_concurrently
from tallymill.sources import catalog
from tallymill.sources.formats import (
    CSV,
    TEXT,
    repartition_for_write,
    restore_write_order,
    overwrite_partitions,
    read_parquet_or_empty,
    write_parquet,
    write_files,
)
from tallymill.sources.lines import (
    number_lines,
    with_source_metadata,
    read_numbered_lines,
)
from tallymill.sources.reports import save_report, save_reports
from tallymill.storage import join_path, scratch_released


@scratch_released()
def report_census(
    spark: SparkSession,
    extracts: str,
    output: str,
    districts: Sequence[str] = census.PIVOT_DISTRICTS,
    descending: bool = False,
) -> DataFrame:
    """Clean raw census files, export them to ``csv`` and ``parquet``, and write four reports.

    The exports are partitioned by district and neighbourhood. The reports are ``totals``
    (returned), ``neighborhoods``, ``rows_with_total`` and ``age_pivot_share`` for ``districts``.
    The input is cleaned once into a scratch table, and each output reads only the columns it needs.
    """
    clean_df = read_extracts(spark, extracts)

    def write_reports() -> dict[str, DataFrame]:
        reports = {
            "totals": census.totals(clean_df, descending),
            "neighborhoods": census.get_neighborhood_names(clean_df),
            "rows_with_total": census.rows_with_total(clean_df),
            "age_pivot_share": census.age_pivot_share(clean_df, districts),
        }
        return save_reports(output, reports)

    def write_exports() -> None:
        # The Parquet files are already partitioned by area, so the CSV export needs no shuffle.
        partitioned_df = write_partitioned_by_area(
            clean_df, join_path(output, "parquet")
        )
        write_files(
            partitioned_df, join_path(output, "csv"), CSV, partition_by=census.AREA_KEYS
        )

    saved_reports, _ = run_concurrently(spark, [write_reports, write_exports])
    return restore_write_order(saved_reports["totals"])


@scratch_released()
def report_age_structure(
    spark: SparkSession,
    extracts: str,
    output: str,
    districts: Sequence[str] = census.SELECTED_DISTRICTS,
) -> DataFrame:
    """Compute population and mean and median age at neighbourhood, district and city level.

    ``extracts`` is a glob such as ``census/*`` matching directories whose names end in the extract
    month (yyyyMM). Writes ``age_structure`` (returned) and ``neighborhood_ages``, which is
    filtered to the neighbourhoods in ``districts``.
    """

    def parse(lines_df: DataFrame) -> DataFrame:
        month = to_integer(F.regexp_extract("_path", r"([0-9]+)/[^/]*$", 1))
        return census.typed_fields(lines_df).withColumn("extract_month", month)

    clean_df = census.filter_data_rows(read_numbered_lines(spark, extracts, parse))
    saved_df = save_report(output, "age_structure", age_structure(clean_df))
    save_report(
        output, "neighborhood_ages", filter_district_neighborhoods(saved_df, districts)
    )
    return saved_df


def read_extracts(spark: SparkSession, extracts: str) -> DataFrame:
    """Read raw census files into cleaned rows with line numbers."""
    return census.filter_data_rows(
        read_numbered_lines(spark, extracts, census.typed_fields)
    )


def write_partitioned_by_area(df: DataFrame, path: str) -> DataFrame:
    """Write cleaned rows to a table partitioned by district and neighbourhood, and return it."""
    return write_parquet(
        repartition_for_write(df.select(*census.FIELDS), census.AREA_KEYS),
        path,
        census.AREA_KEYS,
    )


@scratch_released()
def apply_extract_files(
    spark: SparkSession, extract: str, extract_month: int, output: str
) -> DataFrame:
    """Overwrite the neighbourhood partitions present in one raw extract. Updates ``residents``."""
    extract_df = census.with_constant(
        read_extracts(spark, extract), "extract_month", extract_month
    )
    _overwrite_area_partitions(extract_df, output)
    return _read_headcounts_by_extract(spark, output)


def apply_extract_lines(lines_df: DataFrame, output: str) -> DataFrame:
    """Apply numbered lines to the ``residents`` table in ``extract_month`` order.

    Each extract overwrites the neighbourhood partitions it contains without reading or writing
    any others. Returns each neighbourhood's current extract month, row count and resident count.
    """
    months = lines_df.select("extract_month").distinct().collect()
    for (month,) in sorted(months):
        _overwrite_area_partitions(
            census.clean(lines_df.filter(F.col("extract_month") == month)), output
        )
    return _read_headcounts_by_extract(lines_df.sparkSession, output)


@scratch_released()
def record_landing_totals(
    spark: SparkSession,
    landing: str,
    stage: str,
    output: str,
    table: str = "census_landing",
) -> DataFrame:
    """Snapshot district totals for the files in a landing directory. Updates ``landing_totals``.

    The directory is read through an external table that is created on the first call and refreshed
    on later calls. Returns the totals for this ``stage`` and all previously recorded stages.
    """
    catalog.register_external_table(spark, table, "line STRING", TEXT, landing)
    lines_df = with_source_metadata(spark.table(catalog.identifier(table)))
    clean_df = census.filter_data_rows(number_lines(lines_df, census.typed_fields))
    totals_df = census.count_residents(clean_df, ["district"]).select(
        F.lit(stage).alias("stage"), "*"
    )
    path = join_path(output, "landing_totals")
    overwrite_partitions(totals_df, path, ["stage"])
    return read_parquet_or_empty(spark, path, totals_df.schema).select(
        *totals_df.columns
    )


def _overwrite_area_partitions(df: DataFrame, output: str) -> None:
    repartitioned_df = repartition_for_write(
        df.select(*census.FIELDS, "extract_month"), census.AREA_KEYS
    )
    overwrite_partitions(
        repartitioned_df, join_path(output, "residents"), census.AREA_KEYS
    )


def _read_headcounts_by_extract(spark: SparkSession, output: str) -> DataFrame:
    schema = f"{census.TYPED_COLUMNS}, extract_month INT"
    residents_df = read_parquet_or_empty(spark, join_path(output, "residents"), schema)
    return census.count_residents(residents_df, [*census.AREA_KEYS, "extract_month"])
