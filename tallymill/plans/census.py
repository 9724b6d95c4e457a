"""City census data: resident counts per section and age, by sex and nationality."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.numeric import null_to_zero, to_integer
from tallymill.functions.text import empty_to_null, is_blank, split_quoted_fields
from tallymill.operators.columns import with_computed
from tallymill.operators.joins import lookup_join
from tallymill.operators.sizing import materialize_if_large
from tallymill.sources.lines import extract_regex_columns

# The fields of a census line, in file order, with their types.
FIELDS = {
    "district_code": "int",
    "district": "string",
    "district_neighborhood_code": "int",
    "neighborhood": "string",
    "neighborhood_code": "int",
    "district_section_code": "int",
    "section_code": "int",
    "age": "int",
    "native_men": "int",
    "native_women": "int",
    "foreign_men": "int",
    "foreign_women": "int",
}
AREA_KEYS = ("district", "neighborhood")
COUNT_COLUMNS = ("native_men", "native_women", "foreign_men", "foreign_women")

RAW_COLUMNS = ", ".join(f"{name} STRING" for name in FIELDS)
TYPED_COLUMNS = ", ".join(f"{name} {dtype}" for name, dtype in FIELDS.items())

# A well-formed line has twelve quoted fields; the counts may be empty.
_CODE = '"([0-9]{1,9})"'
_NAME = '"([^"]*)"'
_COUNT = '"([0-9]{0,9})"'
STRICT_LINE_PATTERN = ";".join([_CODE, _NAME] * 2 + [_CODE] * 4 + [_COUNT] * 4)

# Default districts for the reports.
SELECTED_DISTRICTS = ("CENTRO", "LATINA", "CHAMARTIN", "TETUAN", "VICALVARO", "BARAJAS")
PIVOT_DISTRICTS = ("BARAJAS", "CENTRO", "RETIRO")

VIEW = "census"


def raw_fields(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with an ``is_blank`` flag and twelve string fields with quotes removed."""
    split_df = with_computed(lines, "_fields", split_quoted_fields(F.col("line"), ";"))
    columns = {
        name: F.replace(F.get("_fields", i), F.lit('"'))
        for i, name in enumerate(FIELDS)
    }
    return split_df.withColumns({"is_blank": is_blank(F.col("line")), **columns}).drop(
        "line", "_fields"
    )


def typed_fields(lines: DataFrame) -> DataFrame:
    """Parse lines with ``raw_fields`` and cast the result with ``cast_fields``."""
    return cast_fields(raw_fields(lines))


def filter_data_rows(parsed_df: DataFrame) -> DataFrame:
    """Drop headers and blank lines from parsed, numbered rows."""
    return _drop_headers(parsed_df).filter(~F.col("is_blank")).drop("is_blank")


def cast_fields(
    raw_df: DataFrame, column_types: Mapping[str, str] = FIELDS
) -> DataFrame:
    """Trim and cast raw string fields. Blank or invalid values become null, or zero for counts."""
    cast_exprs = {}
    for name, dtype in column_types.items():
        is_integer = dtype in ("int", "bigint")
        value = (
            to_integer(F.trim(name), dtype)
            if is_integer
            else _text(name).try_cast(dtype)
        )
        cast_exprs[name] = null_to_zero(value) if name in COUNT_COLUMNS else value
    return raw_df.withColumns(cast_exprs)


def clean(lines: DataFrame) -> DataFrame:
    """Parse numbered raw lines into typed census rows, keeping columns other than ``line``."""
    return filter_data_rows(typed_fields(lines))


def with_district_length(census_df: DataFrame) -> DataFrame:
    """Add the length of the district name, to reveal any padding that trimming missed."""
    return census_df.withColumn("district_length", F.length("district"))


def with_constant(census_df: DataFrame, name: str, value: int | str) -> DataFrame:
    """Add a literal column, such as the extract month."""
    return census_df.withColumn(name, F.lit(value))


def parse_with_pattern(
    lines: DataFrame,
    pattern: str = STRICT_LINE_PATTERN,
    column_types: Mapping[str, str] = FIELDS,
) -> DataFrame:
    """Parse numbered lines with ``pattern``, skipping headers and adding an ``is_match`` flag.

    ``column_types`` gives each capture group a name and type. All are null for unmatched lines.
    """
    parsed_df = extract_regex_columns(
        _drop_headers(lines), pattern, list(column_types)
    ).drop("line")
    return cast_fields(parsed_df, column_types).withColumns(
        {name: F.when(F.col("is_match"), F.col(name)) for name in column_types}
    )


def audit_raw_fields(lines: DataFrame) -> DataFrame:
    """Count the blank, invalid (non-integer) and valid raw values for each ``field_no``."""
    raw_df = filter_data_rows(raw_fields(lines))
    field_stats = []
    for field_no, (name, dtype) in enumerate(FIELDS.items()):
        non_blank_count = F.count(_text(name))
        valid_count = (
            non_blank_count
            if dtype == "string"
            else F.count(to_integer(F.trim(name), dtype))
        )
        field_stats.append(
            F.struct(
                F.lit(field_no).alias("field_no"),
                (F.count("*") - non_blank_count).alias("n_blank"),
                (non_blank_count - valid_count).alias("n_invalid"),
                valid_count.alias("n_valid"),
            )
        )
    return raw_df.agg(F.array(*field_stats).alias("tallies")).select(
        F.inline("tallies")
    )


def get_neighborhood_names(census_df: DataFrame) -> DataFrame:
    """Register the input as ``VIEW``; return distinct neighbourhood names and their total count."""
    spark = census_df.sparkSession
    census_df.createOrReplaceTempView(VIEW)
    names_df = materialize_if_large(
        spark.sql(f"SELECT DISTINCT neighborhood FROM {VIEW}")
    )
    return spark.sql(
        "SELECT neighborhood, (SELECT count(neighborhood) FROM {names}) AS n_names FROM {names}",
        names=names_df,
    )


def totals(
    census_df: DataFrame,
    descending: bool = False,
    districts: Sequence[str] | None = None,
) -> DataFrame:
    """Sum the four counts per neighbourhood, ordered by foreign women, then foreign men.

    If ``districts`` is given, only those districts are included.
    """
    if districts is not None:
        census_df = census_df.filter(F.col("district").isin(*districts))
    totals_df = census_df.groupBy(*AREA_KEYS).agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
    )
    return totals_df.orderBy(
        "foreign_women", "foreign_men", *AREA_KEYS, ascending=not descending
    )


def compute_district_statistics(
    census_df: DataFrame, districts: Sequence[str] = SELECTED_DISTRICTS
) -> DataFrame:
    """Compute summary statistics per neighbourhood in ``districts``, ordered by name."""
    return (
        census_df.filter(F.col("district").isin(*districts))
        .groupBy(*AREA_KEYS)
        .agg(
            F.max("native_men").alias("max_native_men"),
            F.min("native_women").alias("min_native_women"),
            F.avg("foreign_men").alias("avg_foreign_men"),
            F.count("foreign_women").alias("n_foreign_women"),
        )
        .orderBy(*AREA_KEYS)
    )


def rows_with_total(census_df: DataFrame, count_col: str = "native_men") -> DataFrame:
    """Return numbered rows with ``count_col`` and its neighbourhood ``total``; drop null areas.

    The totals are joined back, so the input is read more than once. A window would give the same
    result, but would sort each neighbourhood in a single task.
    """
    counts_df = census_df.dropna(subset=list(AREA_KEYS)).select(
        "file_name", "line_no", *AREA_KEYS, count_col
    )
    totals_df = counts_df.groupBy(*AREA_KEYS).agg(F.sum(count_col).alias("total"))
    return lookup_join(counts_df, totals_df, AREA_KEYS, measure=True)


def pivot_age_by_district(
    census_df: DataFrame,
    districts: Sequence[str] = PIVOT_DISTRICTS,
    agg_func: Callable[[str], Column] = F.sum,
    count_col: str = "native_women",
) -> DataFrame:
    """Pivot ``count_col`` by ascending age to lower-case district columns; empty cells are null."""
    pivot_df = (
        census_df.groupBy("age")
        .pivot("district", list(districts))
        .agg(agg_func(count_col))
    )
    return pivot_df.toDF("age", *(district.lower() for district in districts)).orderBy(
        "age"
    )


def age_pivot_share(
    census_df: DataFrame, districts: Sequence[str] = PIVOT_DISTRICTS
) -> DataFrame:
    """Pivot mean ``native_women`` by age and district, adding percentages of the row total.

    The percentages are null if the row has a null district value or sums to zero.
    """
    means_df = pivot_age_by_district(census_df, districts, F.avg)
    district_columns = {name: F.col(f"`{name}`") for name in means_df.columns[1:]}
    row_total = sum(district_columns.values())
    return means_df.withColumns(
        {
            f"{name}_pct": F.round(100 * F.try_divide(column, row_total), 2)
            for name, column in district_columns.items()
        }
    )


def count_residents(census_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count ``n_rows`` and total ``residents`` per group."""
    return census_df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"), _sum_counts(COUNT_COLUMNS).alias("residents")
    )


def compute_extract_changes(census_df: DataFrame) -> DataFrame:
    """Compute the change in each neighbourhood's resident count since its previous extract."""
    extract_totals_df = count_residents(census_df, [*AREA_KEYS, "extract_month"]).drop(
        "n_rows"
    )
    area_window = Window.partitionBy(*AREA_KEYS).orderBy("extract_month")
    return extract_totals_df.withColumns(
        {
            "previous_month": F.lag("extract_month").over(area_window),
            "change": F.col("residents") - F.lag("residents").over(area_window),
        }
    ).filter(F.col("previous_month").isNotNull())


def foreign_share(census_df: DataFrame) -> DataFrame:
    """Return each neighbourhood's resident count, foreign share and share of the district total."""
    area_totals_df = census_df.groupBy(*AREA_KEYS).agg(
        _sum_counts(COUNT_COLUMNS).alias("residents"),
        _sum_counts(["foreign_men", "foreign_women"]).alias("foreigners"),
    )
    district_total = F.sum("residents").over(Window.partitionBy("district"))
    return area_totals_df.select(
        *AREA_KEYS,
        "residents",
        F.try_divide("foreigners", "residents").alias("foreign_share"),
        F.try_divide("residents", district_total).alias("district_share"),
    )


def _text(name: str) -> Column:
    """Trim spaces from a raw field and convert empty strings to null."""
    return empty_to_null(F.trim(name))


def _sum_counts(count_cols: Sequence[str]) -> Column:
    return sum(F.sum(name) for name in count_cols)


def _drop_headers(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("line_no") != 1)
