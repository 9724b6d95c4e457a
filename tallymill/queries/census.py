"""Queries on the ``census_lines`` table."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.census import apply_extract_lines, write_partitioned_by_area
from tallymill.plans import census
from tallymill.sources.tables import read_table
from tallymill.storage import materialize, create_scratch_path

CENSUS_FIELDS_SQL = r"""
    SELECT file_name, line_no, extract_month,
           list_transform(regexp_extract_all(';' || line, ';((?:"[^"]*"?|[^;"])*)', 1),
                          lambda raw: nullif(trim(replace(raw, '"', ''), ' '), '')) AS texts,
           list_transform(texts,
                          lambda t: try_cast(regexp_extract(t, '^[+-]?\d+$') AS INT)) AS numbers
    FROM census_lines
    WHERE line_no <> 1 AND trim(line, ' ') <> ''
"""

CENSUS_ROWS_SQL = f"""
    SELECT file_name, line_no, extract_month, numbers[1] AS district_code, texts[2] AS district,
           numbers[3] AS district_neighborhood_code, texts[4] AS neighborhood,
           numbers[5] AS neighborhood_code, numbers[6] AS district_section_code,
           numbers[7] AS section_code, numbers[8] AS age,
           coalesce(numbers[9], 0) AS native_men, coalesce(numbers[10], 0) AS native_women,
           coalesce(numbers[11], 0) AS foreign_men, coalesce(numbers[12], 0) AS foreign_women
    FROM ({CENSUS_FIELDS_SQL})
"""

RESIDENTS_SQL = (
    "sum(native_men::BIGINT + native_women + foreign_men + foreign_women)::BIGINT"
)


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "census_lines")


def _read_clean_census(spark: SparkSession, tables: str) -> DataFrame:
    return census.clean(_lines(spark, tables).drop("extract_month"))


def census_clean(spark: SparkSession, tables: str) -> DataFrame:
    """Parse census lines into typed rows, trimming names and filling null counts with zero."""
    return census.with_district_length(_read_clean_census(spark, tables))


CENSUS_CLEAN_SQL = f"""
    SELECT * EXCLUDE (extract_month), length(district)::INT AS district_length
    FROM ({CENSUS_ROWS_SQL})
"""


def census_pattern_load(spark: SparkSession, tables: str) -> DataFrame:
    """Parse census lines with a strict regex and flag whether each line matches."""
    return census.parse_with_pattern(_lines(spark, tables).drop("extract_month"))


CENSUS_PATTERN_LOAD_SQL = rf"""
    SELECT l.file_name, l.line_no, l.is_match, r.* EXCLUDE (file_name, line_no, extract_month)
    FROM (SELECT *, regexp_full_match(
                        line || ';',
                        '("\d{{1,9}}";"[^"]*";){{2}}("\d{{1,9}}";){{4}}("\d{{0,9}}";){{4}}'
                    ) AS is_match
          FROM census_lines WHERE line_no <> 1) l
    LEFT JOIN ({CENSUS_ROWS_SQL}) r
        ON l.file_name = r.file_name AND CASE WHEN l.is_match THEN l.line_no END = r.line_no
"""


def census_blank_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count the blank, invalid (non-numeric) and valid raw values in each field."""
    return census.audit_raw_fields(_lines(spark, tables))


CENSUS_BLANK_AUDIT_SQL = f"""
    SELECT (i - 1)::INT AS field_no, count(*) - count(texts[i]) AS n_blank,
           CASE WHEN i IN (2, 4) THEN 0 ELSE count(texts[i]) - count(numbers[i]) END AS n_invalid,
           count(*) - n_blank - n_invalid AS n_valid
    FROM (SELECT *, unnest(range(1, 13)) AS i FROM ({CENSUS_FIELDS_SQL}))
    GROUP BY i
"""


def census_neighborhoods(spark: SparkSession, tables: str) -> DataFrame:
    """Return the distinct neighborhood names along with the distinct count."""
    return census.get_neighborhood_names(_read_clean_census(spark, tables))


CENSUS_NEIGHBORHOODS_SQL = f"""
    SELECT neighborhood, count(neighborhood) OVER () AS n_names
    FROM ({CENSUS_ROWS_SQL}) GROUP BY neighborhood
"""


def census_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Sum the four counts per neighborhood, sorted ascending by foreign women, then foreign men."""
    return census.totals(_read_clean_census(spark, tables))


CENSUS_TOTALS_SQL = f"""
    SELECT district, neighborhood, sum(COLUMNS('men$'))::BIGINT
    FROM ({CENSUS_ROWS_SQL}) GROUP BY district, neighborhood
"""


def census_stats_selected(spark: SparkSession, tables: str) -> DataFrame:
    """Compute statistics for six districts, using partition pruning to skip the others."""
    partitioned_df = write_partitioned_by_area(
        _read_clean_census(spark, tables), create_scratch_path(spark, "census")
    )
    return census.compute_district_statistics(partitioned_df)


CENSUS_STATS_SELECTED_SQL = f"""
    SELECT district, neighborhood, max(native_men) AS max_native_men,
           min(native_women) AS min_native_women, avg(foreign_men) AS avg_foreign_men,
           count(*) AS n_foreign_women
    FROM ({CENSUS_ROWS_SQL}) WHERE district IN {census.SELECTED_DISTRICTS} GROUP BY ALL
"""


def census_rows_with_total(spark: SparkSession, tables: str) -> DataFrame:
    """Return each census row with the total number of native men in its neighborhood."""
    census_df = _read_clean_census(spark, tables).select(
        "file_name", "line_no", *census.AREA_KEYS, "native_men"
    )
    return census.rows_with_total(materialize(census_df))


CENSUS_ROWS_WITH_TOTAL_SQL = f"""
    SELECT file_name, line_no, district, neighborhood, native_men,
           sum(native_men) OVER (PARTITION BY district, neighborhood)::BIGINT AS total
    FROM ({CENSUS_ROWS_SQL}) WHERE district IS NOT NULL AND neighborhood IS NOT NULL
"""


def census_age_pivot_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Sum ``native_women`` by age, pivoting three districts into columns."""
    return census.pivot_age_by_district(_read_clean_census(spark, tables))


CENSUS_AGE_PIVOT_TOTALS_SQL = f"""
    SELECT age, (sum(native_women) FILTER (district = 'BARAJAS'))::BIGINT AS barajas,
           (sum(native_women) FILTER (district = 'CENTRO'))::BIGINT AS centro,
           (sum(native_women) FILTER (district = 'RETIRO'))::BIGINT AS retiro
    FROM ({CENSUS_ROWS_SQL}) GROUP BY age
"""


def census_age_pivot_share(spark: SparkSession, tables: str) -> DataFrame:
    """Average ``native_women`` by age for three districts, with percentages of the row total."""
    return census.age_pivot_share(_read_clean_census(spark, tables))


CENSUS_AGE_PIVOT_SHARE_SQL = f"""
    SELECT age, avg(native_women) FILTER (district = 'BARAJAS') AS barajas,
           avg(native_women) FILTER (district = 'CENTRO') AS centro,
           avg(native_women) FILTER (district = 'RETIRO') AS retiro,
           round(barajas / nullif(barajas + centro + retiro, 0) * 100, 2) AS barajas_pct,
           round(centro / nullif(barajas + centro + retiro, 0) * 100, 2) AS centro_pct,
           round(retiro / nullif(barajas + centro + retiro, 0) * 100, 2) AS retiro_pct
    FROM ({CENSUS_ROWS_SQL}) GROUP BY age
"""


def census_foreign_share(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each neighborhood's population, foreign resident share and share of its district."""
    return census.foreign_share(_read_clean_census(spark, tables))


CENSUS_FOREIGN_SHARE_SQL = f"""
    SELECT district, neighborhood, {RESIDENTS_SQL} AS residents,
           (sum(foreign_men) + sum(foreign_women)) / nullif(residents, 0) AS foreign_share,
           residents / nullif(sum(residents) OVER (PARTITION BY district), 0) AS district_share
    FROM ({CENSUS_ROWS_SQL}) GROUP BY district, neighborhood
"""


def census_partition_replace(spark: SparkSession, tables: str) -> DataFrame:
    """Apply extracts in order as partition overwrites and summarize the result by neighborhood."""
    return apply_extract_lines(
        _lines(spark, tables), create_scratch_path(spark, "census")
    )


CENSUS_PARTITION_REPLACE_SQL = f"""
    SELECT district, neighborhood, extract_month, count(*) AS n_rows, {RESIDENTS_SQL} AS residents
    FROM ({CENSUS_ROWS_SQL})
    GROUP BY district, neighborhood, extract_month
    QUALIFY extract_month = max(extract_month) OVER (PARTITION BY district, neighborhood)
"""


def census_extract_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each neighborhood's population change between successive extracts that include it."""
    return census.compute_extract_changes(census.clean(_lines(spark, tables)))


CENSUS_EXTRACT_CHANGES_SQL = f"""
    SELECT district, neighborhood, extract_month, {RESIDENTS_SQL} AS residents,
           lag(extract_month) OVER area AS previous_month,
           residents - lag(residents) OVER area AS change
    FROM ({CENSUS_ROWS_SQL})
    GROUP BY district, neighborhood, extract_month
    WINDOW area AS (PARTITION BY district, neighborhood ORDER BY extract_month)
    QUALIFY previous_month IS NOT NULL
"""
