"""Queries on the ``zip_lines`` table."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.postal_areas import load_area_lines
from tallymill.plans import postal_areas
from tallymill.sources.tables import read_table
from tallymill.storage import create_scratch_path

AREA_OBJECTS_SQL = r"""
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS object
    FROM zip_lines
"""

AREAS_SQL = f"""
    SELECT object ->> 'zip' AS zip, object ->> 'city' AS city,
           try_cast(object -> 'loc' AS DOUBLE[]) AS loc,
           CASE WHEN json_type(object, 'pop') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(object ->> 'pop' AS BIGINT) END AS pop,
           object ->> 'state' AS state_code
    FROM ({AREA_OBJECTS_SQL}) WHERE object IS NOT NULL
"""


def zips_populous(spark: SparkSession, tables: str) -> DataFrame:
    """Return the postal areas with a population above 10,000."""
    return postal_areas.populous(
        postal_areas.parse(read_table(spark, tables, "zip_lines"))
    )


ZIPS_POPULOUS_SQL = f"SELECT * FROM ({AREAS_SQL}) WHERE pop > 10000"


def zips_validated_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load areas into a typed table, quarantine invalid lines and return each line's outcome."""
    return load_area_lines(
        read_table(spark, tables, "zip_lines"), create_scratch_path(spark, "areas")
    )


ZIPS_VALIDATED_LOAD_SQL = f"""
    WITH judged AS (
        SELECT *, CASE
            WHEN trim(line, ' ') = '' THEN 'blank'
            WHEN object IS NULL THEN 'broken'
            WHEN json_type(object, 'zip') NOT IN ('NULL', 'VARCHAR')
              OR json_type(object, 'city') NOT IN ('NULL', 'VARCHAR')
              OR json_type(object, 'state') NOT IN ('NULL', 'VARCHAR')
              OR json_type(object, 'pop') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
              OR json_type(object, 'loc') NOT IN ('NULL', 'ARRAY')
              OR list_has_any(json_type(object, '$.loc[*]'),
                              ['VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT']) THEN 'bad_type'
            ELSE 'loaded' END AS outcome
        FROM ({AREA_OBJECTS_SQL}))
    SELECT file_name, line_no, outcome,
           CASE WHEN outcome = 'loaded' THEN object ->> 'zip' END AS zip,
           CASE WHEN outcome = 'loaded' THEN (object ->> 'pop')::BIGINT END AS pop
    FROM judged
"""
