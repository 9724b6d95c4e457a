"""Helpers for building test input and comparing results."""

import math
from collections import Counter
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.sources.lines import NUMBERED_LINE_COLUMNS

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from rows and a DDL schema, using Arrow so Spark can estimate its size."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_numbered_lines_df(
    spark: SparkSession, lines: Iterable[str], file_name: str = "a.txt"
) -> DataFrame:
    """Build a DataFrame of lines for a single file, numbered from 1."""
    rows = [(file_name, line_no, line) for line_no, line in enumerate(lines, start=1)]
    return table(spark, NUMBERED_LINE_COLUMNS, rows)


def write_lines(path: Path, lines: Iterable[str]) -> str:
    """Write a text file and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path.parent)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as plain tuples, preserving order."""
    return [tuple(row) for row in df.collect()]


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count occurrences of each row for comparisons that ignore order but keep duplicates."""
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_cases_concurrently(
    request, run_case: Callable[[str], object]
) -> dict[str, Future]:
    """Call ``run_case`` concurrently for the ``name`` of each selected test using this fixture.

    Small Spark jobs spend most of their time waiting, so running them concurrently is much faster.
    Returns futures keyed by name so that each test can retrieve its own result.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    names = [
        test.callspec.params["name"] for test in tests if test.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_case, name) for name in names}


def get_version_types(table_dir: Path) -> list[str]:
    """Return the type ("snapshot" or "changes") of each stored version of a keyed table."""
    return [path.name.split("_")[1] for path in sorted(table_dir.iterdir())]


def connect_duckdb(tables_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``tables_dir``."""
    connection = duckdb.connect()
    for path in tables_dir.glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(path.stem)
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, tables_dir: Path) -> None:
    """Assert that column names, types and rows match ``sql`` run in DuckDB on the same tables."""
    with connect_duckdb(tables_dir) as connection:
        relation = connection.sql(sql)
        expected_dtypes = [
            (name, _to_spark_type(str(dtype)))
            for name, dtype in zip(relation.columns, relation.types)
        ]
        expected = relation.fetchall()
    assert result_df.dtypes == expected_dtypes
    actual = collect_rows(result_df)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _to_spark_type(duckdb_type: str) -> str:
    if duckdb_type.endswith("[]"):
        return f"array<{_to_spark_type(duckdb_type[:-2])}>"
    return _SPARK_TYPE_NAMES.get(duckdb_type.lower(), duckdb_type.lower())


def _sort_key(row: tuple) -> tuple[str, str]:
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(non_float_values), repr(row)


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs
