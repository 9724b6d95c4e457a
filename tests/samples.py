"""Factories for test input records. All hosts, people, places and calls are fictional."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallymill.plans import census, fire_calls, sales
from tests.support import table

CENSUS_HEADER = ";".join(f'"{name}"' for name in census.FIELDS)


def make_log_line(
    host="10.0.0.1",
    user="-",
    time="01/Jul/2023:09:15:00 -0400",
    request="GET /index.html HTTP/1.1",
    status="200",
    size="10",
) -> str:
    return f'{host} - {user} [{time}] "{request}" {status} {size}'


def make_account_line(
    user, first_name="Ana", last_name="Ruiz", street="1 Elm Road", postcode="01001"
) -> str:
    return f"{user},2020-01-01,,{first_name},{last_name},{street},Elmtown,WI,{postcode},555-0100"


def make_census_line(
    district="CENTRO", neighborhood="SOL", age=30, counts=(1, 2, 3, 4)
) -> str:
    fields = [1, f"{district:20}", 101, f"{neighborhood:20}", 1, 1001, 1, age, *counts]
    return ";".join(f'"{field}"' for field in fields)


def calls(spark: SparkSession, *records: dict) -> DataFrame:
    """Build a fire calls DataFrame with unspecified columns set to null."""
    return _make_df_with_defaults(spark, fire_calls.COLUMNS, records)


def orders(spark: SparkSession, columns: str, rows: list[tuple]) -> DataFrame:
    """Build an orders DataFrame. ``order_id`` defaults to the row index, other columns to null."""
    records = [
        {"order_id": index} | dict(zip(columns.split(), row))
        for index, row in enumerate(rows)
    ]
    return _make_df_with_defaults(spark, sales.ORDER_COLUMNS, records)


def _make_df_with_defaults(spark: SparkSession, schema_ddl: str, records) -> DataFrame:
    null_defaults = dict.fromkeys(StructType.fromDDL(schema_ddl).names)
    return table(
        spark,
        schema_ddl,
        [tuple((null_defaults | record).values()) for record in records],
    )
