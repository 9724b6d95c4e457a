"""Queries that round-trip a table through other file formats."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.exchange import convert_dataset, exchange_as_avro
from tallymill.plans.sales import compute_control_totals
from tallymill.sources.tables import get_table_path
from tallymill.storage import create_scratch_path, make_unique_name


def format_conversion(spark: SparkSession, tables: str) -> DataFrame:
    """Compute control totals for the orders after conversion to Parquet, JSON and CSV."""
    orders_path = get_table_path(tables, "shop_orders")
    output_path = create_scratch_path(spark, "formats")
    converted_df = convert_dataset(
        spark, orders_path, output_path, database=make_unique_name("converted")
    )
    return compute_control_totals(converted_df, ["file_format", "sale_date"])


FORMAT_CONVERSION_SQL = """
    SELECT unnest(['parquet', 'json', 'csv']) AS file_format, *
    FROM (SELECT sale_date, count(*) AS n_rows, coalesce(sum(num_pieces_sold), 0)::BIGINT AS pieces,
                 coalesce(sum(length(bill_raw_text)), 0)::BIGINT AS bill_chars,
                 count(DISTINCT nullif(bill_raw_text, '')) AS n_bills
          FROM shop_orders GROUP BY sale_date)
"""


def fire_avro_exchange(spark: SparkSession, tables: str) -> DataFrame:
    """Write all fire call records as Avro files and read them back."""
    calls_path = get_table_path(tables, "fire_calls")
    output_path = create_scratch_path(spark, "exchange")
    return exchange_as_avro(
        spark, calls_path, output_path, database=make_unique_name("exchanged")
    )


FIRE_AVRO_EXCHANGE_SQL = "SELECT * FROM fire_calls"
