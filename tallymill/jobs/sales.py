"""Jobs that process the orders, products and sellers Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans import bills, sales, seller_ranking
from tallymill.session import run_concurrently
from tallymill.sources.formats import write_sorted_parquet
from tallymill.sources.reports import save_reports
from tallymill.storage import join_path, materialize, scratch_released


@scratch_released()
def report_sales(
    spark: SparkSession,
    orders: str,
    products: str,
    sellers: str,
    output: str,
    product_id: int = 0,
    date_column: str = "sale_date",
) -> DataFrame:
    """Write the sales ``overview`` and five detailed reports, including one for ``product_id``."""
    orders_df, products_df, sellers_df = map(
        spark.read.parquet, (orders, products, sellers)
    )
    orders_df = orders_df.withColumnRenamed(date_column, "sale_date")

    def save_aggregate_reports() -> dict[str, DataFrame]:
        totals_df = materialize(sales.aggregate_orders(orders_df))
        seller_pairs_df = seller_ranking.pair_second_and_lowest_sellers(totals_df)
        reports = {
            "overview": sales.build_overview_from_totals(
                totals_df, products_df, sellers_df
            ),
            "quota_share": sales.compute_quota_share_from_totals(totals_df, sellers_df),
            "second_and_least": seller_ranking.filter_different_seller_pairs(
                seller_pairs_df
            ),
            "second_and_least_product": seller_ranking.filter_by_product(
                seller_pairs_df, product_id
            ),
        }
        return save_reports(output, reports)

    def save_order_reports() -> dict[str, DataFrame]:
        reports = {
            "daily_products": sales.daily_products(orders_df),
            "bill_duplicates": bills.find_duplicate_hashes(orders_df),
        }
        return save_reports(output, reports)

    aggregate_reports, _ = run_concurrently(
        spark, [save_aggregate_reports, save_order_reports]
    )
    return aggregate_reports["overview"]


def export_sorted_orders(spark: SparkSession, orders: str, output: str) -> DataFrame:
    """Export all orders, largest first, sorted across files by file name. Writes ``sorted_orders``.

    Returns the orders with their position in the output as ``row_no``.
    """
    orders_df = spark.read.parquet(orders)
    return write_sorted_parquet(
        orders_df, sales.get_export_sort_order(), join_path(output, "sorted_orders")
    )
