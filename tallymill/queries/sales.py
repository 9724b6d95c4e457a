"""Queries on the ``shop_orders``, ``products`` and ``sellers`` tables."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.sales import export_sorted_orders, report_sales
from tallymill.plans import bills, sales, seller_ranking
from tallymill.sources.tables import read_table, get_table_path
from tallymill.storage import create_scratch_path


def _orders(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "shop_orders")


def sales_report(spark: SparkSession, tables: str) -> DataFrame:
    """Run the sales job and return its summary: row counts, top product and mean revenue."""
    input_paths = (
        get_table_path(tables, name) for name in ("shop_orders", "products", "sellers")
    )
    return report_sales(spark, *input_paths, create_scratch_path(spark, "sales"))


SALES_REPORT_SQL = """
    WITH top AS (SELECT product_id, count(*) AS n FROM shop_orders GROUP BY 1
                 ORDER BY n DESC, product_id NULLS LAST LIMIT 1)
    SELECT (SELECT count(*) FROM shop_orders) AS n_orders,
           (SELECT count(*) FROM products) AS n_products,
           (SELECT count(*) FROM sellers) AS n_sellers,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS n_catalog,
           (SELECT count(DISTINCT product_id) FROM shop_orders) AS n_sold,
           (SELECT product_id FROM top) AS top_product_id,
           (SELECT n FROM top) AS top_product_orders,
           (SELECT avg(price * num_pieces_sold)
            FROM shop_orders JOIN products USING (product_id)) AS avg_revenue
"""


def sales_daily_products(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the exact count of distinct products sold per day."""
    return sales.daily_products(_orders(spark, tables))


SALES_DAILY_PRODUCTS_SQL = """
    SELECT sale_date, count(DISTINCT product_id) AS n_products FROM shop_orders GROUP BY 1
"""


def sales_daily_products_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the count of distinct products sold per day and overall, using sketches."""
    return sales.estimate_daily_products(_orders(spark, tables))


def sales_quota_share(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the mean contribution of an order to each seller's daily target."""
    return sales.quota_share(
        _orders(spark, tables), read_table(spark, tables, "sellers")
    )


SALES_QUOTA_SHARE_SQL = """
    SELECT seller_id, avg(num_pieces_sold / nullif(daily_target, 0)) AS avg_share
    FROM shop_orders JOIN sellers USING (seller_id) GROUP BY 1
"""


def sales_daily_quota(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each seller's daily quota attainment and daily rank by units sold."""
    return sales.compute_daily_quota_attainment(
        _orders(spark, tables), read_table(spark, tables, "sellers")
    )


SALES_DAILY_QUOTA_SQL = """
    SELECT seller_id, sale_date, coalesce(sum(num_pieces_sold), 0)::BIGINT AS pieces,
           pieces / nullif(daily_target, 0) AS attainment,
           dense_rank() OVER (PARTITION BY sale_date ORDER BY pieces DESC)::INT AS day_rank
    FROM shop_orders JOIN sellers USING (seller_id)
    WHERE sale_date IS NOT NULL
    GROUP BY seller_id, sale_date, daily_target
"""


def sales_product_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the order count, units sold and revenue for each catalog product."""
    return sales.compute_product_revenue(
        _orders(spark, tables), read_table(spark, tables, "products")
    )


SALES_PRODUCT_REVENUE_SQL = """
    SELECT product_id, count(order_id) AS n_orders,
           coalesce(sum(num_pieces_sold), 0)::BIGINT AS pieces,
           (price * pieces)::DECIMAL(38, 2) AS revenue
    FROM (SELECT DISTINCT * FROM products) LEFT JOIN shop_orders USING (product_id)
    GROUP BY product_id, price
"""


def sales_reference_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Return the orders whose product or seller foreign key is null or unmatched."""
    products_df, sellers_df = (
        read_table(spark, tables, name) for name in ("products", "sellers")
    )
    return sales.find_orphaned_orders(_orders(spark, tables), products_df, sellers_df)


SALES_REFERENCE_AUDIT_SQL = """
    SELECT * FROM (
        SELECT order_id, product_id, seller_id,
               CASE WHEN product_id IS NULL THEN 'missing'
                    WHEN product_id IN (SELECT product_id FROM products) THEN 'ok'
                    ELSE 'unknown' END AS product_check,
               CASE WHEN seller_id IS NULL THEN 'missing'
                    WHEN seller_id IN (SELECT seller_id FROM sellers) THEN 'ok'
                    ELSE 'unknown' END AS seller_check
        FROM shop_orders)
    WHERE product_check <> 'ok' OR seller_check <> 'ok'
"""


def sales_sorted_export(spark: SparkSession, tables: str) -> DataFrame:
    """Export all orders globally sorted and assign each a row number."""
    orders_path = get_table_path(tables, "shop_orders")
    output_path = create_scratch_path(spark, "export")
    numbered_df = export_sorted_orders(spark, orders_path, output_path)
    return numbered_df.select("row_no", "num_pieces_sold", "sale_date", "order_id")


SALES_SORTED_EXPORT_SQL = """
    SELECT row_number() OVER (ORDER BY num_pieces_sold DESC NULLS LAST, sale_date NULLS FIRST,
                                       order_id) AS row_no,
           num_pieces_sold, sale_date, order_id
    FROM shop_orders
"""


def sales_seller_ranks(spark: SparkSession, tables: str) -> DataFrame:
    """Rank each product's sellers by units sold, in both descending and ascending order."""
    return seller_ranking.rank_sellers(_orders(spark, tables))


SALES_SELLER_RANKS_SQL = """
    SELECT product_id, seller_id, sum(num_pieces_sold)::BIGINT AS pieces,
           dense_rank() OVER (product ORDER BY pieces DESC NULLS LAST)::INT AS rank_desc,
           dense_rank() OVER (product ORDER BY pieces NULLS FIRST)::INT AS rank_asc
    FROM shop_orders
    GROUP BY product_id, seller_id
    WINDOW product AS (PARTITION BY product_id)
"""

SELLER_PAIRS_SQL = f"""
    WITH ranks AS ({SALES_SELLER_RANKS_SQL})
    SELECT product_id, s.seller_id AS second_seller_id, l.seller_id AS least_seller_id
    FROM ranks s JOIN ranks l USING (product_id)
    WHERE s.rank_desc = 2 AND l.rank_asc = 1
"""


def sales_second_and_least(spark: SparkSession, tables: str) -> DataFrame:
    """Pair each product's second-ranked and lowest-ranked sellers, excluding self-pairs."""
    return seller_ranking.second_and_least(_orders(spark, tables))


SALES_SECOND_AND_LEAST_SQL = f"""
    SELECT * FROM ({SELLER_PAIRS_SQL}) WHERE second_seller_id <> least_seller_id
"""


def sales_second_and_least_product(spark: SparkSession, tables: str) -> DataFrame:
    """Return the second-ranked and lowest-ranked sellers of product 0."""
    return seller_ranking.pair_second_and_lowest_sellers(
        seller_ranking.filter_by_product(_orders(spark, tables), 0)
    )


SALES_SECOND_AND_LEAST_PRODUCT_SQL = (
    f"SELECT * FROM ({SELLER_PAIRS_SQL}) WHERE product_id = 0"
)


def bill_hash(spark: SparkSession, tables: str) -> DataFrame:
    """Hash the bill text of each order."""
    return bills.hash_bills(_orders(spark, tables))


BILL_HASH_SQL = """
    SELECT order_id,
           CASE WHEN order_id % 2 <> 0 THEN sha256(bill_raw_text)
                ELSE list_reduce(
                    list_prepend(bill_raw_text, regexp_extract_all(bill_raw_text, 'A')),
                    lambda digest, capital: md5(digest)) END AS hashed_bill
    FROM shop_orders
"""


def bill_hash_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Return the duplicate bill hashes with their counts."""
    return bills.find_duplicate_hashes(_orders(spark, tables))


BILL_HASH_DUPLICATES_SQL = f"""
    SELECT hashed_bill, count(*) AS n FROM ({BILL_HASH_SQL}) GROUP BY 1 HAVING n > 1
"""
