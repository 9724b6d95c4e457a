"""Sales analytics over orders, products and sellers.

Orders are not deduplicated. Seller ids are unique, and product rows that share a product id are
exact duplicates. Orders are pre-aggregated by key before joins, so a hot product or seller does
not cause data skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numeric import null_to_zero, sum_or_zero
from tallymill.functions.text import empty_to_null
from tallymill.operators.joins import lookup_join
from tallymill.operators.ranking import dense_ranks_in_large_groups
from tallymill.operators.sketches import distinct_sketches

ORDER_COLUMNS = """
    order_id BIGINT, product_id BIGINT, seller_id BIGINT, sale_date DATE, num_pieces_sold INT,
    bill_raw_text STRING
"""


def aggregate_orders(
    orders: DataFrame, by: Sequence[str] = ("product_id", "seller_id")
) -> DataFrame:
    """Compute the order count, non-null quantity count (``counted``) and total quantity per key.

    The result can be reused for the overview, quota shares and seller rankings.
    """
    return orders.groupBy(*by).agg(
        F.count("*").alias("orders"),
        F.count("num_pieces_sold").alias("counted"),
        F.sum("num_pieces_sold").alias("num_pieces_sold"),
    )


def overview(orders: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Return one row with table row counts, the most ordered product and average order revenue.

    Revenue is price times quantity, averaged over the join of orders and product rows. Ties for
    the top product are broken by smallest id, nulls last.
    """
    return build_overview_from_totals(
        aggregate_orders(orders, ["product_id"]), products, sellers
    )


def build_overview_from_totals(
    order_totals: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Build the ``overview`` from ``aggregate_orders`` output at product grain or finer."""
    product_totals = order_totals.groupBy("product_id").agg(
        F.sum("orders").alias("orders"),
        F.sum("counted").alias("counted"),
        F.sum("num_pieces_sold").alias("pieces"),
    )
    product_stats = product_totals.join(
        _deduplicate_products(products), "product_id", "full"
    )
    seller_count = sellers.agg(F.count("*").alias("sellers"))

    has_orders = F.col("orders").isNotNull()
    product_id = F.col("product_id")
    sort_key = F.struct(-F.col("orders"), product_id.isNull(), product_id)
    revenue = F.sum(F.col("price") * F.col("pieces") * F.col("copies"))
    priced_row_count = F.sum(
        F.when(F.col("price").isNotNull(), F.col("counted") * F.col("copies"))
    )
    return product_stats.unionByName(seller_count, allowMissingColumns=True).agg(
        sum_or_zero("orders").alias("n_orders"),
        sum_or_zero("copies").alias("n_products"),
        F.sum("sellers").alias("n_sellers"),
        F.count("copies").alias("n_catalog"),
        F.count_if(has_orders & product_id.isNotNull()).alias("n_sold"),
        F.min(F.when(has_orders, sort_key))["product_id"].alias("top_product_id"),
        F.max("orders").alias("top_product_orders"),
        F.try_divide(revenue.cast("double"), priced_row_count).alias("avg_revenue"),
    )


def daily_products(orders: DataFrame) -> DataFrame:
    """Return the exact count of distinct products sold per day, sorted by descending count."""
    return (
        orders.groupBy("sale_date")
        .agg(F.count_distinct("product_id").alias("n_products"))
        .orderBy(F.desc("n_products"), "sale_date")
    )


def estimate_daily_products(orders: DataFrame) -> DataFrame:
    """Count orders and estimate distinct products per day (``scope`` day) and overall (all).

    Only one small HLL sketch per task and day is shuffled; the overall estimate merges them.
    """
    daily_sketches = distinct_sketches(
        orders, ["sale_date"], "product_id"
    ).withColumnRenamed("n", "n_orders")
    overall_sketch = daily_sketches.agg(
        sum_or_zero("n_orders").alias("n_orders"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    sketches = daily_sketches.withColumn("scope", F.lit("day")).unionByName(
        overall_sketch.withColumn("scope", F.lit("all")), allowMissingColumns=True
    )
    estimate = F.hll_sketch_estimate("sketch").alias("approx_products")
    return sketches.select("scope", "sale_date", "n_orders", estimate)


def quota_share(orders: DataFrame, sellers: DataFrame) -> DataFrame:
    """Compute ``avg_share`` (average order quantity / daily target) for each seller with orders."""
    return compute_quota_share_from_totals(
        aggregate_orders(orders, ["seller_id"]), sellers
    )


def compute_quota_share_from_totals(
    order_totals: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Compute ``quota_share`` from ``aggregate_orders`` output at seller grain or finer."""
    avg_quantities = order_totals.groupBy("seller_id").agg(
        F.try_divide(F.sum("num_pieces_sold"), F.sum("counted")).alias("pieces")
    )
    return avg_quantities.join(sellers, "seller_id").select(
        "seller_id", F.try_divide("pieces", "daily_target").alias("avg_share")
    )


def compute_daily_quota_attainment(orders: DataFrame, sellers: DataFrame) -> DataFrame:
    """Compute each seller's daily quantity, quota ``attainment`` and dense rank by quantity."""
    daily_totals = (
        orders.filter(F.col("sale_date").isNotNull())
        .groupBy("seller_id", "sale_date")
        .agg(sum_or_zero("num_pieces_sold").alias("pieces"))
    )
    attainment = daily_totals.join(sellers, "seller_id").select(
        *daily_totals.columns,
        F.try_divide("pieces", "daily_target").alias("attainment"),
    )
    ranked = dense_ranks_in_large_groups(attainment, ["sale_date"], "pieces")
    return ranked.select(
        *attainment.columns, F.col("rank_desc").cast("int").alias("day_rank")
    )


def compute_product_revenue(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute order count, quantity and exact revenue per catalog product, zero if never sold."""
    product_totals = orders.groupBy("product_id").agg(
        F.count("*").alias("n_orders"), F.sum("num_pieces_sold").alias("pieces")
    )
    return (
        _deduplicate_products(products)
        .join(product_totals, "product_id", "left")
        .select(
            "product_id",
            null_to_zero("n_orders").alias("n_orders"),
            null_to_zero("pieces").alias("pieces"),
            (F.col("price") * null_to_zero("pieces"))
            .cast("decimal(38,2)")
            .alias("revenue"),
        )
    )


def compute_daily_seller_revenue(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute order count, quantity, unpriced order count and exact revenue per day and seller.

    A semi join first filters to the ordered products, so small batches avoid shuffling the full
    catalog.
    """
    order_totals = aggregate_orders(orders, ["sale_date", "seller_id", "product_id"])
    prices = _deduplicate_products(
        products.join(orders.select("product_id").distinct(), "product_id", "semi")
    )
    price = F.col("price")
    return (
        lookup_join(order_totals, prices, ["product_id"])
        .groupBy("sale_date", "seller_id")
        .agg(
            F.sum("orders").alias("n_orders"),
            sum_or_zero("num_pieces_sold").alias("pieces"),
            sum_or_zero(F.when(price.isNull(), F.col("orders"))).alias("n_unpriced"),
            sum_or_zero(price * F.col("num_pieces_sold"))
            .cast("decimal(38,2)")
            .alias("revenue"),
        )
    )


def find_orphaned_orders(
    orders: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Return orders that lack a matching product or seller.

    Each foreign key is flagged as ``ok``, ``missing`` (null) or ``unknown`` (no match).
    """
    product_keys = products.select("product_id", F.lit(True).alias("listed")).distinct()
    seller_keys = sellers.select("seller_id", F.lit(True).alias("employed"))
    order_keys = orders.select("order_id", "product_id", "seller_id")
    joined = lookup_join(
        lookup_join(order_keys, seller_keys, ["seller_id"]),
        product_keys,
        ["product_id"],
        keys_as_in=order_keys,
    )
    return joined.filter(F.col("listed").isNull() | F.col("employed").isNull()).select(
        *order_keys.columns,
        _foreign_key_status("product_id", "listed").alias("product_check"),
        _foreign_key_status("seller_id", "employed").alias("seller_check"),
    )


def compute_control_totals(orders: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute reconciliation totals: row count, quantity, bill text length and distinct bills."""
    return orders.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        sum_or_zero("num_pieces_sold").alias("pieces"),
        sum_or_zero(F.length("bill_raw_text")).alias("bill_chars"),
        F.count_distinct(empty_to_null(F.col("bill_raw_text"))).alias("n_bills"),
    )


def get_export_sort_order() -> list[Column]:
    """Return the sort columns for order exports: quantity descending, then date and id."""
    return [
        F.desc_nulls_last("num_pieces_sold"),
        F.asc_nulls_first("sale_date"),
        F.asc("order_id"),
    ]


def _deduplicate_products(products: DataFrame) -> DataFrame:
    return products.groupBy("product_id").agg(
        F.max("price").alias("price"), F.count("*").alias("copies")
    )


def _foreign_key_status(key_col: str, match_col: str) -> Column:
    return (
        F.when(F.col(key_col).isNull(), "missing")
        .when(F.col(match_col), "ok")
        .otherwise("unknown")
    )
