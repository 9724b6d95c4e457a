"""Rank each product's sellers by quantity sold.

Most products have few sellers and are ranked by a window function in a single shuffle. A hot
product may be sold by every seller, so it uses a skew-aware path that spreads it across tasks.
Null ids form their own groups, and null totals rank below all non-null totals.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.joins import join_in_blocks
from tallymill.operators.ranking import dense_ranks, dense_ranks_in_large_groups
from tallymill.operators.sizing import materialize_if_large
from tallymill.operators.skew import route_by_group_size

_PRODUCT_KEYS = ["product_id"]


def rank_sellers(orders: DataFrame) -> DataFrame:
    """Return total ``pieces`` per product and seller, with descending and ascending dense ranks."""
    return route_by_group_size(
        orders, _PRODUCT_KEYS, _rank_few_sellers, _rank_many_sellers
    )


def pair_second_and_lowest_sellers(orders: DataFrame) -> DataFrame:
    """Pair each product's second-ranked and lowest-ranked sellers; ties yield every combination.

    A pair may contain the same seller twice, or a null seller id. Orders with a null product id
    are excluded. A product with many pairs is split across tasks, even if it has few orders.
    """
    ranks = rank_sellers(orders.filter(F.col("product_id").isNotNull()))
    candidates = materialize_if_large(
        ranks.filter((F.col("rank_desc") == 2) | (F.col("rank_asc") == 1))
    )
    return join_in_blocks(
        _select_second_ranked(candidates),
        _select_lowest_ranked(candidates),
        _PRODUCT_KEYS,
    )


def filter_different_seller_pairs(pairs: DataFrame) -> DataFrame:
    """Return pairs with two different, non-null seller ids, sorted by product."""
    filtered_pairs = pairs.filter(F.col("second_seller_id") != F.col("least_seller_id"))
    return filtered_pairs.orderBy(*pairs.columns)


def filter_by_product(df: DataFrame, product_id: int) -> DataFrame:
    """Filter orders or seller pairs to a single product."""
    return df.filter(F.col("product_id") == product_id)


def second_and_least(orders: DataFrame) -> DataFrame:
    """Return sorted pairs of second-ranked and lowest-ranked sellers where the two differ."""
    return filter_different_seller_pairs(pair_second_and_lowest_sellers(orders))


def _sum_by_product_and_seller(orders: DataFrame) -> DataFrame:
    return orders.groupBy("product_id", "seller_id").agg(
        F.sum("num_pieces_sold").alias("pieces")
    )


def _rank_few_sellers(orders: DataFrame) -> DataFrame:
    return dense_ranks(_sum_by_product_and_seller(orders), _PRODUCT_KEYS, "pieces")


def _rank_many_sellers(orders: DataFrame) -> DataFrame:
    ranks = dense_ranks_in_large_groups(
        _sum_by_product_and_seller(orders), _PRODUCT_KEYS, "pieces"
    )
    return ranks.withColumns(
        {name: F.col(name).cast("int") for name in ("rank_desc", "rank_asc")}
    )


def _select_second_ranked(ranks: DataFrame) -> DataFrame:
    seller_id = F.col("seller_id").alias("second_seller_id")
    return ranks.filter(F.col("rank_desc") == 2).select("product_id", seller_id)


def _select_lowest_ranked(ranks: DataFrame) -> DataFrame:
    seller_id = F.col("seller_id").alias("least_seller_id")
    return ranks.filter(F.col("rank_asc") == 1).select("product_id", seller_id)
