"""Tests for sales metrics, seller rankings and bill hashing, using synthetic orders."""

import hashlib
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallymill.plans import bills, sales, seller_ranking
from tallymill.sources.formats import write_sorted_parquet
from tests import samples
from tests.support import to_multiset, collect_rows, table

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


@pytest.fixture
def orders(spark):
    rows = [
        (1, 1, MONDAY, 3),
        (1, 1, MONDAY, -3),
        (1, 2, MONDAY, 6),
        (2, 3, MONDAY, 6),
        (99, 4, MONDAY, None),
        (None, 77, TUESDAY, 1),
        (None, None, TUESDAY, 1),
        (None, 4, None, 5),
    ]
    return samples.orders(spark, "product_id seller_id sale_date num_pieces_sold", rows)


@pytest.fixture
def products(spark):
    rows = [(1, "a", Decimal("0.10"))] * 2 + [
        (2, None, None),
        (3, "unsold", Decimal("5.00")),
    ]
    return table(
        spark, "product_id BIGINT, product_name STRING, price DECIMAL(12,2)", rows
    )


@pytest.fixture
def sellers(spark):
    return table(
        spark,
        "seller_id BIGINT, daily_target INT",
        [(1, 7), (2, 0), (3, None), (4, 10)],
    )


def test_overview_breaks_ties_with_nulls_last(orders, products, sellers):
    (overview,) = collect_rows(sales.overview(orders, products, sellers))
    assert overview == (8, 4, 4, 3, 3, 1, 3, pytest.approx(0.2))


def test_overview_without_orders(orders, products, sellers):
    overview_df = sales.overview(orders.limit(0), products, sellers)
    assert collect_rows(overview_df) == [(0, 4, 4, 3, 0, None, None, None)]


def test_exact_and_approximate_counts_are_zero_for_days_without_products(orders):
    assert collect_rows(sales.daily_products(orders)) == [
        (MONDAY, 3),
        (None, 0),
        (TUESDAY, 0),
    ]
    assert to_multiset(sales.estimate_daily_products(orders)) == to_multiset(
        [
            ("day", MONDAY, 5, 3),
            ("day", TUESDAY, 2, 0),
            ("day", None, 1, 0),
            ("all", None, 8, 3),
        ]
    )
    assert collect_rows(sales.estimate_daily_products(orders.limit(0))) == [
        ("all", None, 0, 0)
    ]


def test_quota_share_is_null_for_missing_or_zero_target(orders, sellers):
    assert to_multiset(sales.quota_share(orders, sellers)) == to_multiset(
        [(1, 0.0), (2, None), (3, None), (4, 0.5)]
    )


def test_sellers_are_ranked_within_each_day(orders, sellers):
    assert to_multiset(
        sales.compute_daily_quota_attainment(orders, sellers).drop("sale_date")
    ) == to_multiset([(1, 0, 0.0, 2), (2, 6, None, 1), (3, 6, None, 1), (4, 0, 0.0, 2)])


def test_revenue_has_one_row_per_catalogue_product(orders, products):
    assert to_multiset(sales.compute_product_revenue(orders, products)) == to_multiset(
        [(1, 3, 6, Decimal("0.60")), (2, 1, 6, None), (3, 0, 0, Decimal("0.00"))]
    )


def test_orphaned_orders_report_foreign_key_status(
    orders, products, sellers, either_size
):
    orphans_df = sales.find_orphaned_orders(orders, products, sellers)
    assert to_multiset(orphans_df.drop("product_id", "seller_id")) == to_multiset(
        [
            (4, "unknown", "ok"),
            (5, "missing", "unknown"),
            (6, "missing", "missing"),
            (7, "missing", "ok"),
        ]
    )


@pytest.fixture
def contested(spark):
    totals = {
        1: {10: 9, 11: 5, 12: 5, 13: 1, 14: 1},
        2: {10: 4, 11: 4},
        3: {10: 4, 11: 2},
        4: {10: 4, 11: 2, 12: 2},
        5: {10: 9, 11: -8, 12: None},
        6: {10: 9, None: 5, 12: 1},
        None: {10: 3, 11: 2, 12: 1},
    }
    rows = [
        (product, *seller_total)
        for product in totals
        for seller_total in totals[product].items()
    ]
    single_seller_rows = [(product, 10, 1) for product in range(100, 140)]
    return samples.orders(
        spark, "product_id seller_id num_pieces_sold", rows + single_seller_rows
    )


def test_null_total_ranks_lowest(contested, either_size):
    ranked_df = seller_ranking.rank_sellers(contested).filter("product_id IN (1, 5)")
    assert {(row.product_id, row.pieces): row[-2:] for row in ranked_df.collect()} == {
        (1, 9): (1, 3),
        (1, 5): (2, 2),
        (1, 1): (3, 1),
        (5, 9): (1, 3),
        (5, -8): (2, 2),
        (5, None): (3, 1),
    }


def test_ties_produce_all_pairs_of_distinct_sellers_per_product(contested, either_size):
    assert collect_rows(seller_ranking.second_and_least(contested)) == [
        *[
            (1, second_seller, lowest_seller)
            for second_seller in (11, 12)
            for lowest_seller in (13, 14)
        ],
        (4, 11, 12),
        (4, 12, 11),
        (5, 11, 12),
    ]


def test_pairs_for_rare_product_with_many_ties_spread_across_partitions(
    spark, either_size
):
    orders_df = spark.range(2_000_000).selectExpr(
        "if(id <= 2000, 0, 1 + id % 1000) AS product_id",
        "if(id <= 2000, id, 0) AS seller_id",
        "if(id = 0, 3, 1 + id % 2) AS num_pieces_sold",
    )
    pairs_df = seller_ranking.pair_second_and_lowest_sellers(orders_df)
    partition_sizes = [
        row["count"]
        for row in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == pairs_df.distinct().count() == 1_000_000
        and max(partition_sizes) < 400_000
    )


@pytest.mark.parametrize(
    "product, pairs", [(2, []), (3, [(3, 11, 11)]), (6, [(6, None, 12)])]
)
def test_single_product_pairs_include_self_pairs_and_null_sellers(
    contested, either_size, product, pairs
):
    orders_df = seller_ranking.filter_by_product(contested, product)
    assert (
        collect_rows(seller_ranking.pair_second_and_lowest_sellers(orders_df)) == pairs
    )


def test_hashes_bills_and_finds_duplicate_hashes(spark):
    def md5(text):
        return hashlib.md5(text.encode()).hexdigest()

    expected = {
        (0, "AñAÁa\nA"): md5(md5(md5("AñAÁa\nA"))),
        (2, "no capital"): "no capital",
        (-4, "A"): md5("A"),
        (6, md5("A")): md5("A"),
        (8, None): None,
        (9, None): None,
        (-1, "A"): hashlib.sha256(b"A").hexdigest(),
        (3, ""): hashlib.sha256(b"").hexdigest(),
    }
    orders_df = samples.orders(spark, "order_id bill_raw_text", list(expected))
    assert to_multiset(bills.hash_bills(orders_df)) == to_multiset(
        (order[0], bill_hash) for order, bill_hash in expected.items()
    )
    assert to_multiset(bills.find_duplicate_hashes(orders_df)) == to_multiset(
        [(md5("A"), 2), (None, 2)]
    )


def test_export_sorts_null_quantities_last_and_null_dates_first(spark, output):
    rows = [
        (None, MONDAY),
        (-1, MONDAY),
        (5, TUESDAY),
        (5, MONDAY),
        (5, None),
        (5, MONDAY),
    ]
    orders_df = samples.orders(spark, "num_pieces_sold sale_date", rows)
    exported_df = write_sorted_parquet(
        orders_df, sales.get_export_sort_order(), output
    ).orderBy("row_no")
    assert collect_rows(exported_df.select("row_no", "order_id")) == list(
        enumerate([4, 3, 5, 2, 1, 0], 1)
    )
