"""Tests for the sales, candy, match, postal area, post and episode jobs. All input data is synthetic."""

import json
from datetime import date
from pathlib import Path

import pytest

from tallymill.jobs import candy, matches, media, postal_areas, sales
from tallymill.queries import sales as sales_queries
from tallymill.sources.formats import write_files
from tests import samples
from tests.support import (
    assert_matches_sql,
    to_multiset,
    collect_rows,
    table,
    write_lines,
)


def test_sales_job_writes_all_detailed_reports(spark, data_dir, output):
    tables_dir = data_dir / "sf0.001"
    input_paths = (
        str(tables_dir / f"{name}.parquet")
        for name in ("shop_orders", "products", "sellers")
    )
    sales.report_sales(spark, *input_paths, output)
    for name, sql in {
        "daily_products": sales_queries.SALES_DAILY_PRODUCTS_SQL,
        "quota_share": sales_queries.SALES_QUOTA_SHARE_SQL,
        "second_and_least": sales_queries.SALES_SECOND_AND_LEAST_SQL,
        "second_and_least_product": sales_queries.SALES_SECOND_AND_LEAST_PRODUCT_SQL,
        "bill_duplicates": sales_queries.BILL_HASH_DUPLICATES_SQL,
    }.items():
        assert_matches_sql(spark.read.parquet(f"{output}/{name}"), sql, tables_dir)


def test_sales_job_accepts_string_typed_columns(spark, tmp_path, output):
    order_columns = "order_id product_id seller_id day num_pieces_sold bill_raw_text"
    inputs = {
        order_columns: [
            (n, 0, n, "2024-01-01", quantity, "A")
            for n, quantity in enumerate([9, 10, 11])
        ],
        "product_id price": [(0, "2.5")],
        "seller_id daily_target": [(0, 90)],
    }
    paths = [str(tmp_path / str(i)) for i in range(3)]
    for path, (column_names, rows) in zip(paths, inputs.items()):
        schema = ", ".join(f"{name} STRING" for name in column_names.split())
        write_files(table(spark, schema, [tuple(map(str, row)) for row in rows]), path)
    assert (
        sales.report_sales(spark, *paths, output, date_column="day").first().avg_revenue
        == 25
    )
    assert collect_rows(spark.read.parquet(f"{output}/second_and_least")) == [
        ("0", "1", "0")
    ]
    assert collect_rows(spark.read.parquet(f"{output}/quota_share")) == [("0", 0.1)]


@pytest.fixture
def tallies(tmp_path):
    header = "Where,Shade,Sweets"
    write_lines(
        tmp_path / "candy" / "1.csv",
        [header, "CA,Teal,10", 'CA,"Rust, dark",', "ca,,0"],
    )
    return write_lines(
        tmp_path / "candy" / "2.csv", [header, "CA,Teal,15", "TX ,Teal,1"]
    )


def test_count_candy_counts_records_instead_of_summing_quantities(
    spark, tallies, output
):
    counts_df = candy.count_candy(spark, tallies, output)
    assert collect_rows(counts_df)[:3] == [
        ("CA", "CA", "Teal", 2),
        ("CA", "CA", "Rust, dark", 0),
        ("all", "CA", "Teal", 2),
    ]
    assert to_multiset(spark.read.parquet(f"{output}/counts_groups")) == to_multiset(
        [("all", 4), ("CA", 2)]
    )


def test_state_codes_with_leading_zeros_remain_distinct(spark, tmp_path, output):
    input_dir = write_lines(
        tmp_path / "codes" / "1.csv", ["state,color,count", "06,1,5", "6,01,7"]
    )
    counts_df = candy.count_candy(spark, input_dir, output)
    assert to_multiset(counts_df) == to_multiset(
        [("all", "06", "1", 1), ("all", "6", "01", 1)]
    )


def test_candy_statistics_are_sorted_by_mean_ascending(spark, tallies, output):
    stats_df = candy.describe_candy(spark, tallies, output, ["CA", "ca", "TX"]).filter(
        "scope <> 'all'"
    )
    assert collect_rows(stats_df.drop("scope")) == [
        ("CA", "Rust, dark", None, None, None, 0),
        ("ca", None, 0, 0, 0.0, 1),
        ("CA", "Teal", 10, 15, 12.5, 2),
    ]


def test_candy_tables_match_and_drop_deletes_only_managed_files(spark, tallies, output):
    candy.build_candy_catalog(spark, tallies, output)
    totals_df = candy.build_candy_catalog(spark, tallies, output)
    expected_groups = [
        ("CA", "Teal", 2, 25),
        ("CA", "Rust, dark", 1, None),
        ("ca", None, 1, 0),
    ]
    assert to_multiset(totals_df.drop("table_kind")) == to_multiset(
        [*expected_groups, ("TX ", "Teal", 1, 1)] * 2
    )
    for table_type in ("managed", "external"):
        spark.sql(f"DROP TABLE candy.{table_type}_tallies")
    assert (
        not list(Path(output).rglob("*.parquet"))
        and len(list(Path(tallies).iterdir())) == 2
    )


def test_team_report_also_writes_match_results(spark, tmp_path, output):
    input_dir = write_lines(
        tmp_path / "in" / "l.txt", ["cut", "1::1990-91::1::Reds::Blues::1::2::d::0"]
    )
    teams_df = matches.report_teams(spark, input_dir, output, ["Blues"])
    assert collect_rows(teams_df) == [("Blues", 1, "1990-91", 2)]
    results_df = spark.read.parquet(f"{output}/results")
    assert collect_rows(results_df) == [
        ("l.txt", 2, "1990-91", "1", "Reds", 1, 2, "Blues")
    ]


AREA_LINES = [
    '{"zip": "1", "pop": 20000, "state": "WI", "note": {"B": 1, "b": 2}, "": 1, "a.b": [[1.5]]}',
    '{"zip": "2", "pop": "7", "state": "WI", "POP": 9, "mixed": 1}',
    '{"zip": "3", "pop": 3, "state": "TX", "mixed": [true]}',
    '[{"pop": 5, "state": "WI"}]',
    '{"pop": 5, "state": "WI"',
    "",
]


def test_population_report_infers_schema_and_skips_malformed_lines(
    spark, tmp_path, output
):
    input_dir = write_lines(tmp_path / "in" / "a.json", AREA_LINES)
    assert to_multiset(
        postal_areas.report_population(spark, input_dir, output)
    ) == to_multiset(
        [
            ("one_state", "WI", 20000),
            ("top_states", "WI", 20000),
            ("top_states", "TX", 3),
        ]
    )
    assert spark.read.parquet(f"{output}/populous").count() == 1
    extra_fields_df = spark.sql(
        "SELECT note, `a.b`, mixed FROM postal_areas ORDER BY zip"
    )
    assert collect_rows(extra_fields_df) == [
        ('{"B":1,"b":2}', [[1.5]], None),
        (None, None, "1"),
        (None, None, "[true]"),
    ]


def test_area_load_quarantines_invalid_lines_unchanged(spark, tmp_path, output):
    input_dir = write_lines(tmp_path / "in" / "a.json", AREA_LINES)
    assert postal_areas.load_area_files(spark, input_dir, output).count() == len(
        AREA_LINES
    )
    assert to_multiset(spark.read.parquet(f"{output}/areas")) == to_multiset(
        [("1", None, None, 20000, "WI"), ("3", None, None, 3, "TX")]
    )
    assert to_multiset(spark.read.parquet(f"{output}/quarantine")) == to_multiset(
        ("a.json", line_no, AREA_LINES[line_no - 1], outcome)
        for line_no, outcome in [(2, "bad_type"), (4, "broken"), (5, "broken")]
    )


def test_posts_are_enriched_and_sorted_by_id_descending(spark, tmp_path, output):
    posts = [
        {
            "Id": 9,
            "First": "Ana ",
            "Last": "Ruiz",
            "Hits": 10000,
            "Campaigns": ["web", None],
        },
        {"Id": 10, "First": "Bo", "Hits": 10001, "Campaigns": []},
        {"Id": 2},
    ]
    input_dir = write_lines(tmp_path / "in" / "posts.json", map(json.dumps, posts))
    assert collect_rows(media.enrich_posts(spark, input_dir, output)) == [
        (10, [], 20002, True, None),
        (9, ["web", None], 20000, False, "Ana Ruiz9"),
        (2, None, None, None, None),
    ]


def test_seasons_sort_numerically_when_inferred_as_strings(spark, tmp_path, output):
    lines = [
        "title,season,score",
        "a,10,7.0",
        "b,2,8.0",
        "c,2,9.0",
        "d,2,",
        "e,3,",
        "f,special,1",
    ]
    input_dir = write_lines(tmp_path / "in" / "episodes.csv", lines)
    ratings_df = media.rate_seasons(spark, input_dir, output, rating_column="score")
    assert collect_rows(ratings_df) == [(None, 1.0), (2, 8.5), (3, None), (10, 7.0)]


@pytest.fixture
def awkward_orders(spark, tmp_path):
    bills = [' "q",\\ \r\n😀 ', ' "q",\\ \r\n😀 ', "", None]
    rows = [(1, date(2024, 1, 1), bill) for bill in bills]
    orders_df = samples.orders(spark, "order_id sale_date bill_raw_text", rows)
    write_files(orders_df, str(tmp_path / "orders"))
    return orders_df
