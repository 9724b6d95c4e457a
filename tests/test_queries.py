"""Tests for the named queries on the sample tables, using reference SQL or error bounds."""

import sys
from bisect import bisect_left, bisect_right
from functools import partial

import pytest

from tallymill.cli import get_queries_by_name
from tallymill.queries import access_log, census, fire_calls, sales, traffic
from tallymill.session import overridden
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    get_physical_plan,
    collect_rows,
    run_cases_concurrently,
)

QUERIES = get_queries_by_name()
SQL_BY_QUERY = {
    name: vars(sys.modules[query.__module__]).get(f"{name.upper()}_SQL")
    for name, query in QUERIES.items()
}

SLOW_OPERATORS = ["Python", "CartesianProduct", "NestedLoopJoin"]

# Queries whose execution plan depends on input size or key skew.
SIZE_DEPENDENT_QUERIES = [
    "census_neighborhoods",
    "census_partition_replace",
    "census_rows_with_total",
    "log_resource_bytes",
    "sales_daily_quota",
    "sales_reference_audit",
    "sales_second_and_least",
    "sales_second_and_least_product",
    "sales_seller_ranks",
    "sales_sorted_export",
    "staff_join_report",
    "text_vocabulary",
    "web_postcode_traffic",
]

# Expected sort order per query, as (column, descending). Nulls sort as the lowest value.
SORT_ORDER_BY_QUERY = {
    "log_status_counts": ("status", False),
    "log_method_counts": ("method", False),
    "log_top_hosts": ("n", True),
    "log_hourly_traffic": ("n", True),
    "log_daily_traffic": ("n", True),
    "log_daily_errors": ("n", True),
    "fire_busiest_months": ("n", True),
    "fire_busiest_weeks": ("n", True),
    "fire_busiest_neighborhoods": ("n", True),
    "fire_slowest_neighborhoods": ("avg_delay", True),
}


@pytest.fixture(scope="module")
def tables(data_dir):
    return data_dir / "sf0.01"


def run_duckdb_query(tables, sql: str) -> list[tuple]:
    with connect_duckdb(tables) as connection:
        return connection.sql(sql).fetchall()


def compare(spark, tables, unwanted: list[str], name: str) -> None:
    result_df = QUERIES[name](spark, str(tables))
    plan = get_physical_plan(result_df)
    assert not [operator for operator in unwanted if operator in plan]
    assert_matches_sql(result_df, SQL_BY_QUERY[name], tables)


@pytest.fixture(scope="module")
def compared(request, spark, tables):
    return run_cases_concurrently(
        request, partial(compare, spark, tables, SLOW_OPERATORS)
    )


@pytest.fixture(scope="module")
def compared_as_if_large(request, spark, tables):
    disallowed_operators = [*SLOW_OPERATORS, "Broadcast"]
    with overridden(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        return run_cases_concurrently(
            request, partial(compare, spark, tables, disallowed_operators)
        )


@pytest.mark.parametrize("name", [name for name in QUERIES if SQL_BY_QUERY[name]])
def test_query_matches_reference_sql_and_avoids_slow_operators(compared, name):
    compared[name].result()


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_input_plan_matches_reference_sql(compared_as_if_large, name):
    compared_as_if_large[name].result()


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tables):
    plan = get_physical_plan(sales.sales_second_and_least_product(spark, str(tables)))
    assert "EqualTo(product_id,0)" in plan and "bill_raw_text" not in plan
    plan = get_physical_plan(fire_calls.fire_slow_responses(spark, str(tables)))
    assert (
        "GreaterThan(delay_minutes,5.0)" in plan
        and "struct<row_id:string,delay_minutes" in plan
    )


@pytest.mark.parametrize("query", [access_log.log_parse, census.census_clean])
def test_parsing_does_not_shuffle_regardless_of_input_size(spark, data_dir, query):
    for scale_factor in ("sf0.001", "sf0.1"):
        assert "Exchange" not in get_physical_plan(
            query(spark, str(data_dir / scale_factor))
        )


def test_district_filter_uses_partition_pruning(spark, tables):
    plan = get_physical_plan(census.census_stats_selected(spark, str(tables)))
    assert "PartitionFilters: [district" in plan


def test_log_regex_is_evaluated_once_despite_filters(spark, tables):
    assert (
        get_physical_plan(access_log.log_daily_health(spark, str(tables))).count(
            "regexp_replace"
        )
        == 1
    )


def test_individual_traffic_queries_avoid_unnecessary_work(spark, tables):
    assert "Aggregate" not in get_physical_plan(
        traffic.log_largest_transfer(spark, str(tables))
    )
    (input_file,) = traffic.log_top_resource(spark, str(tables)).inputFiles()
    assert input_file.endswith("access_log.parquet")
    assert "StringContains(line,404)" in get_physical_plan(
        traffic.log_daily_errors(spark, str(tables))
    )


@pytest.mark.parametrize("name", SORT_ORDER_BY_QUERY)
def test_rows_are_sorted_in_expected_order(spark, tables, name):
    column, descending = SORT_ORDER_BY_QUERY[name]
    values = [row[column] for row in QUERIES[name](spark, str(tables)).collect()]
    sorted_values = sorted(
        values, key=lambda value: (value is not None, value), reverse=descending
    )
    assert values == sorted_values and len(set(values)) > 1


def test_preview_returns_five_distinct_log_lines(spark, tables):
    preview = collect_rows(access_log.log_preview(spark, str(tables)))
    assert len(set(preview)) == 5 and set(preview) <= set(
        run_duckdb_query(tables, "FROM access_log")
    )


def test_approx_daily_product_counts_are_within_five_percent(spark, tables):
    counts_sql = "count(*), count(DISTINCT product_id) FROM shop_orders"
    sql = f"SELECT 'day', sale_date, {counts_sql} GROUP BY 2 UNION ALL SELECT 'all', NULL, {counts_sql}"
    exact_counts = {row[:3]: row[3] for row in run_duckdb_query(tables, sql)}
    estimates = collect_rows(sales.sales_daily_products_approx(spark, str(tables)))
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        assert row[3] == pytest.approx(exact_counts[row[:3]], rel=0.05, abs=2)


def test_frequent_resources_are_included_and_rare_ones_excluded(spark, tables):
    sql = f"SELECT resource, requests FROM ({access_log.LOG_RESOURCE_BYTES_SQL})"
    exact_counts = dict(run_duckdb_query(tables, sql))
    total = sum(exact_counts.values())
    estimates = access_log.log_frequent_resources_approx(spark, str(tables)).collect()
    assert {name for name, n in exact_counts.items() if n >= 0.002 * total} <= {
        r.resource for r in estimates
    }
    for row in estimates:
        assert (
            exact_counts[row.resource] >= 0.001 * total and row.total_requests == total
        )
        assert abs(row.approx_requests - exact_counts[row.resource]) <= 0.001 * total


def test_approx_delay_percentiles_are_within_rank_tolerance(spark, tables):
    sql = """SELECT neighborhood, list_sort(list(delay_minutes)) FROM fire_calls
             WHERE isfinite(delay_minutes) GROUP BY 1"""
    delays = dict(run_duckdb_query(tables, sql))
    estimates = fire_calls.fire_delay_percentiles_approx(spark, str(tables)).collect()
    assert {row.neighborhood: row.n for row in estimates} == {
        k: len(v) for k, v in delays.items()
    }
    for row in estimates:
        sorted_delays = delays[row.neighborhood]
        tolerance = 0.001 * row.n + 1
        for estimate, quantile in [(row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)]:
            min_rank = bisect_left(sorted_delays, estimate) + 1
            max_rank = bisect_right(sorted_delays, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * row.n <= max_rank + tolerance
            )
