"""Tests for access log parsing and reports. All lines, including malformed ones, are synthetic."""

import time
from datetime import date, datetime

import pytest

from tallymill.plans import access_log
from tests.samples import make_log_line
from tests.support import to_multiset, make_numbered_lines_df, collect_rows

SAMPLE_TIMESTAMP = datetime(2023, 7, 1, 9, 15)
VALID_ROW = (
    "10.0.0.1",
    "-",
    "-",
    SAMPLE_TIMESTAMP,
    "GET",
    "/index.html",
    "HTTP/1.1",
    200,
    10,
)
MALFORMED_ROW = ("", "", "", None, "", "", "", None, None)


def parse_lines(spark, lines, **options):
    return access_log.parse(make_numbered_lines_df(spark, lines), **options)


def collect_parsed_fields(spark, lines, *columns):
    return collect_rows(
        parse_lines(spark, lines)
        .orderBy("line_no")
        .select(*columns or access_log.FIELDS)
    )


def test_parse_extracts_first_request_anywhere_in_line(spark):
    lines = [
        make_log_line(),
        make_log_line(time="01/Jul/2023:09:15:00 +0530"),
        f'junk before {make_log_line()} "referrer" "agent, v1"',
        make_log_line().replace(" ", "\t"),
        f"{make_log_line()} {make_log_line(host='second')}",
    ]
    assert collect_parsed_fields(spark, lines) == [VALID_ROW] * len(lines)


def test_parse_drops_malformed_lines_only_when_requested(spark):
    lines = [
        "",
        "junk",
        make_log_line(request="GET /old"),
        make_log_line(request="GET /a b HTTP/1.1"),
    ]
    assert collect_parsed_fields(spark, lines) == [MALFORMED_ROW] * len(lines)
    assert (
        parse_lines(spark, [*lines, make_log_line()], drop_malformed=True).count() == 1
    )


def test_parse_nulls_invalid_values_and_preserves_valid_edge_cases(spark):
    lines = [
        make_log_line(time="31/Feb/2024:10:00:00 -0400", status="-", size="-"),
        make_log_line(
            request='GET /a,b?"é"=$1 HTTP/1.1', status=str(2**31), size=str(2**40)
        ),
    ]
    assert collect_parsed_fields(spark, lines, "ts", "resource", "status", "size") == [
        (None, "/index.html", None, None),
        (SAMPLE_TIMESTAMP, '/a,b?"é"=$1', None, 2**40),
    ]


def test_parse_handles_very_long_lines_in_linear_time(spark):
    start_time = time.monotonic()
    lines = ["x" * 500_000 + " " + make_log_line(), "x " * 250_000]
    assert collect_parsed_fields(spark, lines) == [VALID_ROW, MALFORMED_ROW]
    assert time.monotonic() - start_time < 30


@pytest.fixture
def log(spark):
    lines = [
        make_log_line("b", request="GET /z HTTP/1.1", size="70"),
        make_log_line("b", request="GET /z HTTP/1.1", status="404", size="-"),
        make_log_line(
            "b", time="01/Jul/2024:10:00:00 -0400", request="PUT /y HTTP/2", size="70"
        ),
        make_log_line(
            "a", time="02/Jul/2024:10:30:00 -0400", request="GET /y HTTP/2", size="0"
        ),
        make_log_line("a", time="99/Jul/2024:10:30:00 -0400", status="99", size="-"),
        "junk",
    ]
    return parse_lines(spark, lines)


def test_traffic_report_aggregates_and_sorts_each_section(log):
    rows_by_report = {}
    for report, item, n in access_log.traffic_report(log).collect():
        rows_by_report.setdefault(report, []).append((item, n))
    assert rows_by_report == {
        "protocol": [("", 1), ("HTTP/1.1", 3), ("HTTP/2", 2)],
        "status": [(None, 1), ("99", 1), ("200", 3), ("404", 1)],
        "method": [("", 1), ("GET", 4), ("PUT", 1)],
        "host": [("b", 3), ("a", 2), ("", 1)],
        "hour": [(None, 2), ("9", 2), ("10", 2)],
        "day": [("07-01", 3), (None, 2), ("07-02", 1)],
        "day_404": [("07-01", 1)],
        "top_resource": [("/y", 2)],
        "largest_transfer": [("/y", 70)],
    }


def test_traffic_report_can_separate_years_and_sort_by_count(log):
    report_df = access_log.traffic_report(
        log, ["day_404", "status"], separate_years=True, all_by_count=True
    )
    assert collect_rows(report_df)[:2] == [
        ("day_404", "2023-07-01", 1),
        ("status", "200", 3),
    ]
    with pytest.raises(ValueError, match="Choose reports"):
        access_log.traffic_report(log, ["browser"])


def test_daily_health_excludes_null_timestamps(log):
    assert to_multiset(access_log.daily_health(log)) == to_multiset(
        [
            (date(2023, 7, 1), 2, 1, 70, 1, 0.5),
            (date(2024, 7, 1), 1, 1, 70, 0, 0.0),
            (date(2024, 7, 2), 1, 1, 0, 0, 0.0),
        ]
    )


def test_resources_with_equal_bytes_share_a_rank(log):
    assert to_multiset(access_log.resource_bytes(log)) == to_multiset(
        [("/z", 2, 70, 70, 1), ("/y", 2, 70, 70, 1), ("/index.html", 1, 0, None, 2)]
    )
