"""Tests for the fire call reports, using synthetic emergency call data."""

import math
from datetime import date

import pytest

from tallymill.plans import fire_calls
from tests import samples
from tests.support import to_multiset, collect_rows


@pytest.fixture
def calls(spark):
    columns = "call_number unit_id call_type call_date city neighborhood num_alarms delay_minutes"
    rows = [
        (1, "E1", "Medical Incident", "12/31/2018", "San Francisco", "Hill", 1, 5.0),
        (1, "E1", "medical incident", "01/01/2018", "San Francisco", "Hill", 2, 7.0),
        (1, "E2", "", "2018-01-01", "San Francisco", "Hill", 1, -3.0),
        (2, None, None, "03/04/2018", "SF", "", None, math.nan),
        (None, "E3", "Alarm", "01/01/2019", "San Francisco", "Bay", 1, None),
    ]
    return samples.calls(spark, *(dict(zip(columns.split(), row)) for row in rows))


def test_filters_are_exact_and_exclude_null_and_nan(calls):
    other_types_df = fire_calls.other_types(calls).select("call_type")
    assert to_multiset(other_types_df) == to_multiset(
        [("medical incident",), ("",), ("Alarm",)]
    )
    assert collect_rows(fire_calls.slow_responses(calls)) == [(None, 7.0)]


def test_top_types_breaks_ties_in_code_point_order(calls):
    assert collect_rows(fire_calls.top_types(calls, k=2)) == [("", 1), ("Alarm", 1)]


def test_profile_treats_empty_strings_and_nan_as_missing(calls):
    expected_types = ["Alarm", "Medical Incident", "medical incident"]
    timestamped_df = fire_calls.with_timestamps(calls)
    assert collect_rows(fire_calls.profile(timestamped_df)) == [
        (expected_types, 3, 2, 1, [2018, 2019], 5, 3.0, -3.0, 7.0)
    ]
    assert collect_rows(fire_calls.profile(timestamped_df.limit(0))) == [
        ([], 0, 0, 0, [], None, None, None, None)
    ]


def test_year_report_assigns_last_day_of_2018_to_iso_week_one(calls):
    report = fire_calls.year_report(calls, reports=fire_calls.YEAR_REPORTS[2:])
    assert collect_rows(report) == [
        ("city_neighborhood", "Hill", 2, None),
        ("neighborhood_delay", "Hill", 2, 6.0),
        ("neighborhood_delay", None, 1, None),
        ("week", "1", 2, None),
        ("week", "9", 1, None),
    ]


def test_year_report_supports_day_first_date_format(calls):
    months = fire_calls.year_report(calls, reports=["month"], date_layout="dd/MM/yyyy")
    assert collect_rows(months.select("item")) == [("1",), ("4",)]


def test_call_summary_ignores_duplicate_responses(calls):
    assert to_multiset(fire_calls.summarize_calls(calls.union(calls))) == to_multiset(
        [
            (1, date(2018, 1, 1), 2, 2, -3.0, 7.0),
            (2, date(2018, 3, 4), 0, None, None, None),
        ]
    )


def test_percentiles_include_only_finite_delays(calls):
    assert collect_rows(fire_calls.estimate_delay_percentiles(calls)) == [
        ("Hill", 3, 5.0, 7.0, 7.0)
    ]


@pytest.mark.parametrize(
    "pairs, strength",
    [
        ("a1 a1 b2 c3", 1.0),
        ("a1 a2 b1 b2", 0.0),
        ("a1 a1 a1 a2 b1 b2 b2 b2", 0.5),
        ("a1 a2", None),
    ],
)
def test_cramers_v_measures_neighborhood_zip_association(spark, pairs, strength):
    records = [
        {"neighborhood": name, "zipcode": int(code)} for name, code in pairs.split()
    ]
    result = fire_calls.compute_neighborhood_zip_association(
        samples.calls(spark, *records, {})
    ).first()
    assert (result.n, result.cramers_v) == (len(records), pytest.approx(strength))


def test_timestamp_audit_distinguishes_missing_from_unparseable(spark):
    calls = samples.calls(
        spark,
        {
            "call_date": "02/03/2018",
            "watch_date": "",
            "available_dt_tm": "02/03/2018 01:00:00 PM",
        },
        {"call_date": "02/30/2018", "available_dt_tm": "02/03/2018 13:00:00 PM"},
        {"call_date": "2/3/2018"},
    )
    assert collect_rows(fire_calls.audit_timestamps(calls)) == [
        ("call_date", 0, 2, 1),
        ("watch_date", 2, 1, 0),
        ("available_dt_tm", 1, 1, 1),
    ]
