"""Tests for the fire call jobs, using synthetic emergency calls."""

from datetime import datetime
from pathlib import Path

import pytest

from tallymill.jobs import fire_calls as jobs
from tallymill.plans import fire_calls
from tallymill.sources.formats import CSV, JSON, PARQUET, read_files, write_files
from tests import samples
from tests.support import to_multiset, collect_rows, get_version_types, write_lines

RECORDS = [
    {
        "row_id": "a",
        "call_type": "Alarm",
        "call_date": "02/03/2018",
        "delay_minutes": 6.5,
    },
    {
        "row_id": "b",
        "call_type": "Medical Incident",
        "call_date": "02/03/2019",
        "zipcode": 94100,
    },
    {
        "row_id": "c",
        "address": 'Rear, "the old\nmill"',
        "call_date": "x",
        "delay_minutes": 1.5,
    },
]


@pytest.fixture
def call_files(spark, tmp_path):
    calls_dir = tmp_path / "calls"
    write_files(samples.calls(spark, *RECORDS), str(calls_dir), CSV)
    return calls_dir


def test_profile_maps_columns_by_position_and_tolerates_invalid_values(
    spark, call_files, output
):
    write_lines(
        call_files / "other.csv", ["some,other,names", "not a number,E1,7,Alarm"]
    )
    profile_df = jobs.profile_calls(spark, str(call_files), output, multiline=True)
    assert collect_rows(profile_df) == [
        (["Alarm", "Medical Incident"], 2, 2, 1, [2018, 2019], None, 4.0, 1.5, 6.5)
    ]
    expected_counts = {
        "responses": 4,
        "other_types": 2,
        "slow_responses": 1,
        "top_types": 2,
    }
    assert {
        name: spark.read.parquet(f"{output}/{name}").count() for name in expected_counts
    } == expected_counts


def test_year_report_exports_all_years_in_three_formats_without_duplicates(
    spark, call_files, output
):
    jobs.report_call_year(spark, str(call_files), output, multiline=True)
    report_df = jobs.report_call_year(
        spark, str(call_files), output, year=2019, multiline=True
    )
    assert report_df.first() == ("call_type", "Medical Incident", 1, None)
    assert spark.read.parquet(f"{output}/neighborhood_zip").first() == (None, None, 2)
    expected = to_multiset(
        (record["row_id"], record.get("address")) for record in RECORDS
    )
    export_formats = {
        "parquet": PARQUET,
        "json": JSON,
        "csv": CSV.having(header=False, multiLine=True),
    }
    for name, file_format in export_formats.items():
        exported_df = read_files(
            spark, f"{output}/{name}", file_format, fire_calls.COLUMNS
        )
        assert to_multiset(exported_df.select("row_id", "address")) == expected


def test_exports_preserve_leading_zeros_in_codes(spark, tmp_path, output):
    calls_df = samples.calls(
        spark, {"station_area": "06", "box": "0123", "zipcode": 94100}
    )
    write_files(calls_df, str(tmp_path / "calls"), CSV)
    jobs.report_call_year(spark, str(tmp_path / "calls"), output)
    exported_dfs = [
        read_files(spark, f"{output}/parquet", PARQUET),
        read_files(spark, f"{output}/json", JSON),
        read_files(
            spark, f"{output}/csv", CSV.having(header=False), fire_calls.COLUMNS
        ),
    ]
    for exported_df in exported_dfs:
        assert collect_rows(exported_df.select("station_area", "box", "zipcode")) == [
            ("06", "0123", 94100)
        ]


@pytest.mark.parametrize("order", [["sent", "resent", "resent"], ["resent", "sent"]])
def test_merge_keeps_latest_response_regardless_of_load_order(
    spark, tmp_path, output, order
):
    def make_response(row_id, available_at, call_type):
        return {
            "row_id": row_id,
            "available_dt_tm": available_at,
            "call_type": call_type,
        }

    deliveries = {
        "sent": [
            make_response("a", "12/31/2017 11:00:00 PM", "old"),
            make_response("b", "pending", "only"),
        ],
        "resent": [
            make_response("a", "01/01/2018 12:10:00 AM", "new"),
            make_response("a", None, "timeless"),
        ]
        + [make_response(None, None, "no id")] * 2,
    }
    for name in order:
        write_files(samples.calls(spark, *deliveries[name]), str(tmp_path / name), CSV)
        current_df = jobs.merge_call_files(spark, str(tmp_path / name), name, output)
    assert len(current_df.columns) == 29
    assert to_multiset(
        current_df.select("row_id", "available_ts", "call_type")
    ) == to_multiset([("a", datetime(2018, 1, 1, 0, 10), "new"), ("b", None, "only")])
    assert to_multiset(
        spark.read.parquet(f"{output}/rejected").select("call_type")
    ) == {("no id",): 2}
    assert to_multiset(jobs.read_current_responses(spark, output)) == to_multiset(
        current_df
    )
    version_types = get_version_types(Path(output, "responses"))
    assert version_types == ["snapshot", "changes", "snapshot"][: len(order)]


def test_model_delays_saves_model_and_error_metrics(spark, tmp_path, output):
    write_files(samples.calls(spark, *RECORDS), str(tmp_path / "calls"))
    predictions_df = jobs.model_delays(spark, str(tmp_path / "calls"), output)
    assert to_multiset(predictions_df.select("predicted_delay")) == {(6.5,): 3}
    assert ("call_type", "Alarm", 0.0) in to_multiset(
        spark.read.parquet(f"{output}/model")
    )
    error_metrics_df = spark.read.parquet(f"{output}/errors")
    assert to_multiset(error_metrics_df) == to_multiset(
        [(True, 1, 0.0, 0.0), (False, 1, 5.0, 5.0)]
    )
