"""End-to-end tests for the log, account and text jobs. All input data is synthetic."""

from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tallymill.jobs import access_log, accounts, web, words
from tests.samples import make_account_line, make_log_line
from tests.support import (
    to_multiset,
    collect_rows,
    table,
    get_version_types,
    write_lines,
)

INVALID_TIMESTAMP_LINE = make_log_line(
    "b", time="31/Feb/2024:00:00:00 -0400", status="-"
)
INVALID_STATUS_LINE = make_log_line(
    "b", request="GET /a.jpg?also=b.jpg HTTP/1.1", status="-"
)


@pytest.fixture
def logs(tmp_path):
    late_line = make_log_line(
        "a", "7", "31/Dec/2022:23:59:59 -0400", "GET /x,y.html HTTP/1.0", size="-"
    )
    write_lines(tmp_path / "logs" / "1.log", [make_log_line("a", "7"), "", late_line])
    return write_lines(
        tmp_path / "logs" / "2.log", [INVALID_TIMESTAMP_LINE, INVALID_STATUS_LINE]
    )


def test_traffic_report_reads_all_files_without_splitting_on_commas(
    spark, logs, output
):
    report_df = access_log.report_traffic(spark, logs, output)
    assert collect_rows(report_df.filter("report = 'host'").drop("report")) == [
        ("a", 2),
        ("b", 2),
        ("", 1),
    ]
    assert report_df.select("report").distinct().count() == 8


def test_each_log_line_is_loaded_or_quarantined_exactly_once_after_rerun(
    spark, logs, output
):
    access_log.load_log_files(spark, logs, output)
    counts_df = access_log.load_log_files(spark, logs, output)
    assert to_multiset(
        counts_df.filter("file_name = '1.log'").drop("file_name")
    ) == to_multiset([("loaded", 2), ("no_match", 1)])
    requests_df = access_log.read_loaded_requests(spark, output)
    assert to_multiset(
        requests_df.select("line_no", "size", "year", "month")
    ) == to_multiset([(1, 10, 2023, 7), (3, None, 2022, 12)])
    assert list(
        Path(output, "log").glob("delivery=*/table=requests/year=2022/month=12")
    )
    assert sorted(collect_rows(access_log.read_quarantined_lines(spark, output))) == [
        ("1.log", 2, "", "no_match"),
        ("2.log", 1, INVALID_TIMESTAMP_LINE, "bad_time"),
        ("2.log", 2, INVALID_STATUS_LINE, "bad_status"),
    ]


def test_reloaded_delivery_overwrites_only_its_own_partition(spark, tmp_path, output):
    july_line = make_log_line()
    august_line = make_log_line(time="02/Aug/2023:00:00:00 -0400")
    for name, lines in [
        ("07", [july_line]),
        ("08", [august_line, "junk"]),
        ("08", [august_line, july_line]),
    ]:
        access_log.load_log_files(
            spark, write_lines(tmp_path / name / f"{name}.log", lines), output
        )
    requests_df = access_log.read_loaded_requests(spark, output).select(
        "file_name", "month"
    )
    assert to_multiset(requests_df) == to_multiset(
        [("07.log", 7), ("08.log", 8), ("08.log", 7)]
    )
    assert access_log.read_quarantined_lines(spark, output).count() == 0
    with pytest.raises(ValueError, match="Name a delivery"):
        access_log.load_log_files(spark, str(tmp_path / "07"), output, "../other")


def test_address_export_does_not_overwrite_existing_output(spark, logs, output):
    assert to_multiset(web.export_addresses(spark, logs, output)) == to_multiset(
        [("a", 2), ("b", 2), ("", 1)]
    )
    original_contents = {path: path.read_bytes() for path in Path(output).iterdir()}
    with pytest.raises(AnalysisException, match="already exists"):
        web.export_addresses(spark, f"{logs}/1.log", output)
    assert {
        path: path.read_bytes() for path in Path(output).iterdir()
    } == original_contents


def test_log_search_reports_matching_line_count(spark, logs, output):
    assert collect_rows(web.search_log_files(spark, logs, output)) == [
        (INVALID_STATUS_LINE,)
    ]
    assert collect_rows(spark.read.parquet(f"{output}/total")) == [(1,)]


def test_account_activity_includes_source_file_and_line_number(
    spark, tmp_path, logs, output
):
    accounts_dir = write_lines(
        tmp_path / "accounts" / "a.csv",
        ["", make_account_line(7), make_account_line(8), "7,"],
    )
    assert to_multiset(
        web.report_account_activity(spark, logs, accounts_dir, output)
    ) == to_multiset(
        [
            ("a.csv", 2, "7", "Ana", "Ruiz", "1 Elm Road", "01001", 2),
            ("a.csv", 4, "7", None, None, None, None, 2),
        ]
    )


@pytest.mark.parametrize("order", [["06", "07", "07"], ["07", "06"]])
def test_merge_keeps_latest_account_record_regardless_of_load_order(
    spark, tmp_path, output, order
):
    invalid_lines = [
        "2,short",
        make_account_line(2, street="Oak Way, 2"),
        make_account_line(""),
        "",
    ]
    write_lines(
        tmp_path / "06.csv", [make_account_line(1, "Old"), make_account_line(2, "Kept")]
    )
    write_lines(
        tmp_path / "07.csv",
        [make_account_line(1, "New"), make_account_line(1, ""), *invalid_lines],
    )
    for month in order:
        current_df = accounts.merge_account_files(
            spark, str(tmp_path / f"{month}.csv"), output
        )
    assert to_multiset(
        current_df.select("user_id", "first_name", "file_name", "line_no")
    ) == to_multiset([("1", "", "07.csv", 2), ("2", "Kept", "06.csv", 2)])
    assert to_multiset(
        accounts.read_rejected_lines(spark, output).select("line")
    ) == to_multiset(zip(invalid_lines))
    assert to_multiset(accounts.read_current_accounts(spark, output)) == to_multiset(
        current_df
    )
    version_types = get_version_types(Path(output, "accounts"))
    assert version_types == ["snapshot", "changes", "snapshot"][: len(order)]


def test_visit_ends_when_inactivity_exceeds_30_minutes(spark, tmp_path, output):
    def make_hit(time_of_day, resource, **fields):
        return make_log_line(
            time=f"10/Mar/2024:{time_of_day} -0500",
            request=f"GET {resource} X",
            **fields,
        )

    first_log_lines = [
        make_hit("01:45:00", "/tie"),
        "junk",
        make_hit("03:15:01", "/again", size="-"),
    ]
    second_log_lines = [
        make_hit("02:45:00", "/out"),
        make_hit("02:15:00", "/b"),
        make_hit("01:45:00", "/a"),
    ]
    write_lines(tmp_path / "logs" / "1.log", first_log_lines)
    logs_dir = write_lines(
        tmp_path / "logs" / "2.log",
        [*second_log_lines, make_hit("03:00:00", "/own", user="7")],
    )
    make_ts = partial(datetime, 2024, 3, 10)
    assert to_multiset(
        access_log.report_visits(spark, logs_dir, output).drop("host")
    ) == to_multiset(
        [
            ("-", 1, make_ts(1, 45), make_ts(2, 45), "/tie", "/out", 4, 40),
            ("-", 2, make_ts(3, 15, 1), make_ts(3, 15, 1), "/again", "/again", 1, 0),
            ("7", 1, make_ts(3), make_ts(3), "/own", "/own", 1, 10),
        ]
    )


def test_account_history_has_one_version_per_change_regardless_of_load_order(
    spark, tmp_path, output
):
    ana_line = make_account_line(1)
    eva_line = make_account_line(1, "Eva", postcode="02002")
    for month, lines in [
        ("06", [ana_line, ana_line]),
        ("08", [ana_line, "1,short"]),
        *[("07", [eva_line])] * 2,
    ]:
        write_lines(tmp_path / f"{month}.csv", lines)
        history_df = accounts.record_account_history(
            spark, str(tmp_path / f"{month}.csv"), output
        )
    assert sorted(collect_rows(history_df)) == [
        ("1", 1, "06.csv", 1, ana_line.split(","), [], "07.csv"),
        ("1", 2, "07.csv", 1, eva_line.split(","), [3, 8], "08.csv"),
        ("1", 3, "08.csv", 1, ana_line.split(","), [3, 8], None),
    ]
    assert collect_rows(accounts.read_rejected_lines(spark, output)) == [
        ("08.csv", 2, "1,short")
    ]


def test_top_words_reads_text_files_and_excludes_stop_words(spark, tmp_path, output):
    texts_dir = write_lines(
        tmp_path / "texts" / "a.txt", ["A rose is a Rose", "is a rose bush, is it"]
    )
    stop_words_dir = write_lines(tmp_path / "stop" / "words.csv", ["is, it"])
    top_words_df = words.report_top_words(spark, texts_dir, stop_words_dir, output)
    assert collect_rows(top_words_df) == [("rose", 3), ("bush", 1)]


def test_counts_lines_per_document_and_in_total(spark, output):
    documents_df = table(
        spark, "doc_id BIGINT, text STRING", [(1, "a\n\nb"), (2, None), (3, "c\n")]
    )
    assert to_multiset(words.count_document_lines(documents_df, output)) == to_multiset(
        [(1, 3), (2, 0), (3, 1)]
    )
    assert collect_rows(spark.read.parquet(f"{output}/total")) == [(4,)]


def test_file_line_counts_include_blank_lines(spark, logs, output):
    assert to_multiset(words.count_file_lines(spark, logs, output)) == to_multiset(
        [("1.log", 3), ("2.log", 2)]
    )
