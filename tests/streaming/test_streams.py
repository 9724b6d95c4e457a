"""Tests for streaming jobs across micro-batches, restarts and crashes. All input is synthetic."""

import os
import time
from datetime import date, datetime
from decimal import Decimal
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallymill.session import overridden
from tallymill.streaming import archive, intake, jobs, word_count
from tests.samples import make_account_line, make_log_line
from tests import samples
from tests.support import (
    to_multiset,
    make_numbered_lines_df,
    collect_rows,
    table,
    get_version_types,
    write_lines,
)


def delete_last_commit(output: str) -> None:
    """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
    commits_dir = Path(output, "checkpoint", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def backdate_file(path: Path) -> None:
    month_ago = time.time() - 30 * 86_400
    os.utime(path, (month_ago, month_ago))


@pytest.fixture(params=["text", "parquet"])
def run_with_a_crash(request, spark, tmp_path, output):
    """Return a job runner that simulates a crash after streaming all but the last batch.

    The runner then writes the last batch, backdates its file by a month and restarts the job.
    """
    source_dir = tmp_path / "source"

    def write_source_file(file_name: str, lines: list[str]) -> Path:
        write_lines(source_dir / file_name, lines)
        if request.param == "parquet":
            pq.write_table(
                make_numbered_lines_df(spark, lines, file_name).toArrow(),
                source_dir / file_name,
            )
        return source_dir / file_name

    def run_job(job, batches):
        options = {
            "output": output,
            "kind": request.param,
            "files_per_batch": 1,
            "drain": True,
        }
        for batch_index, lines in enumerate(batches[:-1]):
            write_source_file(f"{batch_index}.log", lines)
        job(spark, str(source_dir), **options)
        delete_last_commit(output)
        backdate_file(write_source_file("last.log", batches[-1]))
        return job(spark, str(source_dir), **options)

    return run_job


def test_words_are_counted_exactly_once_per_batch(spark, output, run_with_a_crash):
    batches = [["to be, To be"], ["", "?!"], ["be_2 be"], ["be"]]
    totals_df = run_with_a_crash(jobs.stream_word_counts, batches)
    assert to_multiset(totals_df) == to_multiset(
        [("to", 1), ("To", 1), ("be", 4), ("be_2", 1)]
    )
    batch_counts = (
        word_count.read_batch_counts(spark, output).filter("word = 'be'").collect()
    )
    assert sorted(row.n for row in batch_counts) == [1, 1, 2]
    assert len({row.batch_id for row in batch_counts}) == 3


def test_archive_stores_each_line_exactly_once_with_line_number(run_with_a_crash):
    archived_df = run_with_a_crash(
        jobs.stream_to_archive, [["same", "same"], [""], ["same"]]
    )
    assert to_multiset(archived_df) == to_multiset(
        [
            ("0.log", 1, "same"),
            ("0.log", 2, "same"),
            ("1.log", 1, ""),
            ("last.log", 1, "same"),
        ]
    )


def test_streamed_line_numbers_are_consecutive_across_file_splits(
    spark, tmp_path, output
):
    source_dir = write_lines(tmp_path / "source" / "big.log", map(str, range(1, 3_001)))
    with overridden(spark, "spark.sql.files.maxPartitionBytes", "4096"):
        archived_df = jobs.stream_to_archive(spark, source_dir, output, drain=True)
    assert to_multiset(archived_df) == to_multiset(
        ("big.log", line_no, str(line_no)) for line_no in range(1, 3_001)
    )


def test_late_data_is_counted_in_its_event_time_hour(output, run_with_a_crash):
    dst_gap_time = "10/Mar/2024:02:59:59 -0500"
    later_time = "01/Aug/2024:00:00:00 -0400"
    batches = [
        [
            make_log_line(time=dst_gap_time),
            "junk",
            make_log_line(time="31/Feb/2024:00:00:00 -0400"),
        ],
        [make_log_line(time=later_time, status="-", size="-")],
        [make_log_line(time=dst_gap_time)],
    ]
    totals_df = run_with_a_crash(jobs.stream_hourly_status, batches)
    assert to_multiset(totals_df) == to_multiset(
        [(datetime(2024, 3, 10, 2), 200, 2, 20), (datetime(2024, 8, 1, 0), None, 1, 0)]
    )
    assert get_version_types(Path(output, "hourly_status")) == [
        "snapshot",
        "changes",
        "snapshot",
    ]


def test_duplicate_accounts_do_not_inflate_hits(tmp_path, output, run_with_a_crash):
    accounts_dir = write_lines(
        tmp_path / "accounts" / "a.csv", [make_account_line(7)] * 2 + ["", "08,x"]
    )
    batches = [
        [make_log_line(user="7"), "short.html"],
        [make_log_line(user="8"), "a b  c.html"],
    ]
    job = partial(jobs.stream_user_hits, accounts=accounts_dir)
    hits_df = run_with_a_crash(job, [*batches, [make_log_line(user="7")]])
    assert to_multiset(hits_df) == to_multiset(
        [("7", True, 2), ("8", False, 1), ("", True, 1)]
    )
    assert get_version_types(Path(output, "account_hits")) == [
        "snapshot",
        "changes",
        "snapshot",
    ]


def test_error_feed_reports_source_file_line_numbers(run_with_a_crash):
    not_found_line = make_log_line(time="never +0000", status="0404")
    batches = [
        [make_log_line(size="404"), not_found_line, not_found_line],
        [make_log_line()],
        [make_log_line(), ""],
    ]
    assert sorted(collect_rows(run_with_a_crash(jobs.stream_error_feed, batches))) == [
        ("0.log", 2, "not_found", not_found_line),
        ("0.log", 3, "not_found", not_found_line),
        ("last.log", 2, "no_match", ""),
    ]


def test_orders_are_deduplicated_across_batches_and_crash_recovery(
    spark, tmp_path, output
):
    source_dir = tmp_path / "orders"
    products_dir = str(tmp_path / "products")
    sale_date = date(2024, 1, 1)
    prices = [(1, Decimal("0.10")), (1, Decimal("0.10")), (2, None)]
    table(spark, "product_id BIGINT, price DECIMAL(12,2)", prices).write.parquet(
        products_dir
    )
    orders = [
        (0, 1, 7, sale_date, 3),
        (1, 2, 7, sale_date, 5),
        (2, 1, 7, sale_date, -1),
        (3, None, None, None, None),
    ]
    source_dir.mkdir()

    def write_orders_file(file_name: str, *order_ids: int) -> Path:
        columns = "order_id product_id seller_id sale_date num_pieces_sold"
        orders_df = samples.orders(
            spark, columns, [orders[order_id] for order_id in order_ids]
        )
        pq.write_table(orders_df.toArrow(), source_dir / file_name)
        return source_dir / file_name

    run_job = partial(
        jobs.stream_revenue, spark, str(source_dir), products_dir, output, 1, drain=True
    )
    write_orders_file("first", 0, 0)
    write_orders_file("second", 0, 1)
    run_job()
    delete_last_commit(output)
    backdate_file(write_orders_file("late", 0, 1, 2, 3))
    assert to_multiset(run_job()) == to_multiset(
        [(sale_date, 7, 3, 7, 1, Decimal("0.20")), (None, None, 1, 0, 1, 0)]
    )


def test_stream_uses_five_second_trigger_interval(spark, tmp_path, output):
    source_dir = write_lines(tmp_path / "source" / "0.log", ["first"])
    query = archive.start_archive(intake.stream_lines(spark, source_dir), output)
    try:
        query.processAllAvailable()
        write_lines(Path(source_dir, "1.log"), ["second"])
        query.processAllAvailable()
        assert "5000" in query._jsq.streamingQuery().trigger().toString()
    finally:
        query.stop()
    assert archive.read_archive(spark, output).count() == 2


def test_stream_lines_accepts_socket_and_rejects_unknown_source_type(spark):
    lines_df = intake.stream_lines(spark, "feed.example:4000", "socket")
    assert lines_df.isStreaming and lines_df.columns == ["line"]
    with pytest.raises(ValueError, match="text, parquet or socket"):
        intake.stream_lines(spark, "topic", "queue")
