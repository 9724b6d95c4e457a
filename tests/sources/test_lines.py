"""Tests for reading text files and parsing lines into columns."""

import gzip

from pyspark.sql import functions as F

from tallymill.session import overridden
from tallymill.sources.lines import (
    extract_regex_columns,
    read_lines,
    read_numbered_lines,
    read_text_columns,
)
from tests.support import to_multiset, make_numbered_lines_df, collect_rows, write_lines


def test_read_lines_accepts_file_directory_or_glob(spark, tmp_path):
    (tmp_path / "a.log").write_bytes(b"one\r\n\ntwo")
    (tmp_path / "b.txt").write_bytes(b"three\n")
    assert collect_rows(read_lines(spark, str(tmp_path / "a.log"))) == [
        ("one",),
        ("",),
        ("two",),
    ]
    assert read_lines(spark, str(tmp_path)).count() == 4
    assert collect_rows(read_lines(spark, str(tmp_path / "*.txt"))) == [("three",)]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, either_size):
    lines_by_file = {
        "big año+1 100%.txt": [f"line {i % 50}" * (i % 7) for i in range(2_000)],
        "small.txt": ["", "x", "x"],
    }
    for name, lines in lines_by_file.items():
        write_lines(tmp_path / name, lines)
    (tmp_path / "packed.gz").write_bytes(gzip.compress(b"p\nq\n"))
    lines_by_file["packed.gz"] = ["p", "q"]
    with overridden(spark, "spark.sql.files.maxPartitionBytes", "4096"):
        lines = read_numbered_lines(spark, str(tmp_path))
    assert to_multiset(lines) == to_multiset(
        (name, line_no, line)
        for name in lines_by_file
        for line_no, line in enumerate(lines_by_file[name], start=1)
    )


def test_part_files_are_numbered_as_one_logical_file(spark, tmp_path):
    write_lines(tmp_path / "file_name=007" / "part-00001", ["c", "d", "e"])
    write_lines(tmp_path / "file_name=007" / "part-00000", ["a", "b"])
    expected = [("007", line_no, line) for line_no, line in enumerate("abcde", start=1)]
    assert to_multiset(read_numbered_lines(spark, str(tmp_path))) == to_multiset(
        expected
    )


def test_files_with_same_name_are_numbered_separately_and_prefixed_with_directory(
    spark, tmp_path
):
    for name in ("08/a b.csv", "09/a b.csv", "09/other.csv"):
        write_lines(tmp_path / name, ["x", "y"])
    lines_df = read_numbered_lines(spark, str(tmp_path / "*"))
    assert to_multiset(lines_df.filter("line = 'y'").drop("line")) == to_multiset(
        [("08/a b.csv", 2), ("09/a b.csv", 2), ("other.csv", 2)]
    )


def test_regex_must_match_entire_line(spark):
    lines_df = make_numbered_lines_df(spark, ["a=1", "=", "a=1!", " a=1", ""])
    parsed_df = extract_regex_columns(
        lines_df, r"([a-z]*)=(\d*)", ["name", "value"]
    ).orderBy(F.col("line_no"))
    assert collect_rows(parsed_df.select("is_match", "name", "value")) == [
        (True, "a", "1"),
        (True, "", ""),
        *[(False, None, None)] * 3,
    ]


def test_read_text_columns_preserves_raw_strings(spark, tmp_path):
    input_dir = write_lines(
        tmp_path / "a.csv", ["x", "", "  ", '007, "a" ,,extra', "\t", ",,", "x"]
    )
    assert to_multiset(read_text_columns(spark, input_dir, width=3)) == to_multiset(
        [("x", None, None)] * 2
        + [("007", ' "a" ', None), ("\t", None, None), (None, None, None)]
    )
