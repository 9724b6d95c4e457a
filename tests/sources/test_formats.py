"""Tests for file format round trips and output directory layout."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallymill.session import overridden
from tallymill.sources import formats
from tests.support import to_multiset, collect_rows, table, write_lines

SCHEMA = "id BIGINT, day DATE, note STRING"
NOTES = [
    'say "hi"',
    '"',
    '""',
    "a,b",
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "cr\rlf\r\nend\r",
    "\n",
    "  padded\t ",
    " ",
    "año 漢 😀\u2028",
    "\ufeffmark",
    "#hash",
    "null",
    "\\N",
    "nul\x00byte",
    "x" * 100_000,
    None,
]
ROWS = [(7, date(2024, 2, 29), note) for note in NOTES] + [(None, None, None)] * 2


@pytest.mark.parametrize("name", ["PARQUET", "JSON", "AVRO", "MULTILINE_CSV"])
def test_edge_case_values_round_trip(spark, tmp_path, name):
    file_format = getattr(formats, name)
    output_dir = str(tmp_path / "out")
    formats.write_files(table(spark, SCHEMA, ROWS[:3]), output_dir, file_format)
    formats.write_files(table(spark, SCHEMA, ROWS), output_dir, file_format)
    assert to_multiset(
        formats.read_files(spark, f"{output_dir}/part-*", file_format, SCHEMA)
    ) == to_multiset(ROWS)


def test_csv_applies_schema_by_position_and_nulls_invalid_values(spark, tmp_path):
    input_dir = write_lines(
        tmp_path / "a.csv", ["x,y,z", "1,2024-01-02,a", "one,never,b", "3"]
    )
    assert collect_rows(formats.read_csv(spark, input_dir, SCHEMA)) == [
        (1, date(2024, 1, 2), "a"),
        (None, None, "b"),
        (3, None, None),
    ]


def test_inferred_columns_are_cast_to_target_schema(spark, tmp_path):
    input_dir = write_lines(
        tmp_path / "a.csv", ["Code,amount,ratio", "7,1,0.5", "8,n/a,1"]
    )
    inferred_df = formats.read_csv(spark, input_dir)
    assert [dtype for _, dtype in inferred_df.dtypes] == ["int", "string", "double"]
    typed_df = formats.apply_schema_by_position(
        inferred_df, "id STRING, n INT, share FLOAT"
    )
    assert typed_df.columns == ["id", "n", "share"]
    assert collect_rows(typed_df) == [("7", 1, 0.5), ("8", None, 1.0)]


def test_write_only_overwrites_previous_job_output(spark, tmp_path):
    write_lines(tmp_path / "stopped" / "part-00000", ["half a result"])
    assert formats.write_parquet(spark.range(2), str(tmp_path / "stopped")).count() == 2
    input_dir = write_lines(tmp_path / "delivered" / "areas.json", ["{}"])
    with pytest.raises(ValueError, match="no earlier run wrote"):
        formats.write_parquet(spark.range(2), input_dir)
    assert (tmp_path / "delivered" / "areas.json").exists()


def test_partition_values_round_trip(spark, tmp_path, either_size):
    keys = ["007", "7", "a/b", "a; b=c", "Ñ", "ñ", "50%", "..", None]
    df = table(spark, "key STRING, n INT", [(key, n) for n, key in enumerate(keys)])
    written_df = formats.write_parquet(
        formats.repartition_for_write(df, ["key"]), str(tmp_path), ["key"]
    )
    assert to_multiset(written_df) == to_multiset(df)
    assert len(list(tmp_path.glob("key=*/*.parquet"))) == len(keys)


def test_static_and_dynamic_partition_overwrite(spark, tmp_path):
    def make_df(*rows):
        return table(spark, "n INT, key STRING", rows)

    output_dir = str(tmp_path)
    formats.write_parquet(make_df((1, "a"), (2, "b"), (3, None)), output_dir, ["key"])
    formats.overwrite_partitions(make_df((4, "b"), (5, "c")), output_dir, ["key"])
    assert to_multiset(spark.read.parquet(output_dir)) == to_multiset(
        [(1, "a"), (4, "b"), (5, "c"), (3, None)]
    )
    with overridden(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        assert to_multiset(
            formats.write_parquet(make_df((6, "a")), output_dir, ["key"])
        ) == to_multiset([(6, "a")])


@pytest.mark.parametrize("most_files", [100_000, 6])
def test_sorted_write_preserves_order_and_splits_skewed_keys_across_files(
    spark, tmp_path, monkeypatch, either_size, most_files
):
    monkeypatch.setattr(formats, "_MAX_ORDERED_FILES", most_files)
    skewed_value = F.when(F.col("id") % 2 == 0, 500).otherwise(
        F.col("id") * 7919 % 1000
    )
    df = spark.range(0, 6_000, numPartitions=12).select(skewed_value.alias("value"))
    written_df = formats.write_sorted_parquet(df, [F.desc("value")], str(tmp_path))
    expected = sorted((row.value for row in df.collect()), reverse=True)
    values_per_file = [
        pq.read_table(path)["value"].to_pylist()
        for path in sorted(tmp_path.glob("part-*"))
    ]
    assert sum(values_per_file, []) == expected
    assert (
        len(values_per_file) <= most_files
        and max(map(len, values_per_file)) < len(expected) / 3
    )
    assert to_multiset(written_df.select("row_no", "value")) == to_multiset(
        enumerate(expected, start=1)
    )
    ordered_df = formats.restore_write_order(spark.read.parquet(str(tmp_path)))
    assert collect_rows(ordered_df) == [(value,) for value in expected]
