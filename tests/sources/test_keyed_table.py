"""Tests for KeyedTable merges, including batch replay and failure recovery."""

import shutil

import pytest
from pyspark.sql import functions as F

from tallymill.sources.keyed_table import KeyedTable
from tests.support import to_multiset, table, get_version_types

SCHEMA = "key STRING, n BIGINT"


def open_totals_table(spark, table_dir, **options) -> KeyedTable:
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    return KeyedTable(spark, str(table_dir), SCHEMA, sum_by_key, **options)


def test_new_table_is_empty(spark, tmp_path):
    assert open_totals_table(spark, tmp_path / "new").read().collect() == []


def test_merge_is_idempotent_on_replay_and_rejects_stale_batches(spark, tmp_path):
    batch_df = table(spark, SCHEMA, [("a", 1), ("a", 2), (None, 5)])
    for batch_id in (0, 1, 1):
        open_totals_table(spark, tmp_path).merge(batch_df, batch_id)
    assert to_multiset(open_totals_table(spark, tmp_path).read()) == to_multiset(
        [("a", 6), (None, 10)]
    )
    with pytest.raises(ValueError, match="cannot take batch 0"):
        open_totals_table(spark, tmp_path).merge(batch_df, 0)


def test_merge_without_success_marker_is_ignored_and_can_be_retried(spark, tmp_path):
    batch_df = table(spark, SCHEMA, [("a", 1)])
    for batch_id in (0, 1):
        open_totals_table(spark, tmp_path).merge(batch_df, batch_id)
    (max(tmp_path.iterdir()) / "_SUCCESS").unlink()
    assert to_multiset(open_totals_table(spark, tmp_path).read()) == to_multiset(
        [("a", 1)]
    )
    open_totals_table(spark, tmp_path).merge(batch_df, 1)
    assert to_multiset(open_totals_table(spark, tmp_path).read()) == to_multiset(
        [("a", 2)]
    )


def test_table_is_compacted_only_after_enough_changes_accumulate(spark, tmp_path):
    def make_batch_df(num_keys):
        key = F.md5(F.col("id").cast("string")).alias("key")
        return spark.range(num_keys).select(key, F.lit(1).cast("bigint").alias("n"))

    totals_table = open_totals_table(spark, tmp_path)
    for num_keys in (10_000, 10, 5_000):
        totals_table.merge(make_batch_df(num_keys))
    assert get_version_types(tmp_path) == ["snapshot", "changes", "changes"]
    assert to_multiset(totals_table.read().select("n")) == {
        (3,): 10,
        (2,): 4_990,
        (1,): 5_000,
    }
    totals_table.merge(make_batch_df(10))
    assert get_version_types(tmp_path)[-1] == "snapshot"
    assert to_multiset(totals_table.read().select("n")) == {
        (4,): 10,
        (2,): 4_990,
        (1,): 5_000,
    }


@pytest.mark.parametrize("retained, left", [(0, [8, 9]), (1, [6, 7, 8, 9])])
def test_merge_deletes_versions_beyond_retention(spark, tmp_path, retained, left):
    batch_df = table(spark, SCHEMA, [("a", 1)])
    for _ in range(10):
        open_totals_table(spark, tmp_path, retained=retained).merge(batch_df)
    assert [int(path.name.split("_")[0]) for path in sorted(tmp_path.iterdir())] == left
    assert to_multiset(open_totals_table(spark, tmp_path).read()) == to_multiset(
        [("a", 10)]
    )


def test_superseded_versions_from_another_run_are_listed_but_not_deleted(
    spark, tmp_path
):
    batch_df = table(spark, SCHEMA, [("a", 1)])
    open_totals_table(spark, tmp_path / "original").merge(batch_df)
    (copied_version_dir,) = shutil.copytree(
        tmp_path / "original", tmp_path / "copy"
    ).iterdir()
    totals_table = open_totals_table(spark, tmp_path / "copy", retained=0)
    for _ in range(2):
        totals_table.merge(batch_df)
    assert totals_table.superseded() == [str(copied_version_dir)] and to_multiset(
        totals_table.read()
    ) == to_multiset([("a", 3)])
