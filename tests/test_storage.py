"""Tests for scratch storage, caching and session helpers."""

from contextlib import ExitStack
from types import SimpleNamespace

import pytest

from tallymill import storage
from tallymill.session import overridden, run_concurrently
from tests.support import to_multiset, get_physical_plan


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = storage.materialize(spark.range(3))
    assert to_multiset(materialized_df) == to_multiset([(0,), (1,), (2,)])
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    assert "Range" not in get_physical_plan(materialized_df)


def test_scratch_context_cleans_up_only_its_own_files(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_df = storage.materialize(spark.range(3))
    initial_entries = storage.list_names(spark, checkpoint_dir)
    with storage.scratch_released():
        run_concurrently(spark, [lambda: storage.materialize(existing_df)])
        assert (
            len(storage.list_names(spark, checkpoint_dir)) == len(initial_entries) + 1
        )
    assert (
        storage.list_names(spark, checkpoint_dir) == initial_entries
        and existing_df.count() == 3
    )


def test_stored_result_cleans_up_intermediate_results(spark):
    materialize_distinct = storage.stored_result(
        lambda df: storage.materialize(df).distinct()
    )
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    initial_count = len(storage.list_names(spark, checkpoint_dir))
    assert materialize_distinct(spark.range(3)).count() == 3
    assert len(storage.list_names(spark, checkpoint_dir)) == initial_count + 1


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.create_scratch_path(mock_cluster_session, "rows")


def test_cached_dataframe_is_unpersisted_on_error(spark):
    df = spark.range(17)
    with pytest.raises(KeyError), storage.cached(df):
        assert df.storageLevel.useMemory
        raise KeyError
    assert not df.storageLevel.useMemory


def test_overridden_config_is_restored_on_exit(spark):
    for key in ("spark.sql.shuffle.partitions", "spark.sql.files.minPartitionNum"):
        original_value = spark.conf.get(key, None)
        with overridden(spark, key, "3"):
            assert spark.conf.get(key) == "3"
        assert spark.conf.get(key, None) == original_value


def test_overlapping_config_overrides_can_exit_in_any_order(spark):
    key = "spark.sql.files.minPartitionNum"
    first_stack = ExitStack()
    second_stack = ExitStack()
    first_stack.enter_context(overridden(spark, key, "1"))
    second_stack.enter_context(overridden(spark, key, "2"))
    first_stack.close()
    assert spark.conf.get(key) == "2"
    second_stack.close()
    assert spark.conf.get(key, None) is None


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(5).count, spark.range(2).count]) == [
        5,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(5).count, lambda: 1 / 0])
