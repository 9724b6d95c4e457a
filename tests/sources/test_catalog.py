"""Tests for managed tables, external tables and file-backed views."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallymill.sources import catalog
from tallymill.sources.formats import CSV
from tallymill.storage import make_unique_name
from tests.support import to_multiset, table, write_lines

SCHEMA = "n INT, key STRING"


@pytest.fixture
def database(spark, tmp_path):
    database_name = make_unique_name("test")
    catalog.rebuild_database(spark, database_name, str(tmp_path / "databases"))
    return database_name


@pytest.fixture
def landing(tmp_path):
    return write_lines(tmp_path / "o'brien landing" / "1.csv", ["n,key", "1,a", "2,b"])


def test_managed_table_stores_a_copy_of_loaded_data(spark, tmp_path, database, landing):
    table_name = f"{database}.numbers"
    catalog.create_table(spark, table_name, SCHEMA)
    for _ in range(2):
        catalog.load_files(spark, table_name, landing, CSV)
    assert to_multiset(spark.table(table_name)) == to_multiset([(1, "a"), (2, "b")] * 2)
    assert list(tmp_path.rglob("*.parquet"))
    spark.sql(f"DROP TABLE {table_name}")
    assert not list(tmp_path.rglob("*.parquet"))
    assert Path(landing, "1.csv").exists()


def test_external_table_picks_up_new_files_and_keeps_files_on_drop(
    spark, database, landing
):
    table_name = f"{database}.numbers"
    catalog.register_external_table(spark, table_name, SCHEMA, CSV, landing)
    assert spark.table(table_name).count() == 2
    write_lines(Path(landing, "2.csv"), ["n,key", "3,c"])
    catalog.register_external_table(spark, table_name, SCHEMA, CSV, landing)
    assert spark.table(table_name).count() == 3
    spark.sql(f"DROP DATABASE {database} CASCADE")
    assert sorted(path.name for path in Path(landing).iterdir()) == ["1.csv", "2.csv"]


def test_register_external_table_rejects_location_mismatch(
    spark, tmp_path, database, landing
):
    catalog.register_external_table(spark, f"{database}.numbers", SCHEMA, CSV, landing)
    with pytest.raises(ValueError, match="does not lie over"):
        catalog.register_external_table(
            spark, f"{database}.numbers", SCHEMA, CSV, str(tmp_path)
        )


def test_rebuild_drops_tables_in_owned_database(spark, tmp_path, database):
    catalog.create_table(spark, f"{database}.numbers", SCHEMA)
    catalog.rebuild_database(spark, database, str(tmp_path / "databases"))
    assert not spark.catalog.tableExists(f"{database}.numbers")


def test_rebuild_rejects_database_it_does_not_own(spark, tmp_path):
    database_name = make_unique_name("foreign")
    spark.sql(f"CREATE DATABASE {database_name}")
    with pytest.raises(ValueError, match="someone else"):
        catalog.rebuild_database(spark, database_name, str(tmp_path))
    assert spark.catalog.databaseExists(database_name)


def test_save_table_overwrites_rows_and_schema(spark, database):
    table_name = f"{database}.numbers"
    catalog.save_table(table(spark, SCHEMA, [(1, "a")]), table_name)
    catalog.save_table(table(spark, "flag BOOLEAN", [(True,)]), table_name)
    assert spark.table(table_name).dtypes == [("flag", "boolean")]
    assert to_multiset(spark.table(table_name)) == to_multiset([(True,)])


def test_save_table_rejects_name_shadowed_by_temp_view(spark, landing):
    view_name = make_unique_name("numbers")
    view_df = catalog.create_file_view(
        spark, view_name, f"{landing}/*.csv", CSV, SCHEMA
    )
    assert to_multiset(spark.sql(f"SELECT * FROM {view_name}")) == to_multiset(
        [(1, "a"), (2, "b")]
    )
    with pytest.raises(ValueError, match="temporary view"):
        catalog.save_table(view_df, view_name)


def test_table_can_be_overwritten_by_query_that_reads_it(spark, database):
    table_name = f"{database}.numbers"
    catalog.save_table(table(spark, SCHEMA, [(1, "a"), (2, "b")]), table_name)
    catalog.replace_contents(
        spark.table(table_name).select("key", (F.col("n") * 10).alias("n")), table_name
    )
    assert to_multiset(spark.table(table_name)) == to_multiset([(10, "a"), (20, "b")])


def test_partition_overwrite_preserves_other_partitions_and_session_config(
    spark, database
):
    table_name = f"{database}.numbers"
    config_key = "spark.sql.sources.partitionOverwriteMode"
    original_mode = spark.conf.get(config_key)
    catalog.create_table(spark, table_name, SCHEMA, partition_by=["key"])
    catalog.overwrite_partitions(
        table(spark, SCHEMA, [(1, "a"), (2, "b/c"), (3, None)]), table_name
    )
    catalog.overwrite_partitions(
        table(spark, "key STRING, n INT", [("b/c", 4), (None, 5)]), table_name
    )
    assert to_multiset(spark.table(table_name)) == to_multiset(
        [(1, "a"), (4, "b/c"), (5, None)]
    )
    assert spark.conf.get(config_key) == original_mode
