"""Access tables stored under a base path as ``<table>.parquet`` files or folders."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.storage import join_path


def get_table_path(base_path: str, name: str) -> str:
    """Return the path of the named table."""
    return join_path(base_path, f"{name}.parquet")


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read the named table using its embedded Parquet schema."""
    return spark.read.parquet(get_table_path(base_path, name))
