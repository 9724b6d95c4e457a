"""Jobs that process the employees and departments Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans import staff
from tallymill.sources.formats import write_parquet
from tallymill.storage import join_path


def relate_staff(
    spark: SparkSession,
    employees: str,
    departments: str,
    output: str,
    kinds: Sequence[str] = staff.JOIN_TYPES,
) -> DataFrame:
    """Join employees to departments and managers. Writes ``relations`` partitioned by join type."""
    joined_df = staff.build_join_report(
        spark.read.parquet(employees), spark.read.parquet(departments), kinds
    )
    return write_parquet(
        joined_df, join_path(output, "relations"), partition_by=["join_kind"]
    )
