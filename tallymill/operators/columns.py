"""Helpers for safe column naming and for adding expensive computed columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`{}`".format(name.replace("`", "``")))


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to ``name`` until it does not collide with any column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_computed(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated exactly once per row.

    With a plain ``withColumn``, Spark inlines the expression into every downstream filter on it,
    so a parser would run several times per row. A generator blocks this predicate pushdown.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
