"""DataFrame size estimates for broadcast and materialization decisions."""

from pyspark.sql import DataFrame

from tallymill.storage import materialize


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and triggers no job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the rows fit the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a reused DataFrame, unless it is small enough that recomputing is cheaper."""
    return df if is_broadcastable(df) else materialize(df)
