"""Sessionize a parsed access log into visits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.numeric import sum_or_zero
from tallymill.operators.columns import with_computed

VISITOR_KEYS = ("host", "user_id")
MAX_GAP_SECONDS = 1_800


def visits(log: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS) -> DataFrame:
    """Return each visit's number, time range, entry and exit resources, request count and bytes.

    A visitor's requests are ordered by time, ``file_name`` and ``line_no``. An inactivity gap
    longer than ``max_gap_seconds`` starts a new visit. Rows without a valid timestamp are dropped.

    A time bucket of that length cannot contain a session boundary, so requests are pre-aggregated
    per bucket. This limits skew: the window processes at most one row per visitor and bucket,
    regardless of request volume.
    """
    ts = F.col("ts")
    epoch_days = F.unix_date(ts.cast("date")).cast("long")
    epoch_seconds = (
        86_400 * epoch_days + 3_600 * F.hour(ts) + 60 * F.minute(ts) + F.second(ts)
    )
    request = F.struct("second", "file_name", "line_no", "ts", "resource")
    time_buckets = (
        with_computed(log, "ts", ts)
        .filter(ts.isNotNull())
        .withColumn("second", epoch_seconds)
        .groupBy(
            *VISITOR_KEYS,
            F.floor(F.col("second") / (max_gap_seconds + 1)).alias("slot"),
        )
        .agg(
            F.min(request).alias("entry"),
            F.max(request).alias("exit"),
            F.count("*").alias("requests"),
            sum_or_zero("size").alias("bytes"),
        )
    )
    window = Window.partitionBy(*VISITOR_KEYS).orderBy("slot")
    gap_seconds = F.col("entry.second") - F.lag("exit.second").over(window)
    return (
        time_buckets.withColumn("pause", gap_seconds)
        .withColumn(
            "visit_no", 1 + F.count_if(F.col("pause") > max_gap_seconds).over(window)
        )
        .groupBy(*VISITOR_KEYS, "visit_no")
        .agg(
            F.min("entry").ts.alias("start_ts"),
            F.max("exit").ts.alias("end_ts"),
            F.min("entry").resource.alias("entry_resource"),
            F.max("exit").resource.alias("exit_resource"),
            F.sum("requests").alias("requests"),
            F.sum("bytes").alias("bytes"),
        )
    )
