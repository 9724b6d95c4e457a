"""Running totals maintained incrementally from a stream of log lines.

Lines can arrive weeks late and must still be counted, so no watermark can finalize a total. Each
micro-batch is instead aggregated and merged into a keyed table under its batch id. Executors hold
no state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallymill.plans import access_log, accounts, web
from tallymill.sources.formats import read_parquet_or_empty, write_files
from tallymill.sources.keyed_table import KeyedTable
from tallymill.storage import join_path
from tallymill.streaming.intake import TriggerConfig, start


def start_hourly_status_stream(
    lines: DataFrame, output: str, trigger: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Start a stream that maintains request and byte totals per hour and status."""
    table = _open_hourly_status_table(lines.sparkSession, output)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(access_log.hourly_status(access_log.parse(batch_df)), batch_id)

    return start(
        lines.select("line").writeStream.foreachBatch(merge_batch), output, trigger
    )


def hourly_status(spark: SparkSession, output: str) -> DataFrame:
    """Read the totals written so far by ``start_hourly_status_stream``."""
    return _open_hourly_status_table(spark, output).read()


def start_account_hits_stream(
    lines: DataFrame,
    account_lines: DataFrame,
    output: str,
    trigger: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Start a stream that maintains page request counts per user, with account holders flagged on read.

    Account ids are written once at startup and joined to the counts only at read time, so the
    cost of a micro-batch does not depend on the number of accounts.
    """
    table = _open_account_hits_table(lines.sparkSession, output)
    write_files(
        accounts.user_ids(account_lines).distinct(), join_path(output, "account_ids")
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            web.count_hits_per_user(batch_df).filter(F.col("user_id").isNotNull()),
            batch_id,
        )

    return start(
        lines.select("line").writeStream.foreachBatch(merge_batch), output, trigger
    )


def account_hits(spark: SparkSession, output: str) -> DataFrame:
    """Read the counts written so far by ``start_account_hits_stream`` and add ``has_account``."""
    account_ids_df = read_parquet_or_empty(
        spark, join_path(output, "account_ids"), "user_id STRING"
    )
    account_flags_df = account_ids_df.withColumn("has_account", F.lit(True))
    joined_df = (
        _open_account_hits_table(spark, output)
        .read()
        .join(account_flags_df, "user_id", "left")
    )
    return joined_df.fillna(False, "has_account").select(
        "user_id", "has_account", "hits"
    )


def _open_hourly_status_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark,
        join_path(output, "hourly_status"),
        "hour_start TIMESTAMP_NTZ, status INT, requests BIGINT, bytes BIGINT",
        lambda df: df.groupBy("hour_start", "status").agg(
            F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes")
        ),
    )


def _open_account_hits_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark,
        join_path(output, "account_hits"),
        "user_id STRING, hits BIGINT",
        lambda df: df.groupBy("user_id").agg(F.sum("hits").alias("hits")),
    )
