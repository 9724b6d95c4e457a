"""Incrementally aggregate revenue by day and seller from a stream of orders.

Duplicate orders can arrive arbitrarily late, so no watermark can safely expire order IDs. The
deduplication state is kept in RocksDB: it lives on executor disks, is restored from the checkpoint,
and each micro-batch looks up only its own IDs. Totals for new orders are merged into a keyed table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallymill.plans import sales
from tallymill.session import overridden
from tallymill.sources.keyed_table import KeyedTable
from tallymill.storage import join_path, materialize, scratch_released
from tallymill.streaming.intake import TriggerConfig, start

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_REVENUE_SCHEMA = """
    sale_date DATE, seller_id BIGINT, n_orders BIGINT, pieces BIGINT, n_unpriced BIGINT,
    revenue DECIMAL(38,2)
"""


def start_revenue_stream(
    orders_df: DataFrame,
    products_df: DataFrame,
    output: str,
    trigger: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Maintain ``sales.compute_daily_seller_revenue`` totals, deduplicating on ``order_id``."""
    spark = orders_df.sparkSession
    table = _open_revenue_table(spark, output)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        # The table skips a replayed batch, but it must still be read to commit its IDs to state.
        with scratch_released():
            table.merge(
                sales.compute_daily_seller_revenue(materialize(batch), products_df),
                batch_id,
            )

    projected_df = orders_df.select(
        "order_id", "product_id", "seller_id", "sale_date", "num_pieces_sold"
    )
    writer = projected_df.dropDuplicates(["order_id"]).writeStream.foreachBatch(
        merge_batch
    )
    with (
        overridden(
            spark, f"{_STATE_STORE_CONF_PREFIX}.providerClass", _ROCKSDB_PROVIDER
        ),
        overridden(
            spark,
            f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled",
            "true",
        ),
    ):
        return start(writer, output, trigger)


def revenue(spark: SparkSession, output: str) -> DataFrame:
    """Read the totals written so far by ``start_revenue_stream``."""
    return _open_revenue_table(spark, output).read()


def _open_revenue_table(spark: SparkSession, output: str) -> KeyedTable:
    sums = [
        F.sum(name).alias(name)
        for name in ("n_orders", "pieces", "n_unpriced", "revenue")
    ]
    return KeyedTable(
        spark,
        join_path(output, "revenue"),
        _REVENUE_SCHEMA,
        lambda df: df.groupBy("sale_date", "seller_id").agg(*sums),
    )
