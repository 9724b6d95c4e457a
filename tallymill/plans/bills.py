"""Hashing and duplicate detection for order bills."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.hashing import repeated_md5
from tallymill.functions.text import count_occurrences


def hash_bills(orders_df: DataFrame) -> DataFrame:
    """Return each ``order_id`` with its ``hashed_bill``, which is null for a null bill.

    Odd order IDs use SHA-256. Even IDs apply MD5 once per uppercase A in the bill, so a bill
    without one stays in plaintext: this is for duplicate detection, not data masking.
    """
    bill = F.col("bill_raw_text")
    iterated_md5 = repeated_md5(bill, count_occurrences(bill, "A"))
    bill_hash = F.when(F.col("order_id") % 2 == 0, iterated_md5).otherwise(
        F.sha2(bill, 256)
    )
    return orders_df.select("order_id", bill_hash.alias("hashed_bill"))


def find_duplicate_hashes(orders_df: DataFrame) -> DataFrame:
    """Return the hashes shared by multiple orders, including null, with their count ``n``."""
    counts_df = (
        hash_bills(orders_df).groupBy("hashed_bill").agg(F.count("*").alias("n"))
    )
    return counts_df.filter(F.col("n") > 1)
