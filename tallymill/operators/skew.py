"""Data skew handling: detect hot keys and process them separately."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators.sizing import is_broadcastable
from tallymill.operators.sketches import frequent_items
from tallymill.session import get_shuffle_partitions

# Minimum share of rows for a key to count as hot; this caps the number of hot keys at 10,000.
_MIN_HOT_KEY_SHARE = 0.0002


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate for keys that fill at least half a shuffle partition, or None if none do.

    Detection scans the key columns once and shuffles no input rows. The predicate is never null
    and applies to any DataFrame whose key columns have the same names and types. It only selects
    between equivalent plans, so a misclassified key does not affect the result.
    """
    if is_broadcastable(df):
        return None
    min_share = max(_MIN_HOT_KEY_SHARE, 0.5 / get_shuffle_partitions(df.sparkSession))
    key_hash = "xxhash64({})".format(", ".join(f"`{key}`" for key in keys))
    hot_keys = frequent_items(
        df, F.expr(key_hash), min_share, error=min_share / 2
    ).collect()
    if not hot_keys:
        return None
    return F.expr(
        "{} IN ({})".format(key_hash, ", ".join(f"{row.item}L" for row in hot_keys))
    )


def route_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    default_transform: Callable[[DataFrame], DataFrame],
    hot_key_transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``hot_key_transform`` to hot keys and ``default_transform`` to the rest, then union.

    Both must produce the same result per key. ``default_transform`` may process all of a key's
    rows in one task, which usually saves several shuffles; ``hot_key_transform`` must not.
    """
    is_hot_key = detect_hot_keys(df, keys)
    if is_hot_key is None:
        return default_transform(df)
    return default_transform(df.filter(~is_hot_key)).unionByName(
        hot_key_transform(df.filter(is_hot_key))
    )
