"""Equi-joins that keep partitions balanced when join keys are skewed."""

import operator
from collections import Counter
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators.columns import named, unique_column_name
from tallymill.operators.sizing import is_broadcastable, materialize_if_large
from tallymill.operators.skew import detect_hot_keys
from tallymill.session import get_shuffle_partitions
from tallymill.storage import materialize

_MIN_SALTS = 64


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    measure: bool = False,
    keys_as_in: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table that has few rows per key, usually one.

    The lookup table is broadcast if it fits the session's broadcast threshold. Otherwise hot keys,
    including null, are salted across all partitions and only their lookup rows are replicated.
    Adaptive query execution does not handle this skew when the lookup table is an aggregation.

    Args:
        how: ``"left"`` or ``"inner"``.
        match_nulls: Compare join keys with null-safe equality.
        measure: Materialize the lookup table first to get its actual size. Use this for a small
            aggregate of a large input, whose size Spark overestimates.
        keys_as_in: A DataFrame with the same keys that is cheaper to scan for hot keys, such as
            ``df`` before an earlier lookup join.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"A lookup is a left or inner join, not {how!r}.")
    if df.select(*keys).dtypes != lookup_df.select(*keys).dtypes:
        raise ValueError(
            f"The keys {list(keys)} must have the same types on both sides."
        )
    if measure and not is_broadcastable(df):
        lookup_df = materialize_if_large(lookup_df)
    if is_broadcastable(lookup_df):
        return _join(df, F.broadcast(lookup_df), keys, how, match_nulls)
    is_hot_key = detect_hot_keys(df if keys_as_in is None else keys_as_in, keys)
    if is_hot_key is None:
        return _join(df, lookup_df, keys, how, match_nulls)

    # Hashing the partition ID spreads duplicate rows and keeps salts deterministic on task retry.
    num_salts = max(_MIN_SALTS, get_shuffle_partitions(df.sparkSession))
    salt = F.pmod(
        F.hash(F.spark_partition_id(), *_hashable_columns(df)), F.lit(num_salts)
    )
    salt_col = unique_column_name("_salt", df, lookup_df)
    salted = df.withColumn(salt_col, F.when(is_hot_key, salt).otherwise(0))
    replicated = lookup_df.withColumn(
        salt_col, _explode_range(F.when(is_hot_key, num_salts).otherwise(1))
    )
    return _join(salted, replicated, [*keys, salt_col], how, match_nulls).drop(salt_col)


def join_in_blocks(
    left: DataFrame, right: DataFrame, keys: Sequence[str], block_rows: int = 250
) -> DataFrame:
    """Inner join two DataFrames, spreading each key across tasks according to its output size.

    A key that produces more than ``block_rows ** 2`` pairs is split into blocks of about
    ``block_rows`` rows per side, and block pairs are joined in separate tasks. Both inputs are
    scanned twice: once to count rows per key and once to join.
    """
    tagged_keys = left.select(*keys, F.lit(True).alias("_left")).unionByName(
        right.select(*keys, F.lit(False).alias("_left"))
    )
    block_counts = materialize(
        tagged_keys.groupBy(*keys)
        .agg(
            (F.count_if(F.col("_left")) / block_rows).alias("_left"),
            (F.count_if(~F.col("_left")) / block_rows).alias("_right"),
        )
        .filter(F.col("_left") * F.col("_right") > 1)
    )
    block_keys = [*keys, "_left", "_right"]

    def partition_into_blocks(
        df: DataFrame, split_col: str, replica_col: str
    ) -> DataFrame:
        num_splits, num_replicas = (
            F.coalesce(F.ceil(name), F.lit(1)) for name in (split_col, replica_col)
        )
        # Pin the partition count: each block pair has a small input but a large output.
        return (
            lookup_join(df, block_counts, keys)
            .withColumn(split_col, F.pmod(F.xxhash64(*df.columns), num_splits))
            .withColumn(replica_col, _explode_range(num_replicas))
            .repartition(get_shuffle_partitions(df.sparkSession), *block_keys)
        )

    joined = partition_into_blocks(left, "_left", "_right").join(
        partition_into_blocks(right, "_right", "_left"), block_keys
    )
    return joined.drop("_left", "_right")


def _hashable_columns(df: DataFrame) -> list[Column]:
    """Return the columns with an unambiguous name and a type that Spark can hash."""
    name_counts = Counter(name.lower() for name in df.columns)
    return [
        named(name)
        for name, dtype in df.dtypes
        if name_counts[name.lower()] == 1
        and "map<" not in dtype
        and "variant" not in dtype
    ]


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count - 1))


def _join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    match_nulls: bool,
) -> DataFrame:
    key_aliases = {
        key: unique_column_name(f"_their_{key}", df, lookup_df) for key in keys
    }
    equals = (
        (lambda left, right: left.eqNullSafe(right)) if match_nulls else operator.eq
    )
    conditions = [
        equals(F.col(key), F.col(alias)) for key, alias in key_aliases.items()
    ]
    joined = df.join(
        lookup_df.withColumnsRenamed(key_aliases),
        reduce(operator.and_, conditions),
        how,
    )
    return joined.drop(*key_aliases.values())
