"""Dense ranks and row numbers for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.operators.joins import lookup_join
from tallymill.operators.sizing import materialize_if_large
from tallymill.storage import materialize

_BANDS_PER_LOG_UNIT = 256


def dense_ranks(rows: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Add the dense ranks ``rank_desc`` and ``rank_asc`` of ``value``; null is the lowest value.

    Each group is sorted once, in one task; the descending rank is derived from the ascending rank.
    """
    window = Window.partitionBy(*group)
    ranked_df = rows.withColumn("rank_asc", F.dense_rank().over(window.orderBy(value)))
    rank_desc = F.max("rank_asc").over(window) - F.col("rank_asc") + 1
    return ranked_df.select(*rows.columns, rank_desc.alias("rank_desc"), "rank_asc")


def dense_ranks_in_large_groups(
    rows: DataFrame, group: Sequence[str], value: str
) -> DataFrame:
    """Like ``dense_ranks``, as BIGINT, for an integer ``value`` in groups too large for one task.

    Only distinct values are ranked. They are bucketed into bands of values within 0.4% of each
    other, and each band is ranked independently and offset by the number of values in lower
    bands. Only the band counts are shuffled to a single task per group: one row for each of at
    most 23,000 bands. An empty ``group`` ranks the whole table.
    """
    rows = materialize_if_large(rows)
    band_keys = [*group, "_band"]
    values_df = (
        rows.select(*group, value)
        .distinct()
        .withColumn("_band", _value_band(F.col(value)))
    )
    bands_df = (
        values_df.groupBy(*band_keys)
        .agg(F.count("*").alias("_size"))
        .select(
            *band_keys,
            _exclusive_running_sum("_size", group, ["_band"]).alias("_below"),
            F.sum("_size").over(Window.partitionBy(*group)).alias("_values"),
        )
    )
    numbered_df = values_df.withColumn(
        "_place", F.row_number().over(Window.partitionBy(*band_keys).orderBy(value))
    )
    rank_asc = F.col("_below") + F.col("_place")
    ranks_df = lookup_join(
        numbered_df, bands_df, band_keys, "inner", match_nulls=True, measure=True
    ).select(
        *group,
        value,
        (F.col("_values") - rank_asc + 1).alias("rank_desc"),
        rank_asc.alias("rank_asc"),
    )
    return lookup_join(rows, ranks_df, [*group, value], match_nulls=True, measure=True)


def number_across_chunks(
    rows: DataFrame,
    group: Sequence[str],
    chunk_keys: Sequence[str],
    position_col: str,
    output_col: str,
) -> DataFrame:
    """Number each group's rows from 1, given consecutive ``position_col`` values in each chunk.

    Chunks are files or file splits, ordered by ``chunk_keys``. Only one row per chunk is sorted;
    the resulting offsets are joined back to the input. The input is read twice, so positions must
    already be materialized. The chunk and position columns are dropped.
    """
    join_keys = [*group, *chunk_keys]
    sizes_df = rows.groupBy(*join_keys).agg(
        F.count("*").alias("_size"), F.min(position_col).alias("_first")
    )
    offset = _exclusive_running_sum("_size", group, chunk_keys) - F.col("_first") + 1
    offsets_df = materialize(sizes_df.select(*join_keys, offset.alias("_offset")))
    return (
        lookup_join(rows, offsets_df, join_keys, match_nulls=True)
        .withColumn(output_col, F.col(position_col) + F.col("_offset"))
        .drop(*chunk_keys, position_col, "_offset")
    )


def _value_band(value: Column) -> Column:
    """Return a log-scale band number that is monotonically non-decreasing in ``value``."""
    as_double = value.cast("double")
    return (F.signum(as_double) * F.log1p(F.abs(as_double)) * _BANDS_PER_LOG_UNIT).cast(
        "int"
    )


def _exclusive_running_sum(
    value_col: str, group: Sequence[str], order_by: Sequence[str]
) -> Column:
    window = Window.partitionBy(*group).orderBy(*order_by)
    running_sum = F.sum(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return running_sum - F.col(value_col)
