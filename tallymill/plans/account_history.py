"""Version history of web accounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.text import field, split_fields
from tallymill.plans.accounts import FIELDS, SEPARATOR

CHUNK_LINES = 100_000

_CHUNK_KEYS = ("user_id", "file_name", "chunk")


def build_versions(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Build a version for each complete, numbered line that differs from the user's previous line.

    Lines are ordered by ``file_name`` and ``line_no``. Each row has a 1-based ``version_no``, the
    ten fields as ``account``, the indexes of the ``changed_fields``, and ``replaced_in``, the
    file containing the next version.

    A user's lines are compared in chunks of at most ``chunk_lines``. The per-user windows process
    only one summary row per chunk, so the input may be heavily skewed towards one user.
    """
    chunked_df = lines.withColumns(
        {
            "user_id": field(F.col("line"), SEPARATOR, 0),
            "chunk": F.floor(F.col("line_no") / chunk_lines),
        }
    )
    chunk_window = Window.partitionBy(*_CHUNK_KEYS).orderBy("line_no")
    is_changed = ~F.col("line").eqNullSafe(F.col("previous"))
    changes_df = chunked_df.withColumn(
        "previous", F.lag("line").over(chunk_window)
    ).filter(is_changed)

    new_fields, old_fields = (
        split_fields(F.col(name), SEPARATOR) for name in ("line", "previous")
    )
    changed_indexes = [
        F.when(new_fields[i] != old_fields[i], i) for i in range(len(FIELDS))
    ]
    return (
        changes_df.join(_get_chunk_boundaries(changes_df), list(_CHUNK_KEYS))
        .withColumn("previous", F.coalesce("previous", "line_before"))
        .filter(is_changed)
        .select(
            "user_id",
            (F.col("versions_before") + F.row_number().over(chunk_window)).alias(
                "version_no"
            ),
            "file_name",
            "line_no",
            new_fields.alias("account"),
            F.array_compact(F.array(*changed_indexes)).alias("changed_fields"),
            F.coalesce(F.lead("file_name").over(chunk_window), "next_file").alias(
                "replaced_in"
            ),
        )
    )


def _get_chunk_boundaries(changes_df: DataFrame) -> DataFrame:
    """Return each chunk's preceding line, its version offset and the next version's file."""
    user_window = Window.partitionBy("user_id").orderBy("file_name", "chunk")
    is_continuation = F.col("first").eqNullSafe(F.col("line_before"))
    new_version_file = F.when(F.col("opened") > 0, F.col("file_name"))
    later_chunks_window = (
        Window.partitionBy("user_id")
        .orderBy(F.desc("file_name"), F.desc("chunk"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        changes_df.groupBy(*_CHUNK_KEYS)
        .agg(
            F.min_by("line", "line_no").alias("first"),
            F.max_by("line", "line_no").alias("last"),
            F.count("*").alias("changes"),
        )
        .withColumn("line_before", F.lag("last").over(user_window))
        .withColumn("opened", F.col("changes") - is_continuation.cast("int"))
        .select(
            *_CHUNK_KEYS,
            "line_before",
            (F.sum("opened").over(user_window) - F.col("opened")).alias(
                "versions_before"
            ),
            F.min(new_version_file).over(later_chunks_window).alias("next_file"),
        )
    )
