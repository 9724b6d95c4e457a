"""Read text files as one row per line and parse lines into columns."""

from collections import Counter
from collections.abc import Callable, Sequence
from os.path import commonprefix
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tallymill.functions.text import capture_groups, split_fields, is_blank
from tallymill.operators.columns import with_computed
from tallymill.operators.ranking import number_across_chunks
from tallymill.storage import materialize

NUMBERED_LINE_COLUMNS = "file_name STRING, line_no BIGINT, line STRING"

Parser = Callable[[DataFrame], DataFrame]


def source_file_name() -> Column:
    """Return the decoded name of each row's source file."""
    return _decode_path(F.col("_metadata.file_name"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, folder or glob into a ``line`` column, including blank lines."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def read_numbered_lines(
    spark: SparkSession, path: str, parse: Parser | None = None
) -> DataFrame:
    """Read each ``line`` with its ``file_name`` and 1-based ``line_no`` within that file.

    Files with the same name in different folders are identified by their path relative to the
    common root of all input files. See ``number_lines`` for ``parse``.
    """
    df = with_source_metadata(read_text(spark.read, path))
    paths = [
        [unquote(part) for part in uri.split("/") if part] for uri in df.inputFiles()
    ]
    duplicates = [
        name for name, n in Counter(parts[-1] for parts in paths).items() if n > 1
    ]
    if duplicates:
        relative_path = F.regexp_replace(
            "_path", f"^([^/]+/+){{{len(commonprefix(paths))}}}", ""
        )
        qualified_name = F.when(
            F.col("file_name").isin(duplicates), _decode_path(relative_path)
        )
        df = df.withColumn("file_name", qualified_name.otherwise(F.col("file_name")))
    return number_lines(df, parse)


def read_text(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read text files as input for ``with_source_metadata``.

    A logical file may also be stored as a partition folder ``file_name=<name>`` with part files
    ordered by name. When streaming, all parts of a file must arrive in the same micro-batch.
    """
    text_df = reader.text(path)
    if "file_name" in text_df.columns:
        return reader.schema("value STRING, file_name STRING").text(path)
    return text_df


def with_source_metadata(text_df: DataFrame) -> DataFrame:
    """Select each ``line`` of a text scan with its ``file_name``, ``_path`` and split offset."""
    file_name = (
        F.col("file_name") if "file_name" in text_df.columns else source_file_name()
    )
    return text_df.select(
        file_name.alias("file_name"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.col(text_df.columns[0]).alias("line"),
    )


def number_lines(lines_df: DataFrame, parse: Parser | None = None) -> DataFrame:
    """Add ``line_no`` to the output of ``with_source_metadata``, still reading splits in parallel.

    The rows are materialized once, because Spark may split the files differently on each read.
    ``parse`` is applied beforehand so that only its output is stored. It must preserve every row
    and every column except ``line``.
    """
    df = lines_df.withColumn("_position", F.monotonically_increasing_id())
    staged_df = materialize(parse(df) if parse else df)
    df = number_across_chunks(
        staged_df, ["file_name"], ["_path", "_split"], "_position", "line_no"
    )
    return df.select("file_name", "line_no", *df.drop("file_name", "line_no").columns)


def split_columns(
    lines_df: DataFrame, separator: str, columns: Sequence[str]
) -> DataFrame:
    """Split ``line`` and add its leading fields as string columns. Missing fields are null.

    Whitespace is not trimmed, quotes are treated literally, and extra fields are ignored.
    """
    split_df = with_computed(
        lines_df, "_fields", split_fields(F.col("line"), separator)
    )
    exprs = {name: F.get("_fields", index) for index, name in enumerate(columns)}
    return split_df.withColumns(exprs).drop("_fields")


def extract_regex_columns(
    lines_df: DataFrame, pattern: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``is_match`` and one string column per capture group of a full-line regex.

    The extracted columns are null for lines that do not match.
    """
    # An extra group captures an appended sentinel character, so it is non-empty only on a match.
    groups = capture_groups(
        F.concat("line", F.lit("!")), rf"(?:{pattern})(!)\z", count=len(columns) + 1
    )
    is_match = F.get("_groups", len(columns)) != ""
    exprs = {
        name: F.when(is_match, F.get("_groups", index))
        for index, name in enumerate(columns)
    }
    groups_df = with_computed(lines_df, "_groups", groups)
    return groups_df.withColumns({"is_match": is_match, **exprs}).drop("_groups")


def read_text_columns(
    spark: SparkSession,
    path: str,
    width: int,
    separator: str = ",",
    null_marker: str = "",
) -> DataFrame:
    """Read headerless, unquoted files as ``width`` string columns named ``_c0``, ``_c1``, etc.

    Blank lines are skipped. ``width`` is explicit because Spark would infer too few columns from
    a short first line.
    """
    names = [f"_c{index}" for index in range(width)]
    lines_df = read_lines(spark, path).filter(~is_blank(F.col("line")))
    return split_columns(lines_df, separator, names).select(
        *(F.nullif(name, F.lit(null_marker)).alias(name) for name in names)
    )


def _decode_path(path: Column) -> Column:
    """Decode a percent-encoded path, preserving plus signs, which Spark leaves unencoded."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
