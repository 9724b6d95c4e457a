"""Readers and writers for Parquet, JSON, CSV, Avro and text files."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tallymill.operators.ranking import number_across_chunks
from tallymill.operators.sizing import is_broadcastable
from tallymill.session import get_shuffle_partitions
from tallymill.storage import join_path, exists, list_names

# Spark pads part numbers to five digits; beyond that, file names no longer sort in partition order.
_MAX_ORDERED_FILES = 100_000

_WRITERS_PER_KEY = 4

# Overwrite the whole folder and write a _SUCCESS marker, regardless of the session config.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
}


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and the options shared by its reader and writer."""

    source: str
    options: Mapping[str, str | bool] = field(default_factory=dict)

    def having(self, **options: str | bool) -> "FileFormat":
        """Return a copy with the given options added or overridden."""
        return replace(self, options={**self.options, **options})


TEXT = FileFormat("text")
PARQUET = FileFormat("parquet")
JSON = FileFormat("json")

# Spark ships this class, but the short name "avro" requires an additional package.
AVRO = FileFormat("org.apache.spark.sql.avro.AvroFileFormat")

# RFC 4180 CSV: quotes are doubled, backslashes are literal, and whitespace is not trimmed.
CSV = FileFormat(
    "csv",
    {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
)

# CSV whose values may contain any kind of line break. Not splittable: one task reads each file.
MULTILINE_CSV = CSV.having(multiLine=True, lineSep="\n")


def read_files(
    spark: SparkSession,
    path: str,
    file_format: FileFormat,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read a file, folder or glob. Values that cannot be parsed as their type become null.

    ``schema`` is matched by position for CSV and by name for other formats. If omitted, Parquet
    and Avro use their embedded schema, while CSV and JSON need an extra pass to infer it.
    """
    reader = spark.read.format(file_format.source).options(**file_format.options)
    reader = (
        reader.option("inferSchema", True) if schema is None else reader.schema(schema)
    )
    return reader.load(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files with headers. Set ``multiline`` if values may contain line breaks."""
    return read_files(spark, path, CSV.having(multiLine=multiline), schema)


def read_csv_preserving_strings(
    spark: SparkSession, path: str, columns: str, multiline: bool = False
) -> DataFrame:
    """Read CSV files with inferred types, except where the DDL ``columns`` declares a string.

    Schema inference would otherwise parse codes such as 06 and 6 as the same number.
    """
    schema = read_csv(spark, path, multiline=multiline).schema
    for inferred, expected in zip(schema, StructType.fromDDL(columns)):
        if expected.dataType == StringType():
            inferred.dataType = StringType()
    return read_csv(spark, path, schema, multiline)


def read_parquet_or_empty(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table with ``schema``, or return an empty DataFrame if it does not exist."""
    folders = [folder] if exists(spark, folder) else []
    return spark.read.schema(schema).parquet(*folders)


def apply_schema_by_position(rows: DataFrame, columns: str) -> DataFrame:
    """Rename and cast columns by position to match the DDL ``columns``. Failed casts become null.

    Headers vary between data providers, and inferred types depend on the data: a single
    non-numeric value turns a numeric column into a string column.
    """
    schema = StructType.fromDDL(columns)
    return rows.toDF(*schema.names).withColumns(
        {column.name: F.col(column.name).try_cast(column.dataType) for column in schema}
    )


def write_files(
    rows: DataFrame,
    folder: str,
    file_format: FileFormat = PARQUET,
    *,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
) -> None:
    """Write ``rows`` without repartitioning, into partition folders if ``partition_by`` is given.

    Raises:
        ValueError: overwriting would delete files that are not the output of a previous write,
            for example when a job's output folder is accidentally the parent of its input.
    """
    options = {**_WRITE_OPTIONS, **file_format.options}
    is_full_overwrite = (
        mode == "overwrite" and options["partitionOverwriteMode"] == "static"
    )
    if is_full_overwrite and _has_non_spark_files(rows.sparkSession, folder):
        raise ValueError(
            f"{folder} holds files that no earlier run wrote; choose another output."
        )
    writer = rows.write.format(file_format.source).options(**options).mode(mode)
    (writer.partitionBy(*partition_by) if partition_by else writer).save(folder)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains a ``_SUCCESS`` marker."""
    return exists(spark, join_path(folder, "_SUCCESS"))


def write_parquet(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table in ``folder`` with ``rows`` and read it back."""
    write_files(rows, folder, partition_by=partition_by)
    written_df = read_parquet_or_empty(rows.sparkSession, folder, rows.schema)
    return written_df.select(*rows.columns) if partition_by else written_df


def overwrite_partitions(
    rows: DataFrame, folder: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the Parquet partitions present in ``rows`` (dynamic partition overwrite)."""
    dynamic_format = PARQUET.having(partitionOverwriteMode="dynamic")
    write_files(rows, folder, dynamic_format, partition_by=partition_by)


def repartition_for_write(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` to limit the number of files a partitioned write produces.

    Each key is salted into four buckets, and AQE splits any partition still too large for one
    task. AQE would coalesce a small input into a single task that creates every folder serially,
    so small inputs are repartitioned across all cores instead.
    """
    if is_broadcastable(rows):
        return rows.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, *keys
        )
    salted_df = rows.withColumn("_salt", F.spark_partition_id() % _WRITERS_PER_KEY)
    return salted_df.hint("rebalance", *keys, "_salt").drop("_salt")


def write_sorted_parquet(
    rows: DataFrame, order_by: Sequence[Column], folder: str
) -> DataFrame:
    """Write Parquet files that are globally sorted in name order; read them back with ``row_no``.

    The input partition ID is the last sort key, so even identical rows are spread across files.
    The file count is fixed, or AQE would coalesce those rows again because they compress so well.
    """
    spark = rows.sparkSession
    order_by = [*order_by, F.col("_origin")]
    num_files = (
        spark.sparkContext.defaultParallelism
        if is_broadcastable(rows)
        else get_shuffle_partitions(spark)
    )
    sorted_df = (
        rows.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(min(num_files, _MAX_ORDERED_FILES), *order_by)
        .sortWithinPartitions(*order_by)
    )
    indexed_df = write_parquet(sorted_df.drop("_origin"), folder).withColumns(
        {"_file": F.col("_metadata.file_name"), "_index": F.col("_metadata.row_index")}
    )
    return number_across_chunks(indexed_df, [], ["_file"], "_index", "row_no")


def restore_write_order(df: DataFrame) -> DataFrame:
    """Sort a ``write_parquet`` result back into write order, as Spark reads large files first."""
    return df.orderBy("_metadata.file_name", "_metadata.row_index")


def _has_non_spark_files(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has entries other than Spark part files, partitions and markers.

    A folder with a ``_SUCCESS`` marker is assumed to contain only Spark output.
    """
    if is_write_complete(spark, folder):
        return False
    names = list_names(spark, folder)
    return any(
        not name.startswith(("part-", "_", ".")) and "=" not in name for name in names
    )
