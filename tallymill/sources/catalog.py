"""Manage databases, tables and views in the Spark catalog. A Hive metastore is optional."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.session import overridden
from tallymill.sources.formats import (
    PARQUET,
    FileFormat,
    repartition_for_write,
    read_files,
)
from tallymill.storage import (
    join_path,
    materialize,
    qualify_path,
    scratch_released,
    make_unique_name,
)

_OWNERSHIP_MARKER = "Built by a tallymill job and dropped by its next run"


def identifier(name: str) -> str:
    """Quote an optionally qualified name as a SQL identifier."""
    return ".".join("`{}`".format(part.replace("`", "``")) for part in name.split("."))


def rebuild_database(spark: SparkSession, name: str, parent_folder: str) -> None:
    """Create the database in a new folder, first dropping the one from a previous run, if any.

    Raises:
        ValueError: the database already exists and was not created by this function.
    """
    if spark.catalog.databaseExists(identifier(name)):
        if spark.catalog.getDatabase(identifier(name)).description != _OWNERSHIP_MARKER:
            raise ValueError(
                f"The database {name} belongs to someone else; choose another name."
            )
        spark.sql(f"DROP DATABASE {identifier(name)} CASCADE")
    location = qualify_path(
        spark, join_path(parent_folder, make_unique_name("database"))
    )
    spark.sql(
        f"CREATE DATABASE {identifier(name)} COMMENT {_text(_OWNERSHIP_MARKER)} LOCATION {_text(location)}"
    )


def create_table(
    spark: SparkSession,
    name: str,
    columns: str,
    file_format: FileFormat = PARQUET,
    partition_by: Sequence[str] = (),
) -> None:
    """Create an empty managed table from DDL ``columns``. Dropping the table deletes its data."""
    statement = f"CREATE TABLE {identifier(name)} ({columns}) {_build_using_clause(file_format)}"
    if partition_by:
        statement += " PARTITIONED BY ({})".format(
            ", ".join(map(identifier, partition_by))
        )
    spark.sql(statement)


def register_external_table(
    spark: SparkSession, name: str, columns: str, file_format: FileFormat, folder: str
) -> None:
    """Register an external table over existing files, or refresh it if already registered.

    No data is copied, and dropping the table leaves the files in place.

    Raises:
        ValueError: the table already exists with a different location.
    """
    table = identifier(name)
    location = qualify_path(spark, folder)
    if not spark.catalog.tableExists(table):
        spark.sql(
            f"CREATE TABLE {table} ({columns}) {_build_using_clause(file_format)} LOCATION {_text(location)}"
        )
    elif get_table_location(spark, name) == location:
        spark.catalog.refreshTable(table)
    else:
        raise ValueError(f"The table {name} exists and does not lie over {folder}.")


def get_table_location(spark: SparkSession, name: str) -> str:
    """Return the table's fully qualified storage location."""
    details_df = spark.sql(f"DESCRIBE TABLE EXTENDED {identifier(name)} AS JSON")
    location = details_df.select(
        F.get_json_object(details_df.columns[0], "$.location")
    ).first()[0]
    return qualify_path(spark, location)


def save_table(rows: DataFrame, name: str, file_format: FileFormat = PARQUET) -> None:
    """Save ``rows`` as a managed table, overwriting any existing data and schema.

    Raises:
        ValueError: a temporary view with the same name would shadow the table.
    """
    catalog = rows.sparkSession.catalog
    table = identifier(name)
    if (
        "." not in name
        and catalog.tableExists(table)
        and catalog.getTable(table).isTemporary
    ):
        raise ValueError(
            f"A temporary view is named {name}; qualify the table with its database."
        )
    writer = rows.write.format(file_format.source).options(**file_format.options)
    writer.mode("overwrite").saveAsTable(table)


def append_rows(rows: DataFrame, name: str) -> None:
    """Append ``rows`` to a table, selecting only the columns in the table's schema."""
    table = identifier(name)
    rows.select(*rows.sparkSession.table(table).columns).write.insertInto(table)


def load_files(
    spark: SparkSession, name: str, path: str, file_format: FileFormat
) -> None:
    """Append the files at ``path`` to a table using its schema, leaving the files in place."""
    append_rows(
        read_files(spark, path, file_format, spark.table(identifier(name)).schema), name
    )


@scratch_released()
def replace_contents(rows: DataFrame, name: str) -> None:
    """Overwrite a table with ``rows``, which may be derived from the same table.

    Spark cannot overwrite a table it is reading, so the rows are staged first. The overwrite is
    not atomic: if it is interrupted, the table must be rebuilt from its source.
    """
    table = identifier(name)
    staged_df = materialize(rows.select(*rows.sparkSession.table(table).columns))
    staged_df.write.insertInto(table, overwrite=True)


def overwrite_partitions(rows: DataFrame, name: str) -> None:
    """Overwrite only the table partitions present in ``rows`` (dynamic partition overwrite)."""
    spark, table = rows.sparkSession, identifier(name)
    columns = spark.catalog.listColumns(table)
    repartitioned_df = repartition_for_write(
        rows.select(*(column.name for column in columns)),
        [column.name for column in columns if column.isPartition],
    )
    # Catalog tables ignore the equivalent writer option and would lose all other partitions.
    with overridden(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        repartitioned_df.write.insertInto(table, overwrite=True)


def create_file_view(
    spark: SparkSession,
    name: str,
    path: str,
    file_format: FileFormat,
    columns: str | None = None,
) -> DataFrame:
    """Create or replace a temporary view over the files at a path or glob, and return it."""
    schema = f"({columns})" if columns else ""
    using_clause = _build_using_clause(file_format.having(path=path))
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {identifier(name)} {schema} {using_clause}"
    )
    return spark.table(identifier(name))


def _text(value: str | bool) -> str:
    text = str(value).lower() if isinstance(value, bool) else value
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))


def _build_using_clause(file_format: FileFormat) -> str:
    options = ", ".join(
        f"{key} {_text(value)}" for key, value in file_format.options.items()
    )
    return f"USING {file_format.source}" + (f" OPTIONS ({options})" if options else "")
