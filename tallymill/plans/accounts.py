"""Web accounts, delivered as comma-separated lines without header or quoting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.text import field, split_fields, count_occurrences
from tallymill.operators.latest import latest_per_key
from tallymill.sources.lines import split_columns

SEPARATOR = ","
FIELDS = (
    "user_id",
    "opened",
    "closed",
    "first_name",
    "last_name",
    "street",
    "town",
    "state",
    "postcode",
    "phone",
)


def parse(lines: DataFrame) -> DataFrame:
    """Add the ``FIELDS`` by position, as raw strings; missing trailing fields are null."""
    return split_columns(lines, SEPARATOR, FIELDS)


def user_ids(lines: DataFrame) -> DataFrame:
    """Extract the ``user_id`` from each line."""
    return lines.select(field(F.col("line"), SEPARATOR, 0).alias("user_id"))


def is_complete() -> Column:
    """Return a predicate for lines with the expected field count and a non-empty user ID."""
    line = F.col("line")
    return (count_occurrences(line, SEPARATOR) == len(FIELDS) - 1) & ~line.startswith(
        SEPARATOR
    )


def current_records(accounts: DataFrame) -> DataFrame:
    """Return the latest record for each user, by ``file_name`` and then ``line_no``."""
    return latest_per_key(accounts, ["user_id"], ["file_name", "line_no"])


def keyed_by_postcode(lines: DataFrame) -> DataFrame:
    """Return each numbered line's postcode, user ID, last name, street and array of all fields."""
    return parse(lines).select(
        "file_name",
        "line_no",
        "postcode",
        "user_id",
        "last_name",
        "street",
        split_fields(F.col("line"), SEPARATOR).alias("account"),
    )


def count_names_by_postcode(lines: DataFrame) -> DataFrame:
    """Return the line count ``n`` per ``postcode`` and ``name``, formatted as ``last,first``."""
    full_name = F.concat_ws(",", "last_name", "first_name").alias("name")
    return (
        parse(lines)
        .filter(F.col("postcode").isNotNull())
        .groupBy("postcode", full_name)
        .agg(F.count("*").alias("n"))
    )


def collect_names_by_postcode(lines: DataFrame) -> DataFrame:
    """Collect each postcode's ``names`` into a sorted array with one entry per line.

    Duplicate names are shuffled as one row with a count, but the final array must fit in one row.
    ``count_names_by_postcode`` returns the same information without that limit.
    """
    name_counts = F.sort_array(
        F.collect_list(F.struct("name", F.col("n").cast("int").alias("n")))
    )
    names = F.flatten(
        F.transform(name_counts, lambda x: F.array_repeat(x["name"], x["n"]))
    )
    return count_names_by_postcode(lines).groupBy("postcode").agg(names.alias("names"))
