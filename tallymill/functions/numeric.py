"""Numeric parsing and null/NaN handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_integer(text: Column, integer_type: str = "int") -> Column:
    """Parse optionally signed ASCII digits as an integer; null on invalid input or overflow.

    ``try_cast`` alone accepts whitespace padding and incurs an exception for every invalid value.
    """
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(integer_type))


def null_to_zero(col: Column | str) -> Column:
    """Replace null with zero."""
    return F.coalesce(col, F.lit(0))


def sum_or_zero(col: Column | str) -> Column:
    """Sum a column, returning zero for a group with no non-null values."""
    return null_to_zero(F.sum(col))


def nan_to_null(col: Column) -> Column:
    """Replace NaN with null, since Spark sorts NaN above all numbers and propagates it to means."""
    return F.when(~F.isnan(col), col)


def is_finite(col: Column) -> Column:
    """Check that a value is not null, NaN or infinite."""
    return col.isNotNull() & (F.abs(col) < float("inf"))
