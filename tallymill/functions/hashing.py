"""Hash functions for string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def repeated_md5(text: Column, iterations: Column) -> Column:
    """Apply hex-encoded MD5 ``iterations`` times; zero iterations returns the text unchanged."""
    return F.aggregate(
        F.array_repeat(F.lit(0), iterations), text, lambda digest, _: F.md5(digest)
    )
