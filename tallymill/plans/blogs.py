"""Blog posts and their hit counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Post schema, using the field names from the source JSON.
COLUMNS = """
    Id BIGINT, First STRING, Last STRING, Url STRING, Published STRING, Hits BIGINT,
    Campaigns ARRAY<STRING>
"""
POPULARITY_THRESHOLD = 10_000


def enrich(
    posts_df: DataFrame, popularity_threshold: int = POPULARITY_THRESHOLD
) -> DataFrame:
    """Return posts with doubled hits, a popularity flag and an author ID, by descending post ID.

    The author ID concatenates first name, last name and post ID, and is null if any is missing.
    """
    return posts_df.select(
        F.col("Id").alias("id"),
        F.col("Campaigns").alias("campaigns"),
        F.try_multiply("Hits", F.lit(2)).alias("double_hits"),
        (F.col("Hits") > popularity_threshold).alias("big_hitter"),
        F.concat("First", "Last", F.col("Id").cast("string")).alias("author_id"),
    ).orderBy(F.desc("id"))
