"""Viewer ratings for the episodes of a series."""

from pyspark.sql import DataFrame

VIEW = "episodes"

_SEASON_RATINGS_SQL = f"""
    SELECT try_cast(season AS INT) AS season, avg(try_cast(rating AS DOUBLE)) AS avg_rating
    FROM {VIEW}
    GROUP BY 1
    ORDER BY 1
"""


def season_ratings(episodes_df: DataFrame) -> DataFrame:
    """Register the input as ``VIEW``; return mean ``rating`` per ``season`` in numeric order."""
    episodes_df.createOrReplaceTempView(VIEW)
    return episodes_df.sparkSession.sql(_SEASON_RATINGS_SQL)
