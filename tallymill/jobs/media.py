"""Jobs for blog posts and episode ratings."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans import blogs
from tallymill.plans.episodes import season_ratings
from tallymill.sources.formats import JSON, restore_write_order, read_csv, read_files
from tallymill.sources.reports import save_report
from tallymill.storage import materialize, scratch_released


@scratch_released()
def enrich_posts(
    spark: SparkSession,
    posts: str,
    output: str,
    popular_above: int = blogs.POPULARITY_THRESHOLD,
) -> DataFrame:
    """Add doubled hits, a popularity flag and an author id to JSON blog posts. Writes ``posts``."""
    # Materialize to parse the JSON once: the sort scans its input twice, first to sample range bounds.
    parsed_df = materialize(
        read_files(spark, posts, JSON, blogs.COLUMNS).drop("Url", "Published")
    )
    enriched_df = blogs.enrich(parsed_df, popular_above)
    return restore_write_order(save_report(output, "posts", enriched_df))


def rate_seasons(
    spark: SparkSession, episodes: str, output: str, rating_column: str = "rating"
) -> DataFrame:
    """Compute the average episode rating per season from CSV files. Writes ``season_ratings``."""
    episodes_df = read_csv(spark, episodes).withColumnRenamed(rating_column, "rating")
    return restore_write_order(
        save_report(output, "season_ratings", season_ratings(episodes_df))
    )
