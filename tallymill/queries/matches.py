"""Queries on the ``match_lines`` table."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans import matches
from tallymill.sources.tables import read_table


def _read_matches(spark: SparkSession, tables: str) -> DataFrame:
    return matches.parse(read_table(spark, tables, "match_lines"))


def matches_results(spark: SparkSession, tables: str) -> DataFrame:
    """Return the season, matchday, teams and score of each match."""
    return matches.results(_read_matches(spark, tables))


MATCHES_RESULTS_SQL = r"""
    SELECT file_name, line_no, f[2] AS season, f[3] AS matchday, f[4] AS home_team,
           try_cast(regexp_extract(f[6], '^[+-]?\d+$') AS INT) AS home_goals,
           try_cast(regexp_extract(f[7], '^[+-]?\d+$') AS INT) AS away_goals, f[5] AS away_team
    FROM (SELECT *, string_split(line, '::') AS f FROM match_lines) WHERE len(f) >= 9
"""


def matches_season_records(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each team's record per season, combining home and away matches."""
    return matches.compute_season_records(_read_matches(spark, tables))


MATCHES_SEASON_RECORDS_SQL = f"""
    WITH played AS (SELECT * FROM ({MATCHES_RESULTS_SQL})
                    WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL),
    sides(season, team, own, other) AS (
        SELECT season, home_team, home_goals, away_goals FROM played
        UNION ALL
        SELECT season, away_team, away_goals, home_goals FROM played)
    SELECT season, team, count(*) AS played, count(*) FILTER (own > other) AS won,
           count(*) FILTER (own = other) AS drawn, count(*) FILTER (own < other) AS lost,
           sum(own)::BIGINT AS goals_for, sum(other)::BIGINT AS goals_against
    FROM sides GROUP BY season, team
"""
