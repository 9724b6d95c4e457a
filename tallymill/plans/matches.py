"""Parse and analyze football results from ``::``-delimited lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numeric import to_integer
from tallymill.sources.lines import split_columns

SEPARATOR = "::"
FIELDS = (
    "match_id",
    "season",
    "matchday",
    "home_team",
    "away_team",
    "home_goals",
    "away_goals",
    "match_date",
    "epoch_seconds",
)

# Teams to compare by default.
DEFAULT_TEAMS = ("Real Oviedo", "Sporting de Gijon")

VIEW = "matches"

_COMPARE_TEAMS_SQL = f"""
    WITH sides AS (
        SELECT season, inline(array(
            named_struct('team', home_team, 'away_goals', CAST(NULL AS INT)),
            named_struct('team', away_team, 'away_goals', away_goals)))
        FROM {VIEW}
        WHERE array_contains(:teams, home_team) OR array_contains(:teams, away_team)
    ),
    seasons AS (
        SELECT team, season, sum(away_goals) AS away_goals
        FROM sides
        WHERE array_contains(:teams, team)
        GROUP BY team, season
        UNION ALL
        SELECT explode(:teams), NULL, NULL
    )
    SELECT
        team,
        count(season) AS seasons,
        min_by(season, struct(-away_goals, season)) FILTER (WHERE away_goals IS NOT NULL)
            AS best_away_season,
        max(away_goals) AS best_away_goals
    FROM seasons
    GROUP BY team
"""


def split_fields(lines: DataFrame) -> DataFrame:
    """Split ``line`` into the nine string ``FIELDS``, trim the last, and drop incomplete rows."""
    complete_rows = split_columns(lines, SEPARATOR, FIELDS).filter(
        F.col("epoch_seconds").isNotNull()
    )
    return complete_rows.withColumn("epoch_seconds", F.trim("epoch_seconds")).drop(
        "line"
    )


def parse(lines: DataFrame) -> DataFrame:
    """Apply ``split_fields`` and cast the goal columns to integers; invalid values become null."""
    goal_columns = {
        name: to_integer(F.col(name)) for name in ("home_goals", "away_goals")
    }
    return split_fields(lines).withColumns(goal_columns)


def results(matches: DataFrame) -> DataFrame:
    """Select each match's source file, line number, season, matchday, teams and score."""
    score_columns = ["home_team", "home_goals", "away_goals", "away_team"]
    return matches.select("file_name", "line_no", "season", "matchday", *score_columns)


def compare_teams(
    matches: DataFrame, teams: Sequence[str] = DEFAULT_TEAMS
) -> DataFrame:
    """Return each team's season count and best season by away goals (the earliest if tied).

    A team with no matches is listed with zero seasons. Registers ``matches`` as temp view ``VIEW``.
    """
    matches.createOrReplaceTempView(VIEW)
    return matches.sparkSession.sql(
        _COMPARE_TEAMS_SQL, {"teams": F.array(*map(F.lit, teams))}
    )


def compute_season_records(matches: DataFrame) -> DataFrame:
    """Aggregate games, wins, draws, losses and goals per team and season, skipping null scores."""

    def build_team_struct(team_col: str, scored_col: str, conceded_col: str) -> Column:
        column_mapping = {
            "team": team_col,
            "scored": scored_col,
            "conceded": conceded_col,
        }
        return F.struct(
            *(F.col(source).alias(name) for name, source in column_mapping.items())
        )

    team_structs = F.array(
        build_team_struct("home_team", "home_goals", "away_goals"),
        build_team_struct("away_team", "away_goals", "home_goals"),
    )
    scored = F.col("scored")
    conceded = F.col("conceded")
    return (
        matches.select("season", F.inline(team_structs))
        .filter(scored.isNotNull() & conceded.isNotNull())
        .groupBy("season", "team")
        .agg(
            F.count("*").alias("played"),
            F.count_if(scored > conceded).alias("won"),
            F.count_if(scored == conceded).alias("drawn"),
            F.count_if(scored < conceded).alias("lost"),
            F.sum(scored).alias("goals_for"),
            F.sum(conceded).alias("goals_against"),
        )
    )
