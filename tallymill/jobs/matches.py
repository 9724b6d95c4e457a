"""Jobs for football match results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans import matches
from tallymill.sources.lines import read_numbered_lines
from tallymill.sources.reports import save_report
from tallymill.storage import scratch_released


@scratch_released()
def report_teams(
    spark: SparkSession,
    leagues: str,
    output: str,
    teams: Sequence[str] = matches.DEFAULT_TEAMS,
) -> DataFrame:
    """Compare teams using ``::``-delimited result files. Writes ``results`` and ``teams``."""
    matches_df = matches.parse(read_numbered_lines(spark, leagues))
    results_df = save_report(output, "results", matches.results(matches_df))
    return save_report(output, "teams", matches.compare_teams(results_df, teams))
