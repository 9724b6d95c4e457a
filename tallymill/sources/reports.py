"""Write job results as one Parquet folder per report."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from tallymill.session import run_concurrently
from tallymill.sources.formats import write_parquet
from tallymill.storage import join_path

_log = logging.getLogger(__name__)


def save_report(output: str, name: str, report: DataFrame) -> DataFrame:
    """Write a report to ``<output>/<name>``, overwriting any existing one, and read it back."""
    folder = join_path(output, name)
    written_df = write_parquet(report, folder)
    _log.info("Wrote %s", folder)
    return written_df


def save_reports(output: str, reports: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Write reports concurrently and return the saved DataFrames, keyed by report name."""
    spark = next(iter(reports.values())).sparkSession
    writes = [
        partial(save_report, output, name, report) for name, report in reports.items()
    ]
    return dict(zip(reports, run_concurrently(spark, writes)))
