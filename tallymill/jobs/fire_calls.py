"""Jobs for emergency-call records.

Jobs that read CSV accept ``multiline``. Set it if values may contain newlines; note that Spark
then cannot split a file across tasks.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.plans import delay_model, fire_calls
from tallymill.session import run_concurrently
from tallymill.sources.formats import (
    CSV,
    JSON,
    apply_schema_by_position,
    restore_write_order,
    overwrite_partitions,
    read_csv,
    read_csv_preserving_strings,
    write_parquet,
    write_files,
)
from tallymill.sources.keyed_table import KeyedTable
from tallymill.sources.reports import save_report, save_reports
from tallymill.storage import join_path, scratch_released

_PROFILED_COLUMNS = (
    "row_id",
    "incident_number",
    "call_type",
    "available_dt_tm",
    "incident_ts",
    "watch_ts",
    "available_ts",
    "num_alarms",
    "delay_minutes",
)


def profile_calls(
    spark: SparkSession,
    calls: str,
    output: str,
    date_layout: str = fire_calls.DATE_FORMAT,
    multiline: bool = False,
) -> DataFrame:
    """Profile call records from CSV files, mapping the 28 columns to the schema by position.

    Writes ``responses`` with parsed timestamps, then derives ``profile`` (returned),
    ``other_types``, ``slow_responses`` and ``top_types`` from it. The CSV is parsed only once.
    """
    calls_df = read_csv(spark, calls, fire_calls.COLUMNS, multiline)
    timestamped_df = fire_calls.with_timestamps(calls_df, date_layout)
    responses_df = save_report(
        output, "responses", timestamped_df.select(*_PROFILED_COLUMNS)
    )
    reports = {
        "profile": fire_calls.profile(responses_df),
        "other_types": fire_calls.other_types(responses_df),
        "slow_responses": fire_calls.slow_responses(responses_df),
        "top_types": fire_calls.top_types(responses_df),
    }
    return save_reports(output, reports)["profile"]


def report_call_year(
    spark: SparkSession,
    calls: str,
    output: str,
    year: int = fire_calls.REPORT_YEAR,
    city: str = fire_calls.REPORT_CITY,
    date_layout: str = fire_calls.DATE_FORMAT,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV call records with schema inference, report on one year and export all years.

    Writes ``year_report`` (returned) and ``neighborhood_zip``, plus all records as ``parquet``,
    ``json`` and headerless ``csv``. The Parquet copy is the source for all other outputs.
    """
    inferred_df = read_csv_preserving_strings(
        spark, calls, fire_calls.COLUMNS, multiline
    )
    calls_df = write_parquet(inferred_df, join_path(output, "parquet"))
    typed_df = apply_schema_by_position(calls_df, fire_calls.COLUMNS)
    reports = {
        "year_report": fire_calls.year_report(
            typed_df, year, city, date_layout=date_layout
        ),
        "neighborhood_zip": fire_calls.count_by_neighborhood_and_zip(typed_df),
    }
    saved_reports, *_ = run_concurrently(
        spark,
        [
            partial(save_reports, output, reports),
            partial(write_files, calls_df, join_path(output, "json"), JSON),
            partial(
                write_files,
                calls_df,
                join_path(output, "csv"),
                CSV.having(header=False),
            ),
        ],
    )
    return restore_write_order(saved_reports["year_report"])


def merge_call_files(
    spark: SparkSession, calls: str, delivery: str, output: str, multiline: bool = False
) -> DataFrame:
    """Upsert a batch of CSV call records, named by ``delivery``, into the ``responses`` table."""
    return upsert_calls(
        read_csv(spark, calls, fire_calls.COLUMNS, multiline), delivery, output
    )


def upsert_calls(calls: DataFrame, delivery: str, output: str) -> DataFrame:
    """Upsert call records into the ``responses`` table and return the updated table.

    For each ``row_id``, the record with the latest unit availability time is kept, so merges are
    idempotent and order-independent. Rows with a null id are written to the partition
    ``rejected/delivery=<delivery>``, which is overwritten when the same batch is rerun.
    """
    spark = calls.sparkSession
    has_id = F.col("row_id").isNotNull()
    responses_df = calls.filter(has_id).withColumn(
        "available_ts", fire_calls.parse_available_time()
    )
    table = _response_table(spark, output)
    rejected_df = calls.filter(~has_id).withColumn("delivery", F.lit(delivery))
    run_concurrently(
        spark,
        [
            partial(table.merge, responses_df),
            partial(
                overwrite_partitions,
                rejected_df,
                join_path(output, "rejected"),
                ["delivery"],
            ),
        ],
    )
    return table.read()


def read_current_responses(spark: SparkSession, output: str) -> DataFrame:
    """Read the current responses table under ``output``."""
    return _response_table(spark, output).read()


@scratch_released()
def model_delays(
    spark: SparkSession,
    calls: str,
    output: str,
    first_held_out_year: int = delay_model.FIRST_HOLDOUT_YEAR,
) -> DataFrame:
    """Train a response delay model on pre-holdout Parquet call records and score all records.

    Writes ``model``, ``scores`` from the saved model (returned), and ``errors`` for the training
    and holdout sets.
    """
    flagged_df = delay_model.with_training_flag(
        spark.read.parquet(calls), first_held_out_year
    )
    model_df = save_report(output, "model", delay_model.fit(flagged_df))
    predictions_df = delay_model.score(flagged_df, model_df)
    scores_df = save_report(
        output,
        "scores",
        predictions_df.select(
            "row_id", "delay_minutes", "in_training", "predicted_delay"
        ),
    )
    save_report(output, "errors", delay_model.errors(scores_df))
    return scores_df


def _response_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = f"{fire_calls.COLUMNS}, available_ts TIMESTAMP_NTZ"
    return KeyedTable(
        spark, join_path(output, "responses"), schema, fire_calls.current_responses
    )
