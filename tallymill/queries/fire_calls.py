"""Queries on the ``fire_calls`` table."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.fire_calls import model_delays
from tallymill.plans import fire_calls
from tallymill.sources.tables import read_table, get_table_path
from tallymill.storage import create_scratch_path

CALLS_WITH_TIMESTAMPS_SQL = r"""
    SELECT *, CASE WHEN NOT isnan(delay_minutes) THEN delay_minutes END AS delay,
           try_strptime(regexp_extract(call_date, '^\d\d/\d\d/\d{4}$'), '%m/%d/%Y') AS incident_ts,
           try_strptime(regexp_extract(watch_date, '^\d\d/\d\d/\d{4}$'), '%m/%d/%Y') AS watch_ts,
           try_strptime(regexp_extract(available_dt_tm, '^\d\d/\d\d/\d{4} \d\d:\d\d:\d\d [AP]M$'),
                        '%m/%d/%Y %I:%M:%S %p') AS available_ts
    FROM fire_calls
"""


def _read_calls(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "fire_calls")


def fire_other_types(spark: SparkSession, tables: str) -> DataFrame:
    """Return the responses to non-medical calls."""
    return fire_calls.other_types(_read_calls(spark, tables))


FIRE_OTHER_TYPES_SQL = """
    SELECT incident_number, available_dt_tm, call_type
    FROM fire_calls WHERE call_type <> 'Medical Incident'
"""


def fire_slow_responses(spark: SparkSession, tables: str) -> DataFrame:
    """Return the responses delayed by more than five minutes."""
    return fire_calls.slow_responses(_read_calls(spark, tables))


FIRE_SLOW_RESPONSES_SQL = f"""
    SELECT row_id, delay AS response_delay_minutes FROM ({CALLS_WITH_TIMESTAMPS_SQL}) WHERE delay > 5
"""


def fire_timestamps(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the three date/time strings of each response into timestamps."""
    parsed_df = fire_calls.with_timestamps(_read_calls(spark, tables))
    return parsed_df.select("row_id", "incident_ts", "watch_ts", "available_ts")


FIRE_TIMESTAMPS_SQL = f"""
    SELECT row_id, incident_ts, watch_ts, available_ts FROM ({CALLS_WITH_TIMESTAMPS_SQL})
"""


def fire_time_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count the missing, unparseable and valid values in each date/time column."""
    return fire_calls.audit_timestamps(_read_calls(spark, tables))


FIRE_TIME_AUDIT_SQL = f"""
    SELECT field, count(*) FILTER (text IS NULL) AS n_missing,
           count(text) FILTER (parsed IS NULL) AS n_invalid, count(parsed) AS n_valid
    FROM (SELECT unnest(['call_date', 'watch_date', 'available_dt_tm']) AS field,
                 unnest([call_date, watch_date, available_dt_tm]) AS text,
                 unnest([incident_ts, watch_ts, available_ts]) AS parsed
          FROM ({CALLS_WITH_TIMESTAMPS_SQL}))
    GROUP BY field
"""


def fire_top_types(spark: SparkSession, tables: str) -> DataFrame:
    """The ten most common call types."""
    return fire_calls.top_types(_read_calls(spark, tables))


FIRE_TOP_TYPES_SQL = """
    SELECT call_type, count(*) AS n FROM fire_calls WHERE call_type IS NOT NULL
    GROUP BY call_type ORDER BY n DESC, call_type LIMIT 10
"""


def fire_neighborhood_zip(spark: SparkSession, tables: str) -> DataFrame:
    """Count responses by neighborhood and ZIP code."""
    return fire_calls.count_by_neighborhood_and_zip(_read_calls(spark, tables))


FIRE_NEIGHBORHOOD_ZIP_SQL = """
    SELECT neighborhood, zipcode, count(*) AS n FROM fire_calls GROUP BY ALL
"""


def fire_neighborhood_zip_association(spark: SparkSession, tables: str) -> DataFrame:
    """Measure the association between neighborhood and ZIP code with chi-square and Cramer's V."""
    return fire_calls.compute_neighborhood_zip_association(_read_calls(spark, tables))


FIRE_NEIGHBORHOOD_ZIP_ASSOCIATION_SQL = f"""
    WITH cells AS (
        SELECT neighborhood, zipcode, n AS seen,
               sum(n) OVER (PARTITION BY neighborhood) * sum(n) OVER (PARTITION BY zipcode)
                   / sum(n) OVER () AS expected
        FROM ({FIRE_NEIGHBORHOOD_ZIP_SQL}) WHERE neighborhood IS NOT NULL AND zipcode IS NOT NULL)
    SELECT sum(seen)::BIGINT AS n, count(DISTINCT neighborhood) AS n_neighborhoods,
           count(DISTINCT zipcode) AS n_zipcodes,
           sum((seen - expected) ** 2 / expected) + (n - sum(expected)) AS chi_square,
           sqrt(chi_square / n / nullif(least(n_neighborhoods, n_zipcodes) - 1, 0)) AS cramers_v
    FROM cells
"""


def fire_call_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row per call, with its unit count and minimum and maximum response delay."""
    return fire_calls.summarize_calls(_read_calls(spark, tables))


FIRE_CALL_SUMMARY_SQL = f"""
    SELECT call_number, min(incident_ts)::DATE AS incident_date, count(DISTINCT unit_id) AS n_units,
           max(num_alarms) AS alarms, min(delay) AS min_delay, max(delay) AS max_delay
    FROM ({CALLS_WITH_TIMESTAMPS_SQL}) WHERE call_number IS NOT NULL GROUP BY call_number
"""


def fire_delay_percentiles_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile response delay per neighborhood."""
    return fire_calls.estimate_delay_percentiles(_read_calls(spark, tables))


def fire_delay_regression(spark: SparkSession, tables: str) -> DataFrame:
    """Fit, save and reload a linear model of response delay, and score every response with it."""
    return model_delays(
        spark,
        get_table_path(tables, "fire_calls"),
        create_scratch_path(spark, "delays"),
    )
