"""Fire department call analytics. Each row is one unit's response; a call has one or more rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.numeric import is_finite, nan_to_null, sum_or_zero
from tallymill.functions.text import empty_to_null
from tallymill.functions.times import parse_date, parse_timestamp_ntz
from tallymill.operators.breakdowns import Breakdown, aggregate_breakdowns
from tallymill.operators.columns import with_computed
from tallymill.operators.latest import latest_per_key
from tallymill.operators.sketches import float_quantiles

# Call record schema, with columns in file order.
COLUMNS = """
    call_number BIGINT, unit_id STRING, incident_number BIGINT, call_type STRING,
    call_date STRING, watch_date STRING, call_final_disposition STRING, available_dt_tm STRING,
    address STRING, city STRING, zipcode INT, battalion STRING, station_area STRING, box STRING,
    original_priority STRING, call_priority STRING, final_priority INT, als_unit BOOLEAN,
    call_type_group STRING, num_alarms INT, unit_type STRING, unit_sequence_in_call_dispatch INT,
    fire_prevention_district STRING, supervisor_district STRING, neighborhood STRING,
    location_point STRING, row_id STRING, delay_minutes FLOAT
"""
DATE_FORMAT = "MM/dd/yyyy"
TIME_FORMAT = "hh:mm:ss a"

# Default report parameters.
MEDICAL_CALL_TYPE = "Medical Incident"
SLOW_RESPONSE_MINUTES = 5
REPORT_YEAR = 2018
REPORT_CITY = "San Francisco"

YEAR_REPORTS = ("call_type", "month", "week", "city_neighborhood", "neighborhood_delay")


def parse_call_date(date_layout: str = DATE_FORMAT) -> Column:
    """Parse ``call_date`` using ``date_layout``, returning null for invalid dates."""
    return parse_date(F.col("call_date"), date_layout)


def parse_available_time(date_layout: str = DATE_FORMAT) -> Column:
    """Parse ``available_dt_tm``, the time the unit became available again; null if invalid."""
    return parse_timestamp_ntz(F.col("available_dt_tm"), f"{date_layout} {TIME_FORMAT}")


def with_timestamps(calls: DataFrame, date_layout: str = DATE_FORMAT) -> DataFrame:
    """Add the parsed timestamp columns ``incident_ts``, ``watch_ts`` and ``available_ts``."""
    return calls.withColumns(
        {
            "incident_ts": parse_timestamp_ntz(F.col("call_date"), date_layout),
            "watch_ts": parse_timestamp_ntz(F.col("watch_date"), date_layout),
            "available_ts": parse_available_time(date_layout),
        }
    )


def other_types(calls: DataFrame, excluded_type: str = MEDICAL_CALL_TYPE) -> DataFrame:
    """Return responses whose call type is non-null and not equal to ``excluded_type``."""
    return calls.filter(F.col("call_type") != excluded_type).select(
        "incident_number", "available_dt_tm", "call_type"
    )


def slow_responses(
    calls: DataFrame, threshold_minutes: float = SLOW_RESPONSE_MINUTES
) -> DataFrame:
    """Return responses with a delay greater than ``threshold_minutes``."""
    delay = F.col("delay_minutes")
    return calls.filter((delay > threshold_minutes) & ~F.isnan(delay)).select(
        "row_id", delay.alias("response_delay_minutes")
    )


def top_types(calls: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` call types by response count."""
    return (
        calls.filter(F.col("call_type").isNotNull())
        .groupBy("call_type")
        .agg(F.count("*").alias("n"))
        .orderBy(F.desc("n"), "call_type")
        .limit(k)
    )


def count_by_neighborhood_and_zip(calls: DataFrame) -> DataFrame:
    """Count responses per neighborhood and ZIP code, sorted by descending count."""
    return (
        calls.groupBy("neighborhood", "zipcode")
        .agg(F.count("*").alias("n"))
        .orderBy(F.desc("n"), "neighborhood", "zipcode")
    )


def compute_neighborhood_zip_association(calls: DataFrame) -> DataFrame:
    """Return one row with chi-square and Cramer's V for neighborhood and ZIP code, ignoring nulls.

    ``cramers_v`` is 0 if they are independent, 1 if one determines the other, and null if either
    has a single value. The chi-square formula needs only the nonzero contingency table cells.
    """
    keys = ["neighborhood", "zipcode"]
    pair_counts = calls.dropna(subset=keys).groupBy(*keys).agg(F.count("*").alias("n"))
    neighborhood_share, zip_share = (
        F.col("n") / F.sum("n").over(Window.partitionBy(k)) for k in keys
    )
    stats = pair_counts.withColumn("term", neighborhood_share * zip_share).agg(
        sum_or_zero("n").alias("n"),
        F.count_distinct("neighborhood").alias("n_neighborhoods"),
        F.count_distinct("zipcode").alias("n_zipcodes"),
        F.greatest(F.sum("term") - 1, F.lit(0.0)).alias("phi_square"),
    )
    min_dof = F.greatest(F.least("n_neighborhoods", "n_zipcodes") - 1, F.lit(0))
    return stats.withColumns(
        {
            "chi_square": F.col("n") * F.col("phi_square"),
            "cramers_v": F.sqrt(F.try_divide("phi_square", min_dof)),
        }
    ).drop("phi_square")


def audit_timestamps(calls: DataFrame, date_layout: str = DATE_FORMAT) -> DataFrame:
    """Count missing, invalid and valid values in each of the three raw date/time columns.

    Parsing silently converts invalid strings to null; this measures the data lost from reports.
    """
    field_counts = [
        F.struct(
            F.lit(raw_col).alias("field"),
            (F.count("*") - F.count(raw_col)).alias("n_missing"),
            (F.count(raw_col) - F.count(parsed_col)).alias("n_invalid"),
            F.count(parsed_col).alias("n_valid"),
        )
        for raw_col, parsed_col in [
            ("call_date", "incident_ts"),
            ("watch_date", "watch_ts"),
            ("available_dt_tm", "available_ts"),
        ]
    ]
    audit = with_timestamps(calls, date_layout).agg(
        F.array(*field_counts).alias("tallies")
    )
    return audit.select(F.inline("tallies"))


def profile(parsed_calls: DataFrame) -> DataFrame:
    """Return a single-row summary of call types, years, alarms and response delays.

    Expects parsed timestamps. Calls are pre-aggregated by type and year before the distinct types
    and years are collected.
    """
    delay = _delay_or_null()
    type_year_stats = parsed_calls.groupBy(
        empty_to_null(F.col("call_type")).alias("call_type"),
        F.year("incident_ts").alias("year"),
    ).agg(
        F.count("*").alias("n"),
        F.count_if(delay > SLOW_RESPONSE_MINUTES).alias("n_slow"),
        F.sum("num_alarms").alias("alarms"),
        F.sum(delay).alias("delay_sum"),
        F.count(delay).alias("delay_count"),
        F.min(delay).alias("min_delay"),
        F.max(delay).alias("max_delay"),
    )
    call_types = F.collect_set("call_type")
    return type_year_stats.agg(
        F.sort_array(call_types).alias("call_types"),
        F.size(call_types).cast("bigint").alias("n_call_types"),
        sum_or_zero(F.when(F.col("call_type") != MEDICAL_CALL_TYPE, F.col("n"))).alias(
            "n_other"
        ),
        sum_or_zero("n_slow").alias("n_slow"),
        F.sort_array(F.collect_set("year")).alias("years"),
        F.sum("alarms").alias("total_alarms"),
        F.try_divide(F.sum("delay_sum"), F.sum("delay_count")).alias("avg_delay"),
        F.min("min_delay").cast("double").alias("min_delay"),
        F.max("max_delay").cast("double").alias("max_delay"),
    )


def year_report(
    calls: DataFrame,
    year: int = REPORT_YEAR,
    city: str = REPORT_CITY,
    reports: Sequence[str] = YEAR_REPORTS,
    date_layout: str = DATE_FORMAT,
) -> DataFrame:
    """Count a calendar year's responses as ``n`` per ``report`` and ``item``, highest values first.

    ``week`` is the ISO week, so the last days of December can fall in week 1.
    ``city_neighborhood`` covers only ``city``; ``neighborhood_delay`` covers all cities and is the
    only report that populates ``avg_delay``.
    """
    neighborhood = empty_to_null(F.col("neighborhood"))
    breakdowns = {
        "call_type": Breakdown(empty_to_null(F.col("call_type"))),
        "month": Breakdown(F.month("day")),
        "week": Breakdown(F.weekofyear("day")),
        "city_neighborhood": Breakdown(neighborhood, only=F.col("city") == city),
        "neighborhood_delay": Breakdown(neighborhood),
    }
    # Pre-filter with a cheap substring match to avoid parsing dates from other years.
    candidates = calls.filter(F.col("call_date").contains(f"{year:04d}"))
    year_calls = with_computed(candidates, "day", parse_call_date(date_layout)).filter(
        F.year("day") == year
    )
    return aggregate_breakdowns(
        year_calls,
        {name: breakdowns[name] for name in reports},
        F.count("*").alias("n"),
        F.avg(F.when(F.col("report") == "neighborhood_delay", _delay_or_null())).alias(
            "avg_delay"
        ),
    ).orderBy("report", F.desc("avg_delay"), F.desc("n"), "item")


def summarize_calls(calls: DataFrame, date_layout: str = DATE_FORMAT) -> DataFrame:
    """Return each call's earliest date, unit count, alarm count, and minimum and maximum delay."""
    return (
        calls.filter(F.col("call_number").isNotNull())
        .groupBy("call_number")
        .agg(
            F.min(parse_call_date(date_layout)).alias("incident_date"),
            F.count_distinct("unit_id").alias("n_units"),
            F.max("num_alarms").alias("alarms"),
            F.min(_delay_or_null()).alias("min_delay"),
            F.max(_delay_or_null()).alias("max_delay"),
        )
    )


def estimate_delay_percentiles(calls: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 delay per neighborhood, ignoring non-finite values."""
    valid_calls = calls.filter(is_finite(F.col("delay_minutes")))
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return float_quantiles(valid_calls, ["neighborhood"], "delay_minutes", quantiles)


def current_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by ``row_id``, keeping the row with the latest ``available_ts``."""
    return latest_per_key(responses, ["row_id"], ["available_ts"])


def _delay_or_null() -> Column:
    return nan_to_null(F.col("delay_minutes"))
