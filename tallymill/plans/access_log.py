"""Traffic analysis of web-server logs in Common Log Format."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numeric import sum_or_zero, to_integer
from tallymill.functions.text import capture_groups
from tallymill.functions.times import parse_timestamp_ntz
from tallymill.operators.breakdowns import Breakdown, aggregate_breakdowns
from tallymill.operators.columns import with_computed
from tallymill.operators.ranking import dense_ranks_in_large_groups
from tallymill.operators.sketches import frequent_items
from tallymill.storage import materialize

# Common Log Format: host ident user [time offset] "method resource protocol" status size
REQUEST_PATTERN = (
    r'(\S+)\s(\S+)\s(\S+)\s\[(\S+)\s[+-]\d{4}\]\s"(\S+)\s(\S+)\s(\S+)"\s(\S+)\s(\S+)'
)
TIMESTAMP_FORMAT = "dd/MMM/yyyy:HH:mm:ss"
FIELDS = (
    "host",
    "ident",
    "user_id",
    "ts",
    "method",
    "resource",
    "protocol",
    "status",
    "size",
)
COLUMNS = """
    host STRING, ident STRING, user_id STRING, ts TIMESTAMP_NTZ, method STRING, resource STRING,
    protocol STRING, status INT, size BIGINT
"""
NOT_FOUND = 404

COUNT_REPORTS = ("protocol", "status", "method", "host", "hour", "day", "day_404")
_TOP_RESOURCE_REPORTS = {"top_resource": "n", "largest_transfer": "max_size"}
REPORTS = (*COUNT_REPORTS, *_TOP_RESOURCE_REPORTS)


def parse(lines: DataFrame, drop_malformed: bool = False) -> DataFrame:
    """Parse the first request in each ``line`` and add its nine typed ``FIELDS``.

    ``ts`` is the wall-clock time as logged; the zone offset is ignored. An invalid timestamp,
    status or size becomes null. A line without a request gets empty strings and nulls, and is
    kept unless ``drop_malformed`` is set.
    """
    # Matching only at the start of a token keeps the search linear on very long malformed lines.
    groups = capture_groups(F.col("line"), rf".*?(?<!\S){REQUEST_PATTERN}", len(FIELDS))
    columns = {name: F.get("_groups", index) for index, name in enumerate(FIELDS)}
    columns["ts"] = parse_timestamp_ntz(columns["ts"], TIMESTAMP_FORMAT)
    columns["status"] = to_integer(columns["status"])
    columns["size"] = to_integer(columns["size"], "bigint")
    log_df = (
        with_computed(lines, "_groups", groups).withColumns(columns).drop("_groups")
    )
    return log_df.filter(_is_request()) if drop_malformed else log_df


def outcome() -> Column:
    """Return ``loaded`` for a valid parsed line, or else its first rejection reason."""
    return (
        F.when(~_is_request(), "no_match")
        .when(F.col("ts").isNull(), "bad_time")
        .when(F.col("status").isNull(), "bad_status")
        .otherwise("loaded")
    )


def problem() -> Column:
    """Return ``no_match`` for a line without a request, ``not_found`` for a 404, otherwise null."""
    return F.when(~_is_request(), "no_match").when(
        F.col("status") == NOT_FOUND, "not_found"
    )


def traffic_report(
    log_df: DataFrame,
    reports: Sequence[str] = REPORTS,
    *,
    separate_years: bool = False,
    all_by_count: bool = False,
) -> DataFrame:
    """Compute any of the nine traffic reports in one pass, as rows of ``report``, ``item``, ``n``.

    The ``COUNT_REPORTS`` count lines per value, malformed lines included. ``top_resource`` is the
    most requested resource; ``largest_transfer`` is the one with the largest single response, with
    that size as ``n``. Protocols, statuses and methods are ordered by value, the rest by count.

    Args:
        separate_years: format days as ``yyyy-MM-dd`` instead of merging years as ``MM-dd``.
        all_by_count: order protocols, statuses and methods by count too.
    """
    if not reports or set(reports) - set(REPORTS):
        raise ValueError(f"Choose reports among {REPORTS}, not {reports}.")
    date = F.col("ts").cast("date").cast("string")
    day = date if separate_years else F.substring(date, 6, 5)
    breakdowns = {
        "protocol": Breakdown(F.col("protocol")),
        "status": Breakdown(F.col("status")),
        "method": Breakdown(F.col("method")),
        "host": Breakdown(F.col("host")),
        "hour": Breakdown(F.hour("ts")),
        "day": Breakdown(F.col("day")),
        "day_404": Breakdown(F.col("day"), only=F.col("status") == NOT_FOUND),
    }
    top_reports = {
        name: metric
        for name, metric in _TOP_RESOURCE_REPORTS.items()
        if name in reports
    }
    selected_breakdowns = {
        name: breakdown for name, breakdown in breakdowns.items() if name in reports
    }
    if top_reports:
        selected_breakdowns["resource"] = Breakdown(F.col("resource"))

    metrics = [F.count("*").alias("n"), F.max("size").alias("max_size")]
    metrics_df = aggregate_breakdowns(
        log_df.withColumn("day", day), selected_breakdowns, *metrics
    )
    if top_reports:
        metrics_df = materialize(metrics_df)
    report_df = metrics_df.filter(F.col("report") != "resource").select(
        "report", "item", "n"
    )
    for name, metric in top_reports.items():
        report_df = report_df.unionByName(_get_top_resource(metrics_df, name, metric))

    sort_by_count = F.lit(all_by_count) | ~F.col("report").isin(
        "protocol", "status", "method"
    )
    return report_df.orderBy(
        "report",
        F.when(sort_by_count, F.col("n")).desc(),
        to_integer(F.col("item")),
        "item",
    )


def top_resource(log_df: DataFrame) -> DataFrame:
    """Return the most requested ``resource`` and its count ``n``, breaking ties by name."""
    counts_df = log_df.groupBy("resource").agg(F.count("*").alias("n"))
    return counts_df.orderBy(F.desc("n"), "resource").limit(1)


def largest_transfer(log_df: DataFrame) -> DataFrame:
    """Return the ``resource`` and ``size`` of the largest response, breaking ties by name."""
    sizes_df = log_df.filter(F.col("size").isNotNull()).select("resource", "size")
    return sizes_df.orderBy(F.desc("size"), "resource").limit(1)


def daily_health(log_df: DataFrame) -> DataFrame:
    """Aggregate requests, distinct hosts, bytes, and the 404 count and share per calendar day."""
    per_host_df = (
        _with_time_period(log_df, "log_date", F.col("ts").cast("date"))
        .groupBy("log_date", "host")
        .agg(
            F.count("*").alias("requests"),
            F.sum("size").alias("bytes"),
            F.count_if(F.col("status") == NOT_FOUND).alias("not_found"),
        )
    )
    return per_host_df.groupBy("log_date").agg(
        F.sum("requests").alias("requests"),
        F.count("*").alias("hosts"),
        sum_or_zero("bytes").alias("bytes"),
        F.sum("not_found").alias("not_found"),
        (F.sum("not_found") / F.sum("requests")).alias("not_found_share"),
    )


def hourly_status(log_df: DataFrame) -> DataFrame:
    """Aggregate requests and bytes by ``hour_start`` and ``status``; skip invalid timestamps."""
    midnight = F.col("ts").cast("date").cast("timestamp_ntz")
    return (
        _with_time_period(
            log_df, "hour_start", F.timestamp_add("HOUR", F.hour("ts"), midnight)
        )
        .groupBy("hour_start", "status")
        .agg(F.count("*").alias("requests"), sum_or_zero("size").alias("bytes"))
    )


def resource_bytes(log_df: DataFrame) -> DataFrame:
    """Aggregate requests, bytes and maximum response size per resource, dense-ranked by bytes."""
    resources_df = (
        log_df.filter(_is_request())
        .groupBy("resource")
        .agg(
            F.count("*").alias("requests"),
            sum_or_zero("size").alias("bytes"),
            F.max("size").alias("max_size"),
        )
    )
    ranked_df = dense_ranks_in_large_groups(resources_df, [], "bytes")
    return ranked_df.select(
        *resources_df.columns, F.col("rank_desc").alias("bytes_rank")
    )


def frequent_resources(log_df: DataFrame, share: float = 0.002) -> DataFrame:
    """Estimate request counts of frequent resources with a sketch, avoiding a shuffle by resource.

    Includes every resource with at least ``share`` of all requests and none with under half that.
    An estimate is off by at most a quarter of ``share``.
    """
    frequent_df = frequent_items(
        log_df.filter(_is_request()),
        F.col("resource"),
        share=0.75 * share,
        error=0.25 * share,
    )
    return frequent_df.toDF("resource", "approx_requests", "total_requests")


def _is_request() -> Column:
    return F.col("host") != ""


def _with_time_period(log_df: DataFrame, output_col: str, period: Column) -> DataFrame:
    return with_computed(log_df, output_col, period).filter(
        F.col(output_col).isNotNull()
    )


def _get_top_resource(metrics_df: DataFrame, report: str, metric: str) -> DataFrame:
    return (
        metrics_df.filter((F.col("report") == "resource") & F.col(metric).isNotNull())
        .select(F.lit(report).alias("report"), "item", F.col(metric).alias("n"))
        .orderBy(F.desc("n"), "item")
        .limit(1)
    )
