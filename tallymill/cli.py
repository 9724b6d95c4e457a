"""Command-line interface with one subcommand per job, plus ``query`` for named queries.

Each subcommand is the job's hyphenated function name, and its options are the function's parameters.
"""

import argparse
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

import tallymill.queries
from tallymill.jobs import (
    access_log,
    accounts,
    candy,
    census,
    census_warehouse,
    exchange,
    fire_calls,
    matches,
    media,
    postal_areas,
    sales,
    staff,
    web,
    words,
)
from tallymill.session import build_session
from tallymill.sources.reports import save_report
from tallymill.streaming import jobs as streams

Query = Callable[[SparkSession, str], DataFrame]


def get_queries_by_name() -> dict[str, Query]:
    """Return the public functions in ``tallymill.queries``, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(
        tallymill.queries.__path__, "tallymill.queries."
    ):
        for name, member in vars(importlib.import_module(module_info.name)).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module_info.name
            )
            if is_module_function and not name.startswith("_"):
                queries[name] = member
    return dict(sorted(queries.items()))


def query(
    spark: SparkSession, name: str, tables: str, output: str | None = None
) -> DataFrame:
    """Run a named query on a directory of Parquet tables, saving the result if ``output`` is set."""
    result = get_queries_by_name()[name](spark, tables)
    return save_report(output, name, result) if output else result


COMMANDS = (
    query,
    access_log.report_traffic,
    access_log.report_visits,
    access_log.load_log_files,
    web.export_addresses,
    web.search_log_files,
    web.report_account_activity,
    accounts.merge_account_files,
    accounts.record_account_history,
    words.report_top_words,
    words.count_file_lines,
    sales.report_sales,
    sales.export_sorted_orders,
    census.report_census,
    census.report_age_structure,
    census.apply_extract_files,
    census.record_landing_totals,
    census_warehouse.build_census_warehouse,
    fire_calls.profile_calls,
    fire_calls.report_call_year,
    fire_calls.merge_call_files,
    fire_calls.model_delays,
    staff.relate_staff,
    matches.report_teams,
    postal_areas.report_population,
    postal_areas.load_area_files,
    candy.count_candy,
    candy.describe_candy,
    candy.build_candy_catalog,
    media.enrich_posts,
    media.rate_seasons,
    exchange.convert_dataset,
    exchange.exchange_as_avro,
    exchange.import_table,
    streams.stream_word_counts,
    streams.stream_to_archive,
    streams.stream_hourly_status,
    streams.stream_user_hits,
    streams.stream_error_feed,
    streams.stream_revenue,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="tallymill",
        description="Run a Spark job and show the start of its main result.",
        epilog="@FILE reads further arguments from a file, one per line; use it for passwords.",
        fromfile_prefix_chars="@",
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        description = inspect.getdoc(command).replace("``", "'")
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
            epilog=_format_query_list() if command is query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            options = _get_argparse_options(parameter)
            if command is query and parameter.name == "name":
                options |= {"choices": get_queries_by_name(), "metavar": "NAME"}
            subparser.add_argument("--" + parameter.name.replace("_", "-"), **options)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = vars(build_parser().parse_args(argv))
    command, master, num_rows = (
        options.pop(name) for name in ("command", "master", "show")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallymill").setLevel(logging.INFO)
    result = command(build_session(f"tallymill {command.__name__}", master), **options)
    if num_rows:
        result.show(num_rows, truncate=60)


def _format_query_list() -> str:
    entries = (
        f"  {name}\n      {inspect.getdoc(func)}"
        for name, func in get_queries_by_name().items()
    )
    return "\n".join(["queries:", *entries]).replace("``", "'")


def _get_argparse_options(parameter: inspect.Parameter) -> dict:
    """Return the ``add_argument`` options for a scalar, optional or sequence parameter."""
    if parameter.annotation is bool:
        return {"action": "store_true"}
    options = {
        "type": (*typing.get_args(parameter.annotation), parameter.annotation)[0]
    }
    if typing.get_origin(parameter.annotation) is Sequence:
        options["nargs"] = "+"
    if parameter.default is inspect.Parameter.empty:
        return options | {"required": True}
    return options | {"default": parameter.default, "help": "default: %(default)s"}
