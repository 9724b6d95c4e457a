"""Run one corpus query over a folder of Parquet tables and save its result."""

import argparse
import inspect

from tallymill.llm import queries
from tallymill.session import build_session
from tallymill.sources.reports import save_report

QUERIES = (
    queries.page_texts,
    queries.url_verdicts,
    queries.document_languages,
    queries.toxicity_scores,
    queries.near_duplicates,
    queries.embedding_duplicates,
    queries.benchmark_leaks,
    queries.secret_findings,
    queries.byte_token_round_trip,
    queries.stored_tokens,
)


def main(argv: list[str] | None = None) -> None:
    """Run the query selected on the command line and write its result to ``<output>/<name>``."""
    parser = argparse.ArgumentParser(prog="tallymill.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=inspect.getdoc(query))
        subparser.set_defaults(query=query)
        subparser.add_argument("--tables", required=True)
        subparser.add_argument("--output", required=True)
    args = parser.parse_args(argv)
    name = args.query.__name__
    save_report(args.output, name, args.query(build_session(name), args.tables))


if __name__ == "__main__":
    main()
