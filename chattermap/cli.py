"""The command line: list the queries, run one, or run the standard report."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from chattermap.jobs.report import ANALYSES, run_analyses, summarize
from chattermap.operators.quality import require_post_columns
from chattermap.queries.catalog import QUERIES
from chattermap.queries.stores import open_store_database
from chattermap.session import build_session
from chattermap.sources import tables


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("chattermap").setLevel(logging.INFO)
    arguments.command(arguments)


def _list_queries(arguments: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name:28}{query.purpose}")


def _run_query(arguments: argparse.Namespace) -> None:
    query = QUERIES[arguments.query]
    if arguments.store and not query.takes_store:
        raise SystemExit(
            f"{arguments.query} keeps nothing; use --output to store its result"
        )
    options = {"store": arguments.store} if arguments.store else {}
    result = query.run(build_session(), arguments.data, **options)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.rows, truncate=60)


def _run_report(arguments: argparse.Namespace) -> None:
    spark = build_session()
    posts = tables.scan_table(spark, arguments.posts)
    require_post_columns(posts)
    database = open_store_database(spark, arguments.store)
    summarize(run_analyses(posts, database, arguments.only)).show(
        vertical=True, truncate=False
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chattermap", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        command=_list_queries
    )

    run = subparsers.add_parser(
        "run", help="run one query and show or store its result"
    )
    run.add_argument(
        "query", choices=QUERIES, metavar="QUERY", help="a name from 'list'"
    )
    run.add_argument(
        "--data", required=True, help="folder with posts.parquet and other datasets"
    )
    run.add_argument(
        "--store", help="folder that keeps the query's tables from run to run"
    )
    run.add_argument("--output", help="new folder for the whole result, as Parquet")
    run.add_argument(
        "--rows", type=int, default=20, help="rows to show if there is no output"
    )
    run.set_defaults(command=_run_query)

    report = subparsers.add_parser(
        "report", help="run the standard analyses and store the results"
    )
    report.add_argument(
        "--posts", required=True, help="table name, or path with a slash"
    )
    report.add_argument(
        "--store", required=True, help="folder that keeps the result tables"
    )
    report.add_argument("--only", nargs="+", choices=ANALYSES, default=ANALYSES)
    report.set_defaults(command=_run_report)
    return parser
