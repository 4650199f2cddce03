"""Command-line interface: ``tundish refresh``, ``tundish run`` and ``tundish list``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tundish.catalog import discover_jobs
from tundish.plans.publishing import register_tables
from tundish.plans.refresh import log_findings, refresh
from tundish.session import build_session
from tundish.sources.lake import Lake


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tundish", description="Funnel and experiment analytics."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    refresh_parser = subparsers.add_parser(
        "refresh", help="rebuild all layers from two CSV deliveries"
    )
    refresh_parser.add_argument("journeys", help="CSV file or folder of journeys")
    refresh_parser.add_argument(
        "assignments", help="CSV file or folder of experiment assignments"
    )
    refresh_parser.add_argument("out", help="folder for the tables and exports")
    refresh_parser.add_argument(
        "--stamp", help="names the run; give it again to resume that run"
    )
    refresh_parser.add_argument(
        "--separator", default=",", help="the delimiter of both deliveries"
    )
    refresh_parser.add_argument(
        "--database", help="register the tables in this database of the catalog"
    )

    run_parser = subparsers.add_parser(
        "run", help="run one job on a folder of Parquet input tables"
    )
    run_parser.add_argument(
        "job", choices=discover_jobs(), metavar="job", help="see `tundish list`"
    )
    run_parser.add_argument("data_dir", help="folder that holds <table>.parquet")
    run_parser.add_argument(
        "--out", help="folder for the job's own tables, if it stores any"
    )
    run_parser.add_argument(
        "--save", help="write the result to this new Parquet folder"
    )
    run_parser.add_argument(
        "--show", type=int, default=20, help="rows to print if it is not saved"
    )

    subparsers.add_parser("list", help="list the jobs")
    return parser


def _create_session(args: argparse.Namespace) -> SparkSession:
    return build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tundish").setLevel(logging.INFO)

    if args.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
    elif args.command == "refresh":
        spark = _create_session(args)
        input_paths = args.journeys, args.assignments
        report = refresh(spark, *input_paths, args.out, args.stamp, args.separator)
        if args.database:
            register_tables(Lake(spark, args.out), args.database)
        log_findings(Lake(spark, args.out))
        report.show(truncate=False)
    else:
        job = discover_jobs()[args.job]
        if args.out and "out" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} stores no tables; use --save to keep its result")
        options = {"out": args.out} if args.out else {}
        result = job(_create_session(args), args.data_dir, **options)
        if args.save:
            result.write.parquet(args.save)
        else:
            result.show(args.show, truncate=40)
