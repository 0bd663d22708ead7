"""Command line: run one analysis over a folder of tables, or a job over raw files.

    python -m beatwise list
    python -m beatwise run <analysis> <folder> [--out PATH] [--format parquet|csv] [--show N]
    python -m beatwise load-incidents <out> <csv> [<csv> ...]
    python -m beatwise ingest <out> --incidents <csv> [<csv> ...] --stations <csv> --income <csv> --census <csv> --code-book <txt>
    python -m beatwise income-per-capita <income> <census> --input csv|parquet [--out PATH]

Results go to ``--out`` (Parquet by default), or their first rows are printed. Nothing that exists is
overwritten. ``--null`` names the text that stands for NULL in CSV files; by default it is an empty field.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from beatwise import jobs
from beatwise.plans.income import income_per_capita_from_files
from beatwise.session import build_session
from beatwise.sources.files import SUPPORTED_FORMATS
from beatwise.sources.ingest import SourceFiles, ingest, load_incidents


def analyses() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def arguments() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="beatwise")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the analyses")
    run = sub.add_parser("run", help="run one analysis")
    run.add_argument("analysis")
    run.add_argument("folder", help="folder holding <table>.parquet")
    load = sub.add_parser("load-incidents", help="load raw incident files by their header names into one table")
    load.add_argument("out")
    load.add_argument("csv", nargs="+")
    tables = sub.add_parser("ingest", help="convert all raw source files to Parquet tables")
    tables.add_argument("out")
    tables.add_argument("--incidents", nargs="+", required=True)
    for name in ("stations", "income", "census", "code-book"):
        tables.add_argument(f"--{name}", required=True)
    capita = sub.add_parser("income-per-capita", help="income per capita straight from the raw ZIP-code files")
    capita.add_argument("income")
    capita.add_argument("census")
    capita.add_argument("--input", choices=SUPPORTED_FORMATS, required=True)
    for command in (load, tables, capita):
        command.add_argument("--null", default="", help="text that stands for NULL in CSV files")
    for command in (run, capita):
        command.add_argument("--out", help="write the result here instead of printing it")
        command.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    for command in (run, load, tables, capita):
        command.add_argument("--show", type=int, default=20)
    return parser


def result(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """What a command computes; loading and ingest also write their tables."""
    if args.command == "load-incidents":
        return load_incidents(spark, args.csv, args.out, args.null)
    if args.command == "ingest":
        return ingest(spark, SourceFiles(args.incidents, args.stations, args.income, args.census, args.code_book, args.null), args.out)
    if args.command == "income-per-capita":
        return income_per_capita_from_files(spark, args.income, args.census, args.input, args.null)
    return analyses()[args.analysis](spark, args.folder)


def main(argv=None, spark: SparkSession | None = None) -> int:
    """Run one command, in the given session or a new one."""
    args = arguments().parse_args(argv)
    if args.command == "list":
        for name, fn in sorted(analyses().items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.command == "run" and args.analysis not in analyses():
        print(f"unknown analysis {args.analysis!r}; try 'list'", file=sys.stderr)
        return 2
    try:
        df = result(spark or build_session(app_name=f"beatwise-{args.command}"), args)
    except ValueError as problem:
        print(problem, file=sys.stderr)
        return 2
    if args.command in ("run", "income-per-capita") and args.out:
        writer = df.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(args.out)
    elif args.show:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
