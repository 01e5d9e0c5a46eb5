"""Command-line interface: ``python -m platemart <command>``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from platemart.catalog import Query, discover_queries
from platemart.plans.full_run import run_warehouse
from platemart.plans.ingest import (
    load_named_file,
    load_new_files,
    reconcile_load_history,
    validate_files,
)
from platemart.plans.restore import restore_star, star_rows
from platemart.session import build_session
from platemart.sources.stage import list_files
from platemart.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then show its result or save it as Parquet."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        sys.stdout.write(
            "".join(
                f"{name}: {_get_query_summary(query)}\n"
                for name, query in sorted(discover_queries().items())
            )
        )
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = args.job(build_session(args.master), args)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=60)


def _get_query_summary(query: Query) -> str:
    """Return the first paragraph of the query's docstring as a single line."""
    return " ".join(inspect.getdoc(query).split("\n\n")[0].replace("``", "").split())


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return run_warehouse(
        spark,
        args.stage_dir,
        args.output_dir,
        args.as_of,
        skip_markers=args.skip_markers,
    )


def _manifest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return list_files(spark, args.stage_dir)


def _validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return validate_files(
        spark, args.stage_dir, skip_markers=args.skip_markers
    ).orderBy("loadable", "file_path")


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.output_dir)
    load_new_files(warehouse, args.stage_dir, skip_markers=args.skip_markers)
    return reconcile_load_history(warehouse)


def _load_file(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.output_dir)
    if not load_named_file(warehouse, args.file_path, args.stage_dir):
        raise SystemExit(f"{args.file_path} was rejected")
    return reconcile_load_history(warehouse)


def _restore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.output_dir)
    restore_star(warehouse, args.bundle_dir)
    return star_rows(warehouse.snapshot()).groupBy("table_name").count()


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    query = discover_queries()[args.name]
    options = {
        name: getattr(args, name)
        for name in ("output_dir", "as_of")
        if getattr(args, name)
    }
    for name in options.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{args.name} does not take --{name.replace('_', '-')}")
    return query(spark, args.data_dir, **options)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="platemart", description="A restaurant-listings warehouse on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe all queries")

    def add_command(
        name: str, job: Callable[..., DataFrame], summary: str, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        subparser.add_argument(
            "--master", help="Spark master URL, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many result rows to show"
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to this new folder as Parquet",
        )
        subparser.set_defaults(job=job)
        return subparser

    add_command("manifest", _manifest, "list the staged files", "stage_dir")
    validate = add_command(
        "validate",
        _validate,
        "check staged files, or one file, without loading them",
        "stage_dir",
    )
    ingest = add_command(
        "ingest",
        _ingest,
        "load the staged files that were not loaded before",
        "stage_dir",
        "output_dir",
    )
    run = add_command(
        "run",
        _run,
        "rebuild the warehouse and its exports from staged files",
        "stage_dir",
        "output_dir",
    )
    for subparser in (validate, ingest, run):
        subparser.add_argument(
            "--skip-markers",
            action="store_true",
            help="pass over names that start with . or _",
        )
    load_file = add_command(
        "load-file", _load_file, "load one staged file", "file_path", "output_dir"
    )
    load_file.add_argument(
        "--stage-dir", help="the folder to which the path is relative"
    )
    add_command(
        "restore",
        _restore,
        "rebuild the star schema from an export bundle",
        "bundle_dir",
        "output_dir",
    )
    query = add_command(
        "query", _query, "run one query on a warehouse or a folder of Parquet tables"
    )
    query.add_argument("name", choices=sorted(discover_queries()), metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--output-dir", help="where a query that writes keeps its tables and exports"
    )
    for subparser in (run, query):
        subparser.add_argument(
            "--as-of",
            type=datetime.fromisoformat,
            help="reporting time, such as 2024-05-31T10:00",
        )
    return parser
