"""The command line: ``python -m gradeloom <command>``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from gradeloom import plans
from gradeloom.plans import charts, fact, imports, publication, resent, warehouse
from gradeloom.schema import WAREHOUSE_TABLES
from gradeloom.session import get_spark_session
from gradeloom.sources.database import DIALECTS, Database, create_statement
from gradeloom.sources.files import join_path
from gradeloom.sources.inputs import read_sheet_folder
from gradeloom.sources.scratch import store

log = logging.getLogger("gradeloom")

# Credentials are taken from the environment, so that they show in no process list.
CREDENTIAL_VARIABLES = {
    "user": "GRADELOOM_DB_USER",
    "password": "GRADELOOM_DB_PASSWORD",
}

Query = Callable[[SparkSession, str], DataFrame]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status: 1 if an input or the output folder is unfit."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        if "text" in args:
            print(args.text(args))
        else:
            args.job(get_spark_session(args.master), args).show(truncate=60)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0


def available_queries() -> dict[str, Query]:
    """The public functions of :mod:`gradeloom.plans` that take a session and a data folder."""
    found = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            takes = list(inspect.signature(function).parameters)[:2]
            if function.__module__ == module.name and takes == ["spark", "data_dir"]:
                found[name] = function
    return found


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    query = available_queries()[args.query]
    parameters = inspect.signature(query).parameters
    if getattr(args, "activities", None):
        if "activity_codes" not in parameters:
            raise ValueError(f"{args.query} takes no mapping of activities")
        mapping = json.loads(args.activities.read_text(encoding="utf-8"))
        return query(spark, args.data, args.output, activity_codes=mapping)
    if "output_dir" in parameters:
        return query(spark, args.data, args.output)
    return store(query(spark, args.data), join_path(args.output, args.query))


def _export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    variables = CREDENTIAL_VARIABLES.items()
    credentials = {
        name: os.environ[source] for name, source in variables if source in os.environ
    }
    return warehouse.warehouse_database_export(
        spark, args.data, args.output, args.url, credentials, args.connections
    )


def _import(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return imports.import_exports(spark, args.data, args.output)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return resent.ingest_files(read_sheet_folder(spark, args.files), args.output)


def _charts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return charts.figures_from_reports(spark, args.reports, args.date)


def _query_list(_: argparse.Namespace) -> str:
    queries = sorted(available_queries().items())
    return "\n".join(
        f"{name:32}{query.__doc__.splitlines()[0]}" for name, query in queries
    )


def _ddl(args: argparse.Namespace) -> str:
    dialect = DIALECTS[args.dialect]
    return "\n\n".join(
        f"{create_statement(table, dialect)};" for table in WAREHOUSE_TABLES
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gradeloom", description="Grades and attendance jobs."
    )
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit gives one"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(name: str, about: str, **defaults) -> argparse.ArgumentParser:
        added = commands.add_parser(name, help=about, description=about)
        added.set_defaults(**defaults)
        return added

    def with_folders(added: argparse.ArgumentParser) -> argparse.ArgumentParser:
        added.add_argument("data", help="folder of the input tables")
        added.add_argument("output", help="folder for the results")
        return added

    def with_mapping(added: argparse.ArgumentParser) -> None:
        about = 'JSON file that maps headers to activities, like {"V": {"TALLER 1": "TALLER1"}}'
        added.add_argument("--activities", type=Path, help=about)

    for name, query, about in (
        ("fact", fact.feedback_fact, "build the feedback fact table"),
        (
            "publish",
            publication.publish_all_outputs,
            "publish the fact and all reports",
        ),
        ("load", warehouse.star_schema_load, "load the typed warehouse tables"),
    ):
        added = with_folders(command(name, about, job=_run_query, query=query.__name__))
        if "activity_codes" in inspect.signature(query).parameters:
            with_mapping(added)

    with_folders(
        command(
            "import", "turn other tools' CSV exports into typed tables", job=_import
        )
    )

    figures = command(
        "charts", "compute the charts' figures from published reports", job=_charts
    )
    figures.add_argument("reports", help="folder that publish wrote to")
    figures.add_argument(
        "--date", type=date.fromisoformat, help="date to stamp; today by default"
    )

    export = with_folders(
        command("export", "load the tables into a SQL database", job=_export)
    )
    export.add_argument(
        "--url", help="JDBC URL; without one the export is only rehearsed"
    )
    export.add_argument(
        "--connections", type=int, default=Database.connections, help="per table"
    )

    ingest = command("ingest", "read a folder of raw grade sheet files", job=_ingest)
    ingest.add_argument("files", help="folder with the files under V and P")
    ingest.add_argument("output", help="folder for the results")

    run = command("run", "run any query or job by name", job=_run_query)
    run.add_argument(
        "query", choices=available_queries(), metavar="query", help="see: list"
    )
    with_mapping(with_folders(run))

    command("list", "list the queries and jobs", text=_query_list)
    ddl = command(
        "ddl", "print the statements that create the SQL warehouse", text=_ddl
    )
    ddl.add_argument("dialect", choices=DIALECTS)
    return parser
