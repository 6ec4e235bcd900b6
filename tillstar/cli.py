"""Command line: ``python -m tillstar schema | load | rebuild | dump | restore | run | list``."""

import argparse
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillstar.errors import LoadRejectedError
from tillstar.jobs.load import OUTPUT_KINDS, load_exports, rebuild
from tillstar.jobs.scripts import export_database, load_script
from tillstar.jobs.views import audit_views
from tillstar.plans.registry import all_plans
from tillstar.session import build_session
from tillstar.sources.database_schema import schema_script
from tillstar.sources.script import current_script
from tillstar.sources.tables import read_star, build_region_lookup

# Read the password from the environment because command-line arguments are visible to other users.
PASSWORD_ENV_VAR = "TILLSTAR_DB_PASSWORD"


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except LoadRejectedError as exc:
        raise SystemExit(f"load refused: {exc}") from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillstar", description="Sales analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    schema_parser = add_command("schema", _print_schema)
    schema_parser.add_argument(
        "--recreate", metavar="DATABASE", help="drop and create it, for MySQL"
    )

    dump_parser = add_command("dump", _dump)
    restore_parser = add_command("restore", _restore)
    dump_parser.add_argument(
        "data_dir", help="a folder of Parquet tables, or the target of a load"
    )
    dump_parser.add_argument(
        "target", help="the folder under which the script is written"
    )
    dump_parser.add_argument(
        "database", help="the database that the script drops and recreates"
    )
    restore_parser.add_argument("source", help="a script file, or a folder of them")
    restore_parser.add_argument("target", help="the folder for the tables")

    load_parser = add_command("load", _load)
    rebuild_parser = add_command("rebuild", _rebuild)
    for subparser in (load_parser, rebuild_parser):
        subparser.add_argument(
            "source", help="a CSV file, a folder of them or a glob pattern"
        )
        subparser.add_argument(
            "target", help="the folder for the output and the quarantine"
        )
    load_parser.add_argument("--kind", choices=OUTPUT_KINDS, default="tables")
    load_parser.add_argument(
        "--database", help="a database name or, for kind 'database', a JDBC address"
    )
    load_parser.add_argument(
        "--user", help=f"the JDBC user; put the password in ${PASSWORD_ENV_VAR}"
    )
    rebuild_parser.add_argument(
        "database", help="the catalog database to drop and recreate"
    )

    run_parser = add_command("run", _run)
    run_parser.add_argument(
        "plan", choices=all_plans(), metavar="plan", help="a name from 'list'"
    )
    run_parser.add_argument(
        "data_dir", help="a folder of Parquet tables, or the target of a load"
    )
    run_parser.add_argument(
        "--save", help="a new folder to write the result to, as Parquet"
    )

    add_command("list", _list_plans)
    return parser


def _print_schema(options: argparse.Namespace) -> None:
    """Print the DDL that creates the tables in an external database."""
    print(schema_script(recreate=options.recreate), end="")


def _dump(options: argparse.Namespace) -> None:
    """Export the star schema tables as a MySQL script that recreates the database."""
    spark = _get_session()
    _show(
        export_database(
            read_star(spark, options.data_dir), options.target, options.database
        )
    )
    print(current_script(spark, options.target))


def _restore(options: argparse.Namespace) -> None:
    """Load a script of INSERT statements into tables."""
    _show(load_script(_get_session(), options.source, options.target))


def _load(options: argparse.Namespace) -> None:
    """Load CSV exports into tables, an INSERT script or a database."""
    credentials = {"user": options.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    report_df = load_exports(
        _get_session(),
        options.source,
        options.target,
        options.kind,
        database=options.database,
        login={name: value for name, value in credentials.items() if value},
    )
    _show(report_df)


def _rebuild(options: argparse.Namespace) -> None:
    """Recreate a catalog database from CSV exports and check its views."""
    spark = _get_session()
    rebuild(
        build_region_lookup(spark), options.source, options.target, options.database
    )
    _show(audit_views(spark))


def _run(options: argparse.Namespace) -> None:
    """Run a plan and either preview the first rows or save the full result."""
    result_df = all_plans()[options.plan](_get_session(), options.data_dir)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        _show(result_df)


def _list_plans(_: argparse.Namespace) -> None:
    """List the available plans."""
    for name, plan in all_plans().items():
        print(f"{name:32}{plan.__doc__.splitlines()[0]}")


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _show(df: DataFrame) -> None:
    df.show(50, truncate=40)
