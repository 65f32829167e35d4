"""Command-line interface for ingesting files and running jobs and load groups."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rollcall.jobs import JOBS, JOBS_BY_KIND
from rollcall.loads.catalog import LOADS
from rollcall.plans.folder_run import run_drop_folder
from rollcall.plans.groups import GROUPS, run_group
from rollcall.plans.intake import CLERK_TOTALS_SCHEMA, Intake
from rollcall.plans.landing import export_landed_files, land_nested_exports
from rollcall.plans.publishing import publish
from rollcall.session import build_session
from rollcall.settings import DEFAULTS, Settings
from rollcall.sinks.store import Store
from rollcall.sources.warehouse import create_views
from rollcall.streaming.loads import start_drop_folder_stream
from rollcall.workspace import Workspace

TABLE_LOADS = {load.name: load for load in LOADS if load.mode.has_table}
ROW_LOADS = {load.name: load for load in LOADS if load.columns}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rollcall").setLevel(logging.INFO)
    return arguments.command(arguments) or 0


def _list_jobs(arguments: argparse.Namespace) -> None:
    for kind, jobs in JOBS_BY_KIND.items():
        print(kind)
        for job in jobs:
            print(f"  {job.__name__:28}{job.__doc__.splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    _write_or_show(
        JOBS[arguments.job](
            build_session(), arguments.exports, _build_settings(arguments)
        ),
        arguments.output,
    )


def _run_group(arguments: argparse.Namespace) -> int:
    workspace = Workspace(
        build_session(), arguments.exports, _build_settings(arguments)
    )
    run = run_group(workspace, arguments.group, arguments.parallel_steps)
    run.steps().orderBy("step").show(len(run.statuses), truncate=False)
    return 1 if run.errors else 0


def _take_in(arguments: argparse.Namespace) -> None:
    spark = build_session()
    _build_intake(spark, arguments).run(spark, arguments.exports)


def _run_folder(arguments: argparse.Namespace) -> None:
    spark = build_session()
    result = run_drop_folder(
        spark,
        _build_intake(spark, arguments),
        arguments.exports,
        _build_settings(arguments),
    )
    _write_or_show(result, arguments.output)


def _build_intake(spark: SparkSession, arguments: argparse.Namespace) -> Intake:
    reader = spark.read.schema(CLERK_TOTALS_SCHEMA).options(
        header=True, enforceSchema=False, mode="FAILFAST"
    )
    clerk_totals = (
        reader.csv(arguments.clerk_totals) if arguments.clerk_totals else None
    )
    return Intake(arguments.drops, arguments.week, clerk_totals)


def _land(arguments: argparse.Namespace) -> None:
    raw_zone = land_nested_exports(
        build_session(), arguments.drops, arguments.warehouse
    )
    if arguments.export_to:
        _write_or_show(
            export_landed_files(raw_zone, arguments.export_to).drop("file_id"),
            arguments.output,
        )


def _publish(arguments: argparse.Namespace) -> None:
    workspace = Workspace(
        build_session(), arguments.exports, _build_settings(arguments)
    )
    publish(TABLE_LOADS[arguments.table], workspace, arguments.name)


def _watch(arguments: argparse.Namespace) -> None:
    workspace = Workspace(
        build_session(), arguments.exports, _build_settings(arguments)
    )
    start_drop_folder_stream(
        ROW_LOADS[arguments.table], arguments.drops, workspace, arguments.every
    ).awaitTermination()


def _query(arguments: argparse.Namespace) -> None:
    spark = build_session()
    create_views(spark, arguments.warehouse)
    _write_or_show(spark.sql(arguments.query), arguments.output)


def _compact(arguments: argparse.Namespace) -> None:
    store = Store(build_session(), arguments.store)
    if not store.version:
        raise SystemExit(f"Nothing is stored at {arguments.store}.")
    store.compact()
    store.commit()
    print(*store.unlisted_folders(), sep="\n")


def _write_or_show(result: DataFrame, output_path: str | None) -> None:
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=False)


def _build_settings(arguments: argparse.Namespace) -> Settings:
    return Settings(
        **{field.name: getattr(arguments, field.name) for field in fields(Settings)}
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rollcall", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    intake_parser = subparsers.add_parser(
        "intake", help="take new CSV files into the raw tables"
    )
    intake_parser.set_defaults(command=_take_in)
    intake_parser.add_argument(
        "--exports", required=True, help="the folder of raw tables"
    )
    _add_intake_options(intake_parser)

    folder_parser = subparsers.add_parser(
        "folder", help="take in new CSV files, load them, and report per school"
    )
    folder_parser.set_defaults(command=_run_folder)
    _add_intake_options(folder_parser)
    _add_output_option(folder_parser)
    _add_workspace_options(folder_parser, needs_warehouse=True)

    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.set_defaults(command=_run_job)
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    _add_output_option(run_parser)
    _add_workspace_options(run_parser, needs_warehouse=False)

    group_parser = subparsers.add_parser(
        "group", help="run a group of loads, or resume its stopped run"
    )
    group_parser.set_defaults(command=_run_group)
    group_parser.add_argument("group", choices=GROUPS)
    group_parser.add_argument(
        "--parallel-steps", type=int, default=4, help="how many loads run side by side"
    )
    _add_workspace_options(group_parser, needs_warehouse=True)

    watch_parser = subparsers.add_parser(
        "watch", help="load a report's new CSV files straight from the drop folder"
    )
    watch_parser.set_defaults(command=_watch)
    watch_parser.add_argument("table", choices=ROW_LOADS)
    watch_parser.add_argument("--drops", required=True, help="the drop folder")
    watch_parser.add_argument(
        "--every", help='keep watching at this interval, such as "5 minutes"'
    )
    _add_workspace_options(watch_parser, needs_warehouse=True)

    land_parser = subparsers.add_parser(
        "land", help="copy an outside service's files to the raw zone"
    )
    land_parser.set_defaults(command=_land)
    land_parser.add_argument("--drops", required=True, help="the drop folder")
    land_parser.add_argument(
        "--warehouse", required=True, help="the folder of the standing tables"
    )
    land_parser.add_argument(
        "--export-to",
        help="also write the landed files to this folder, under their stamped names",
    )
    _add_output_option(land_parser)

    publish_parser = subparsers.add_parser(
        "publish", help="give a table a lasting name in Spark's catalog"
    )
    publish_parser.set_defaults(command=_publish)
    publish_parser.add_argument("table", choices=TABLE_LOADS, metavar="TABLE")
    publish_parser.add_argument(
        "name", help="dataset and table, such as student_info.roster"
    )
    _add_workspace_options(publish_parser, needs_warehouse=True)

    sql_parser = subparsers.add_parser(
        "sql", help="query the standing tables by their names"
    )
    sql_parser.set_defaults(command=_query)
    sql_parser.add_argument("query")
    sql_parser.add_argument(
        "--warehouse", required=True, help="the folder of the standing tables"
    )
    _add_output_option(sql_parser)

    compact_parser = subparsers.add_parser(
        "compact", help="merge a table's folders and print those no longer needed"
    )
    compact_parser.set_defaults(command=_compact)
    compact_parser.add_argument(
        "store", help="the table's folder, such as warehouse/roster"
    )
    return parser


def _add_intake_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--drops", required=True, help="the drop folder")
    parser.add_argument("--week", help="the week label for these files, such as W07")
    parser.add_argument(
        "--clerk-totals",
        help=f"a CSV file with the columns {', '.join(CLERK_TOTALS_SCHEMA.names)}",
    )


def _add_output_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing its top",
    )


def _add_workspace_options(
    parser: argparse.ArgumentParser, needs_warehouse: bool
) -> None:
    parser.add_argument("--exports", required=True, help="the folder of raw tables")
    parser.add_argument(
        "--warehouse",
        dest="warehouse_dir",
        required=needs_warehouse,
        help="the standing tables",
    )
    parser.add_argument(
        "--as-of", type=date.fromisoformat, help="ignore batches with a later run date"
    )
    parser.add_argument("--school-year", default=DEFAULTS.school_year)
    parser.add_argument("--senior-year", type=int, default=DEFAULTS.senior_year)
    parser.add_argument(
        "--behavior-senior-year", type=int, default=DEFAULTS.behavior_senior_year
    )
    parser.add_argument(
        "--autumn-end", type=date.fromisoformat, default=DEFAULTS.autumn_end
    )
    parser.add_argument("--midyear", type=date.fromisoformat, default=DEFAULTS.midyear)
    parser.add_argument(
        "--year-end-from", type=date.fromisoformat, default=DEFAULTS.year_end_from
    )
    parser.add_argument(
        "--model-dir",
        help="a stored absence model for the watchlist, such as last year's",
    )
