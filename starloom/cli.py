"""Command-line interface. Run `python -m starloom --help` to list the commands."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from starloom import models, plans, quality, reports, streaming
from starloom.functions.dates import Calendar
from starloom.operators.keys import consecutive_keys, interleaved_keys
from starloom.plans.extract import LANDING_TABLE
from starloom.plans.housekeeping import compact_tables, find_unused_files
from starloom.plans.rollback import (
    NoRestorePointError,
    expire_snapshots,
    roll_back_load,
)
from starloom.plans.rules import LoadRules, ConflictPolicy
from starloom.plans.run import (
    STEP_NAMES,
    LoadFailed,
    build_load_steps,
    run_steps,
    get_default_load_date,
)
from starloom.session import build_session
from starloom.sources.warehouse import Warehouse
from starloom.star import create_star_schema
from starloom.streaming.sink import Pace

log = logging.getLogger(__name__)

JOBS = {
    name: getattr(package, name)
    for package in (plans, quality, reports, streaming, models)
    for name in package.__all__
}
_OPTION_HELP = {
    "target": "the warehouse to write, which may be the root; by default a temporary branch",
    "stage": "the folder of delivered CSV files; by default the table csv_lines",
    "start_from": "resume at this step",
    "load_date": "by default today; a resumed load keeps its date",
    "skip_hidden": "only list staged names that start with a dot or an underscore",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit code: 1 if a load step or rollback failed, otherwise 0."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)-7s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (LoadFailed, NoRestorePointError) as error:
        log.error("%s", error)
        return 1
    return 0


def _init_command(arguments: argparse.Namespace) -> None:
    calendar = Calendar(*arguments.calendar) if arguments.calendar else None
    create_star_schema(Warehouse(build_session(), arguments.root), calendar)


def _steps(_: argparse.Namespace) -> None:
    for number, name in enumerate(STEP_NAMES, 1):
        print(number, name)


def _load_command(arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), arguments.root)
    rules = LoadRules(
        on_conflict=arguments.on_conflict,
        null_safe=arguments.null_safe,
        strict=arguments.strict,
        new_keys=consecutive_keys if arguments.consecutive_keys else interleaved_keys,
        lines_per_record=arguments.lines_per_record,
        skip_hidden=arguments.skip_hidden,
    )
    first_step = arguments.start_from or arguments.only
    load_date = arguments.load_date or get_default_load_date(
        warehouse, first_step, arguments.landing_table
    )
    steps = build_load_steps(
        warehouse, load_date, arguments.stage, rules, arguments.landing_table
    )
    if arguments.only:
        steps = {arguments.only: steps[arguments.only]}
    run_steps(warehouse, steps, arguments.start_from, arguments.mart)


def _undo_command(arguments: argparse.Namespace) -> None:
    _output_result(roll_back_load(build_session(), arguments.root), arguments)


def _cleanup_command(arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), arguments.root)
    log.info("consolidated: %s", compact_tables(warehouse, arguments.max_folders))
    if arguments.retain is not None:
        expire_snapshots(warehouse, arguments.retain)
    for file in sorted(find_unused_files(warehouse)):
        print(file)


def _sql_command(arguments: argparse.Namespace) -> None:
    _output_result(
        reports.query_star_in_sql(build_session(), arguments.root, arguments.statement),
        arguments,
    )


def _run_command(arguments: argparse.Namespace) -> None:
    parameters = inspect.signature(arguments.job).parameters
    options = {
        name: value for name, value in vars(arguments).items() if name in parameters
    }
    if "pace" in parameters:
        options["pace"] = Pace(arguments.every, arguments.files_per_batch)
    _output_result(arguments.job(build_session(), **options), arguments)


def _output_result(result_df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(arguments.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument("root", help="the warehouse folder")
    output_parser = argparse.ArgumentParser(add_help=False, parents=[warehouse_parser])
    output_parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output_parser.add_argument(
        "--rows", type=int, default=20, help="without --output, print this many rows"
    )

    parser = argparse.ArgumentParser(
        prog="starloom", description="Load and query a retail sales warehouse."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    init = commands.add_parser(
        "init", parents=[warehouse_parser], help="create the tables that are absent"
    )
    init.add_argument(
        "--calendar", nargs=2, type=date.fromisoformat, metavar=("FIRST", "LAST")
    )
    init.set_defaults(command=_init_command)

    commands.add_parser("steps", help="list the steps of a load in order").set_defaults(
        command=_steps
    )

    load = commands.add_parser(
        "load", parents=[warehouse_parser], help="load staged files into the warehouse"
    )
    _add_load_options(load)
    load.set_defaults(command=_load_command)

    commands.add_parser(
        "undo", parents=[output_parser], help="undo the last whole load"
    ).set_defaults(command=_undo_command)

    tidy = commands.add_parser(
        "tidy",
        parents=[warehouse_parser],
        help="merge small folders, and list the unused files",
    )
    tidy.add_argument(
        "--retain",
        type=int,
        help="from now on, only this many of the last loads can be undone",
    )
    tidy.add_argument(
        "--max-folders",
        type=int,
        default=50,
        help="how many surplus folders a table may have",
    )
    tidy.set_defaults(command=_cleanup_command)

    sql = commands.add_parser(
        "sql",
        parents=[output_parser],
        help="query the tables and staging views in Spark SQL",
    )
    sql.add_argument("statement")
    sql.set_defaults(command=_sql_command)

    run = commands.add_parser(
        "run", help="run a single job, check, report, stream or model"
    )
    jobs = run.add_subparsers(required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        job_parser = jobs.add_parser(
            name, parents=[output_parser], help=doc.partition("\n")[0], description=doc
        )
        _add_job_options(job_parser, inspect.signature(job))
        job_parser.set_defaults(command=_run_command, job=job)
    return parser


def _add_load_options(load: argparse.ArgumentParser) -> None:
    load.add_argument("--stage", help=_OPTION_HELP["stage"])
    load.add_argument(
        "--load-date", type=date.fromisoformat, help=_OPTION_HELP["load_date"]
    )
    load.add_argument(
        "--skip-hidden", action="store_true", help=_OPTION_HELP["skip_hidden"]
    )
    step_group = load.add_mutually_exclusive_group()
    step_group.add_argument(
        "--from", dest="start_from", choices=STEP_NAMES, help=_OPTION_HELP["start_from"]
    )
    step_group.add_argument("--only", choices=STEP_NAMES, help="run this step alone")
    load.add_argument("--landing-table", default=LANDING_TABLE)
    load.add_argument(
        "--mart", default="main", help="the name of this warehouse in the run log"
    )
    load.add_argument(
        "--on-conflict",
        type=ConflictPolicy,
        choices=list(ConflictPolicy),
        default=ConflictPolicy.KEEP_ALL,
    )
    load.add_argument(
        "--null-safe",
        action="store_true",
        help="recognise known cities without a postal code",
    )
    load.add_argument(
        "--strict",
        action="store_true",
        help="fail on unreadable values and conflicting ids",
    )
    load.add_argument(
        "--consecutive-keys",
        action="store_true",
        help="number new versions without gaps",
    )
    load.add_argument(
        "--lines-per-record",
        type=int,
        default=1,
        help="above 1, allow line breaks in quoted fields",
    )


def _add_job_options(
    job: argparse.ArgumentParser, signature: inspect.Signature
) -> None:
    """Add a CLI option with the same name and type for each job parameter after `spark` and `root`."""
    for name, parameter in list(signature.parameters.items())[2:]:
        option = f"--{name.replace('_', '-')}"
        default = parameter.default
        help_text = _OPTION_HELP.get(name, "by default %(default)s")
        if isinstance(default, Pace):
            job.add_argument(
                "--every", help='go on until stopped, at an interval such as "1 minute"'
            )
            job.add_argument("--files-per-batch", type=int)
        elif isinstance(default, bool):
            job.add_argument(option, action="store_true", help=help_text)
        else:
            option_type = date if name == "load_date" else type(default)
            converter = {date: date.fromisoformat, int: int, float: float}.get(
                option_type, str
            )
            job.add_argument(option, type=converter, default=default, help=help_text)
