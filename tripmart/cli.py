"""Command-line interface: ``python -m tripmart <command>``."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tripmart.etl.deliveries import COLUMNS_OF_DATASET
from tripmart.plans.catalogue import JOBS
from tripmart.plans.deliveries import import_exports
from tripmart.plans.requests import forecast_trip
from tripmart.plans.steps import STEPS, parse_steps, run_all_steps
from tripmart.plans.workspace import Workspace
from tripmart.session import build_session
from tripmart.sources.scratch import SCRATCH_DIR_ENV_VAR
from tripmart.warehouse.load import register_views

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Arguments are validated before Spark starts."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        if args.command is _run:
            parse_steps(args.steps)
        elif args.command is _job:
            args.options = _parse_job_options(JOBS[args.name], dict(args.options))
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tripmart").setLevel(logging.INFO)
    if args.command is not _list:
        os.environ.setdefault(SCRATCH_DIR_ENV_VAR, f"{args.output}/_scratch")
    return args.command(args)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data", required=True, help="folder of the raw Parquet tables"
    )
    common_parser.add_argument(
        "--output",
        required=True,
        help="folder for stored tables, models and the warehouse",
    )
    common_parser.add_argument(
        "--master", help="Spark master, if not started through spark-submit"
    )
    common_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
    )

    parser = argparse.ArgumentParser(
        prog="tripmart", description="Demand analytics for bus, rail and air networks."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], int]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=[] if handler is _list else [common_parser],
            help=handler.__doc__,
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list)
    run_parser = add_command("run", _run)
    run_parser.add_argument(
        "--steps", default="all", help=f"comma separated: all, {', '.join(STEPS)}"
    )
    job_parser = add_command("job", _job)
    job_parser.add_argument("name", choices=JOBS, metavar="NAME")
    job_parser.add_argument(
        "options", nargs="*", type=_assignment, metavar="OPTION=VALUE"
    )
    job_parser.add_argument(
        "--save",
        choices=("parquet", "csv"),
        help="also store the result under <output>/results",
    )
    sql_parser = add_command("sql", _sql)
    sql_parser.add_argument("statement")
    for subparser in (run_parser, sql_parser):
        subparser.add_argument(
            "--warehouse", help="warehouse folder, if not <output>/warehouse"
        )
    add_command("forecast", _forecast).add_argument(
        "fields", nargs="*", type=_assignment, metavar="FIELD=VALUE"
    )
    import_parser = add_command("import-csv", _import_csv)
    import_parser.add_argument("dataset", choices=COLUMNS_OF_DATASET)
    import_parser.add_argument(
        "csv_root", help="folder holding raw/<dataset>, datasets/<dataset> or both"
    )
    return parser


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not '{text}'")
    return name, value


def _get_option_defaults(job: Callable[..., DataFrame]) -> dict[str, object]:
    return inspect.getfullargspec(job).kwonlydefaults or {}


def _parse_job_options(
    job: Callable[..., DataFrame], raw_options: dict[str, str]
) -> dict[str, object]:
    """Convert option strings to the types in the job's annotations."""
    defaults = _get_option_defaults(job)
    hints = typing.get_type_hints(job)
    if unknown := sorted(raw_options.keys() - defaults.keys()):
        raise ValueError(
            f"unknown options {unknown}; {job.__name__} takes: {', '.join(defaults) or 'none'}"
        )
    return {
        name: (typing.get_args(hints[name]) or [hints[name]])[0](value)
        for name, value in raw_options.items()
    }


def _create_workspace(args: argparse.Namespace) -> Workspace:
    return Workspace(
        build_session(args.master),
        args.data,
        args.output,
        warehouse_dir=vars(args).get("warehouse"),
    )


def _list(args: argparse.Namespace) -> int:
    """list the jobs and their options"""
    for name, job in JOBS.items():
        options = "".join(
            f" [{option}={default!r}]"
            for option, default in _get_option_defaults(job).items()
        )
        print(f"{name}{options}\n    {inspect.getdoc(job).splitlines()[0]}")
    return 0


def _run(args: argparse.Namespace) -> int:
    """run steps from raw tables to predictions"""
    report_df = run_all_steps(
        build_session(args.master),
        args.data,
        args.output,
        steps=args.steps,
        warehouse_dir=args.warehouse,
    )
    report_df.show(args.show, truncate=False)
    return 0 if report_df.filter("status = 'FAILED'").isEmpty() else 1


def _job(args: argparse.Namespace) -> int:
    """run one job"""
    workspace = _create_workspace(args)
    result_df = JOBS[args.name](workspace.spark, args.data, args.output, **args.options)
    if args.save:
        results_store = workspace.store.child("results")
        result_df = results_store.replace(args.name, result_df, file_format=args.save)
        log.info("saved to %s", results_store.folders(args.name)[0])
    result_df.show(args.show, truncate=False)
    return 0


def _sql(args: argparse.Namespace) -> int:
    """run a Spark SQL statement on the warehouse"""
    workspace = _create_workspace(args)
    register_views(workspace.warehouse)
    workspace.spark.sql(args.statement).show(args.show, truncate=False)
    return 0


def _forecast(args: argparse.Namespace) -> int:
    """answer a what-if question about one planned trip, with the best model or else by rule"""
    forecast_trip(_create_workspace(args), **dict(args.fields)).show(
        vertical=True, truncate=False
    )
    return 0


def _import_csv(args: argparse.Namespace) -> int:
    """create or extend a raw table from plain CSV exports"""
    landing = import_exports(_create_workspace(args), args.csv_root, args.dataset)
    log.info(
        "imported %d rows; set %d broken lines aside",
        landing.rows.count(),
        landing.rejected_lines.count(),
    )
    return 0
