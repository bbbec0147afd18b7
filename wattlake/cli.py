"""Command-line interface: ``python -m wattlake JOB FOLDER... [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from typing import Any

from wattlake import settings
from wattlake.jobs import Job, discover_input_jobs, discover_lake_jobs
from wattlake.session import build_session

_FOLDER_ARG_HELP = {
    "data_dir": "folder of the input tables",
    "lake_dir": "folder of the stored tables",
}

# Maps a job parameter's type annotation to its ``add_argument`` options.
_ARGPARSE_KWARGS_BY_TYPE: dict[str, dict[str, Any]] = {
    "bool": {"action": "store_true"},
    "float": {"type": float},
    "int": {"type": int},
    "str": {},
    "Sequence[str]": {"nargs": "+"},
}


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword-only parameter."""
    parser = argparse.ArgumentParser(prog="wattlake", description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (jobs or _get_lakehouse_jobs()).items():
        doc = inspect.getdoc(job) or name
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for folder in _get_folder_params(job):
            subparser.add_argument(folder, help=_FOLDER_ARG_HELP[folder])
        subparser.add_argument(
            "--run-time", help="the run's clock in ISO form (default: now)"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result as new Parquet"
        )
        subparser.add_argument(
            "--conf", action="append", default=[], metavar="KEY=VALUE"
        )
        for option in _get_option_params(job):
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}",
                default=option.default,
                help="default: %(default)s",
                **_ARGPARSE_KWARGS_BY_TYPE[option.annotation.removesuffix(" | None")],
            )
    return parser


def main(
    argv: Sequence[str] | None = None, commands: Mapping[str, Job] | None = None
) -> None:
    """Run one job, then save its result or show the first rows."""
    commands = commands or _get_lakehouse_jobs()
    args = build_parser(commands).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wattlake").setLevel(logging.INFO)

    conf = dict(setting.split("=", 1) for setting in args.conf)
    spark = build_session(f"wattlake {args.job}", conf=conf)
    if args.run_time:
        spark.conf.set(settings.RUN_TIME, args.run_time)

    job = commands[args.job]
    options = {
        option.name: getattr(args, option.name) for option in _get_option_params(job)
    }
    result = job(
        spark, *[getattr(args, folder) for folder in _get_folder_params(job)], **options
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


def _get_lakehouse_jobs() -> dict[str, Job]:
    return discover_input_jobs() | discover_lake_jobs()


def _get_folder_params(job: Job) -> list[str]:
    return [
        name for name in inspect.signature(job).parameters if name in _FOLDER_ARG_HELP
    ]


def _get_option_params(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]
