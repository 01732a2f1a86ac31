"""CLI that exposes each job as a subcommand and its parameters of supported types as options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta
from importlib import import_module
from types import NoneType, UnionType
from typing import get_args

from opsflow.clock import to_utc
from opsflow.session import build_session

DOMAINS = (
    "claims",
    "triage",
    "risk",
    "metrics",
    "alerts",
    "logs",
    "database",
    "cost",
    "security",
)
JOB_MODULES = (
    *(f"opsflow.plans.{domain}.jobs" for domain in DOMAINS),
    "opsflow.streaming.jobs",
)


def instant(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, assuming UTC if it has no time zone."""
    return to_utc(datetime.fromisoformat(text))


def seconds(text: str) -> timedelta:
    """Parse a duration given in seconds."""
    return timedelta(seconds=float(text))


_OPTIONS_BY_TYPE = {
    str: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat, "metavar": "DATE"},
    datetime: {"type": instant, "metavar": "TIME"},
    timedelta: {"type": seconds, "metavar": "SECONDS"},
    Sequence[str]: {"nargs": "*"},
    Sequence[int]: {"type": int, "nargs": "+"},
    Mapping[str, str]: {"type": json.loads, "metavar": "JSON"},
    Mapping[str, int]: {"type": json.loads, "metavar": "JSON"},
    Mapping[str, object]: {"type": json.loads, "metavar": "JSON"},
}


def _get_argparse_options(parameter: inspect.Parameter) -> dict | None:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = next(
            member for member in get_args(param_type) if member is not NoneType
        )
    return _OPTIONS_BY_TYPE.get(param_type)


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def discover_commands(modules: Sequence[str] = JOB_MODULES) -> dict[str, Callable]:
    """Find the public jobs whose required parameters can all be parsed from CLI arguments."""
    return {
        name: job
        for module in modules
        for name, job in vars(import_module(module)).items()
        if inspect.isfunction(job)
        and job.__module__ == module
        and not name.startswith("_")
        if all(
            p.default is not p.empty or _get_argparse_options(p) is not None
            for p in _get_job_parameters(job)
        )
    }


def build_parser(modules: Sequence[str] = JOB_MODULES) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job found by :func:`discover_commands`."""
    parser = argparse.ArgumentParser(
        prog="opsflow", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_commands(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--save", help="a new folder for the result; without it, show a part"
        )
        for parameter in _get_job_parameters(job):
            if (arg_options := _get_argparse_options(parameter)) is None:
                continue
            flag = f"--{parameter.name.replace('_', '-')}"
            if parameter.default is parameter.empty:
                subparser.add_argument(flag, required=True, **arg_options)
            else:
                subparser.add_argument(
                    flag,
                    default=parameter.default,
                    help="default: %(default)s",
                    **arg_options,
                )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[str] = JOB_MODULES
) -> None:
    """Parse ``argv`` and run the selected job from ``modules``."""
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("opsflow").setLevel(logging.INFO)
    result = job(build_session(f"opsflow {job.__name__}"), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=60)
