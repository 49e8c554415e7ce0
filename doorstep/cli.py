"""Run a job from the command line. Job parameters are exposed as options."""

from __future__ import annotations

import argparse
import inspect
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, time

from doorstep.jobs import JOBS
from doorstep.plans.tracking.load_audit import LoadSchedule
from doorstep.session import build_session
from doorstep.sinks.loads import DayRange
from doorstep.sources.csv_files import write_csv


def day_range(text: str) -> DayRange:
    """Parse '7' as the last seven days, or '2:5' as the half-open range of day offsets [2, 5)."""
    start, _, end = text.rpartition(":")
    return DayRange(int(start or 0), int(end))


def day_range_or_fill_date(text: str) -> DayRange | date:
    return date.fromisoformat(text) if text.count("-") == 2 else day_range(text)


def load_schedule(text: str) -> LoadSchedule:
    """Parse a schedule such as 'nightly,2,04:21': a two-day window, last daily run at 04:21."""
    name, window_days, last_run = text.split(",")
    return LoadSchedule(name, int(window_days), time.fromisoformat(last_run))


def named_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


# Required on the CLI because their Python defaults are meant for trial runs: a scratch directory
# and the source extract's timestamp.
_REQUIRED_PARAMS = {
    "target",
    "warehouse",
    "quarantine",
    "output",
    "run_time",
    "run_date",
}

# argparse settings per parameter type. Parameters of other types keep their defaults.
_ARGPARSE_OPTIONS_BY_TYPE = {
    str: {},
    str | None: {},
    Sequence[str]: {"nargs": "+"},
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    datetime | None: {"type": datetime.fromisoformat},
    DayRange: {"type": day_range, "metavar": "DAYS|START:END"},
    DayRange
    | int
    | date: {"type": day_range_or_fill_date, "metavar": "DAYS|START:END|DATE"},
    Sequence[LoadSchedule]: {
        "type": load_schedule,
        "nargs": "+",
        "metavar": "NAME,DAYS,HH:MM",
    },
    Mapping[str, object]
    | None: {"type": named_value, "nargs": "+", "metavar": "NAME=VALUE"},
}


def _add_job_subparser(subparsers: argparse._SubParsersAction, job: Callable) -> None:
    description = inspect.getdoc(job)
    parser = subparsers.add_parser(
        job.__name__, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(job=job)
    type_hints = typing.get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if type_hints[name] in _ARGPARSE_OPTIONS_BY_TYPE:
            required = (
                parameter.default is inspect.Parameter.empty or name in _REQUIRED_PARAMS
            )
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                required=required,
                default=argparse.SUPPRESS,
                help=None if required else f"default: {parameter.default}",
                **_ARGPARSE_OPTIONS_BY_TYPE[type_hints[name]],
            )
    output_group = parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--to-parquet", metavar="FOLDER", help="save the result in a new folder"
    )
    output_group.add_argument(
        "--to-csv", metavar="FOLDER", help="save the result in a new folder"
    )


def build_parser(jobs: Sequence[Callable] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="doorstep", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in jobs:
        _add_job_subparser(subparsers, job)
    return parser


def main(
    arguments: Sequence[str] | None = None, jobs: Sequence[Callable] = JOBS
) -> None:
    options = vars(build_parser(jobs).parse_args(arguments))
    job, parquet_path, csv_path = (
        options.pop(name) for name in ("job", "to_parquet", "to_csv")
    )
    result_df = job(build_session(f"doorstep {job.__name__}"), **options)
    if parquet_path:
        result_df.write.parquet(parquet_path)
    elif csv_path:
        write_csv(result_df, csv_path)
    else:
        result_df.show()
