"""Command-line interface with one subcommand per job and job options exposed as flags."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from types import UnionType
from typing import get_args

from quadrangle.catalog import Job, all_jobs
from quadrangle.session import build_session
from quadrangle.sources.connections import Connections

# argparse settings for each option type. Options of other types, such as callables, can only be set from Python.
_ARGPARSE_KWARGS_BY_TYPE = {
    str: {"type": str},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    Sequence[str]: {"nargs": "+"},
    Mapping[str, str]: {"type": json.loads, "metavar": "JSON"},
    Connections: {"type": Connections.from_file, "metavar": "TOML_FILE"},
}


def _add_flag(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    param_type = (
        get_args(param.annotation)[0]
        if isinstance(param.annotation, UnionType)
        else param.annotation
    )
    if param.kind is param.KEYWORD_ONLY and param_type in _ARGPARSE_KWARGS_BY_TYPE:
        optional_kwargs = {"default": param.default, "help": "default: %(default)s"}
        flag_kwargs = (
            {"required": True} if param.default is param.empty else optional_kwargs
        )
        parser.add_argument(
            "--" + param.name.replace("_", "-"),
            **flag_kwargs,
            **_ARGPARSE_KWARGS_BY_TYPE[param_type],
        )


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build the argument parser, deriving flags and help text from job signatures and docstrings."""
    parser = argparse.ArgumentParser(
        prog="quadrangle", description="Run one job on a folder of extracts."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (jobs or all_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder that holds the extracts")
        subparser.add_argument(
            "--save-result",
            metavar="PATH",
            help="write the result to a new Parquet folder",
        )
        for param in inspect.signature(job, eval_str=True).parameters.values():
            _add_flag(subparser, param)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the selected job, then write its result to Parquet or show the first rows."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("save_result")
    result = job(build_session(job.__name__), **options)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(truncate=40)
