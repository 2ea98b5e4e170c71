"""Run one job from the command line, with an option for each of its parameters."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import NoneType
from typing import get_args, get_type_hints

from barcast.catalog import discover_jobs
from barcast.session import build_session


def _optional_type(kind: type) -> Callable[[str], object]:
    def parse_optional(text: str) -> object:
        return None if text == "none" else kind(text)

    return parse_optional


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a CLI option for each optional job parameter of a supported type. ``none`` is parsed as None."""
    hints = get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.default is parameter.empty:
            continue
        flag = f"--{name.replace('_', '-')}"
        arg_types = get_args(hints[name]) or (hints[name],)
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
        if arg_types[0] is bool:
            parser.add_argument(flag, action=argparse.BooleanOptionalAction, **kwargs)
        elif arg_types[0] == list[str]:
            parser.add_argument(flag, nargs="+", **kwargs)
        elif arg_types[0] in (str, int, float):
            parser.add_argument(
                flag,
                type=(
                    _optional_type(arg_types[0])
                    if NoneType in arg_types
                    else arg_types[0]
                ),
                **kwargs,
            )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="barcast", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        job_parser.add_argument("data_dir", help="the folder of input tables")
        _add_job_options(job_parser, job)
        job_parser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    master = options.pop("master")
    num_rows = options.pop("show")
    job(build_session(master), **options).show(num_rows)
