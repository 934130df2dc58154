"""Run any job from the command line: `python -m boardwatch JOB DATA_DIR [options]`.

A job is a public function in `plans` or `streaming` whose first parameters are `(spark, data_dir)`.
Its remaining parameters become command-line options.
"""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from importlib import import_module
from pkgutil import walk_packages
from types import ModuleType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from boardwatch import plans, streaming
from boardwatch.session import build_session
from boardwatch.sources.formats import FORMATS, write_options

_OPTION_TYPES = {str: str, int: int, float: float, date: date.fromisoformat}


def find_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs in `modules`, keyed by name. Defaults to all of `plans` and `streaming`."""
    modules = modules or (
        import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in walk_packages(package.__path__, f"{package.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser(*modules: ModuleType) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser("boardwatch", description="Run one job on Spark.")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in sorted(find_jobs(*modules).items()):
        docstring = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="the folder that holds the input tables")
        command.add_argument(
            "--save", metavar="PATH", help="write the result to this new folder"
        )
        command.add_argument(
            "--format", choices=FORMATS, default="parquet", help="for --save"
        )
        for parameter in list(
            inspect.signature(job, eval_str=True).parameters.values()
        )[2:]:
            _add_option(command, parameter)
    return parser


def main(argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = ()) -> None:
    """Run one job, and save its result or show the first rows."""
    options = vars(build_parser(*modules).parse_args(argv))
    job, path, fmt = map(options.pop, ("job", "save", "format"))
    result_df = job(build_session(), **options)
    if path:
        result_df.write.save(path, fmt, "errorifexists", **write_options(fmt))
    else:
        result_df.show()


def _read_mapping(path: str) -> dict[str, str]:
    with open(path, encoding="utf-8") as file:
        return json.load(file)


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    value_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
    required = parameter.default is parameter.empty
    flag = f"--{parameter.name.replace('_', '-')}"
    if Mapping in (get_origin(parameter.annotation), get_origin(value_type)):
        help_text = "a JSON file that holds one object of strings"
        command.add_argument(
            flag,
            type=_read_mapping,
            metavar="FILE",
            default=argparse.SUPPRESS,
            help=help_text,
        )
    elif value_type is bool:
        command.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    elif value_type in _OPTION_TYPES:
        command.add_argument(
            flag,
            type=_OPTION_TYPES[value_type],
            nargs="+" if get_origin(parameter.annotation) is Sequence else None,
            required=required,
            default=argparse.SUPPRESS,
            help=None if required else f"default: {parameter.default}",
        )
