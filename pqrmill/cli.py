"""Command-line interface: `python -m pqrmill <job> <data_dir> [options]`.

Each job is exposed as a subcommand, with its keyword parameters as options.
"""

import argparse
import importlib
import inspect
import pkgutil
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from pqrmill import plans, streaming
from pqrmill.session import build_session

JobRegistry = dict[str, Callable[..., DataFrame]]


def get_module_jobs(module: ModuleType) -> JobRegistry:
    """Return the module's public functions whose first parameters are `spark` and `data_dir`."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def find_jobs() -> JobRegistry:
    """Discover the jobs in the `plans` and `streaming` packages."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            jobs |= get_module_jobs(importlib.import_module(module.name))
    return dict(sorted(jobs.items()))


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    option_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
    if option_type is bool:
        parser.add_argument(flag, action="store_true")
    elif parameter.default is parameter.empty:
        parser.add_argument(flag, type=option_type, required=True)
    else:
        parser.add_argument(flag, type=option_type, default=parameter.default)


def build_parser(jobs: JobRegistry) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(prog="pqrmill")
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder with the input tables or files"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save", help="store the result as a new Parquet table at this path"
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: JobRegistry | None = None) -> None:
    """Run a job and either write its result to Parquet or show the first rows."""
    options = vars(build_parser(jobs or find_jobs()).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    result = job(build_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=False)
