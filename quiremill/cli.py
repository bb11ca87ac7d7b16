"""Command-line interface: `python -m quiremill JOB --data-dir DIR [--output-dir DIR] [settings]`."""

from __future__ import annotations

import argparse
import dataclasses
import datetime as dt
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from quiremill import plans, streaming
from quiremill.session import build_session
from quiremill.settings import Settings


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the modules' public functions whose first parameters are `spark` and `data_dir`, keyed by name."""
    jobs = {}
    for module in modules:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_job = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if (
                is_job
                and function.__module__ == module.__name__
                and not name.startswith("_")
            ):
                jobs[name] = function
    return dict(sorted(jobs.items()))


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs defined in the `plans` and `streaming` packages."""
    submodules = [
        info
        for pkg in (plans, streaming)
        for info in pkgutil.iter_modules(pkg.__path__, f"{pkg.__name__}.")
    ]
    return discover_jobs(*[importlib.import_module(info.name) for info in submodules])


def _add_options(parser: argparse.ArgumentParser, job_params: Sequence[str]) -> None:
    parser.add_argument("--data-dir", required=True, help="folder of the input tables")
    if "output_dir" in job_params:
        parser.add_argument(
            "--output-dir", help="the workspace; without it, writes go to scratch space"
        )
    if "period" in job_params:
        parser.add_argument(
            "--period",
            type=dt.date.fromisoformat,
            help="any day of the week to run, as YYYY-MM-DD",
        )
    parser.add_argument(
        "--result",
        help="save the job's result as Parquet at this new path instead of showing it",
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[*]; by default what spark-submit names",
    )
    if "settings" in job_params:
        group = parser.add_argument_group("settings")
        for setting in dataclasses.fields(Settings):
            arg_type = setting.metadata["type"]
            doc = setting.metadata["help"]
            kwargs = (
                {"action": "store_true"}
                if arg_type is bool
                else {"type": arg_type, "default": setting.default}
            )
            group.add_argument(
                f"--{setting.name.replace('_', '-')}",
                help=f"{doc} (default: %(default)s)",
                **kwargs,
            )


def main(
    argv: Sequence[str] | None = None,
    offered: dict[str, Callable[..., DataFrame]] | None = None,
) -> None:
    parser = argparse.ArgumentParser(
        "quiremill", description="Turn collections of documents into page-level tables."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (offered or get_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, list(inspect.signature(job).parameters))

    options = vars(parser.parse_args(argv))
    job_params = inspect.signature(options["job"]).parameters
    if "settings" in job_params:
        settings_kwargs = {
            setting.name: options[setting.name]
            for setting in dataclasses.fields(Settings)
        }
        try:
            options["settings"] = Settings(**settings_kwargs)
        except ValueError as error:
            parser.error(str(error))
    options["spark"] = build_session(options["master"])

    result_df = options["job"](**{name: options[name] for name in job_params})
    if options["result"]:
        result_df.write.parquet(options["result"])
    else:
        result_df.show(truncate=60)
