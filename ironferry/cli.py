"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame

from ironferry import plans, streaming
from ironferry.session import get_session
from ironferry.sinks.tables import write_table
from ironferry.workspace import discarding_intermediates

DESCRIPTION = "Carry mainframe feeds into a data lake."
PREVIEW_ROWS = 20
PARSERS = {str: str, int: int, float: float, date: date.fromisoformat}

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(modules: Iterable[ModuleType]) -> Jobs:
    """Return the public functions defined in ``modules`` that require exactly ``(spark, data_dir)``, keyed by name."""
    jobs_by_name = {}
    for module in modules:
        for name, func in inspect.getmembers(module, inspect.isfunction):
            is_candidate = func.__module__ == module.__name__ and not name.startswith(
                "_"
            )
            parameters = inspect.signature(func).parameters.values()
            if is_candidate and [
                p.name for p in parameters if p.default is p.empty
            ] == ["spark", "data_dir"]:
                jobs_by_name[name] = func
    return dict(sorted(jobs_by_name.items()))


def jobs() -> Jobs:
    """Return all jobs in the ``plans`` and ``streaming`` packages."""
    return discover_jobs(
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )


def _build_parser(available: Jobs, about: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ironferry", description=about)
    commands = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in available.items():
        description = inspect.getdoc(job).replace("``", "")
        command = commands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="the folder with the input tables")
        for param in list(inspect.signature(job).parameters.values())[2:]:
            param_type = (*get_args(param.annotation), param.annotation)[0]
            command.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=PARSERS[param_type],
                default=param.default,
            )
        command.add_argument(
            "--result",
            help="write the result there as Parquet instead of showing its first rows",
        )
        command.add_argument(
            "--master", help="the Spark master, if spark-submit does not set one"
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    available: Jobs | None = None,
    about: str = DESCRIPTION,
) -> None:
    """Parse the arguments and run the selected job from ``available``, which defaults to ``jobs()``."""
    options = vars(_build_parser(available or jobs(), about).parse_args(argv))
    job, result_path, master = (
        options.pop(name) for name in ("job", "result", "master")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("ironferry").setLevel(logging.INFO)
    with discarding_intermediates(spark := get_session(master)):
        result_df = job(spark, **options)
        if result_path:
            write_table(result_df, result_path)
        else:
            result_df.show(PREVIEW_ROWS, truncate=False)
