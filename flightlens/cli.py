"""Command-line interface: ``python -m flightlens JOB DATA_DIR [options]``.

Each job in ``flightlens.plans`` is exposed as a subcommand, with its keyword parameters as options.
"""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from importlib import import_module
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from flightlens import plans
from flightlens.operators.selection import Period, ReportedPeriod
from flightlens.session import build_session

Job = Callable[..., DataFrame]

_OPTION_TYPES = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    Period: Period.parse,
    ReportedPeriod: ReportedPeriod.parse,
}


def find_jobs() -> dict[str, Job]:
    """Discover public functions in ``flightlens.plans`` that take ``(spark, data_dir, ...)``."""
    jobs = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            is_job = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if (
                is_job
                and function.__module__ == module.name
                and not name.startswith("_")
            ):
                jobs[name] = function
    return dict(sorted(jobs.items()))


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        flag = "--" + parameter.name.replace("_", "-")
        option_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
        if option_type is bool:
            parser.add_argument(flag, action="store_true")
        else:
            parser.add_argument(
                flag,
                type=_OPTION_TYPES[option_type],
                nargs="+" if get_origin(parameter.annotation) is Sequence else None,
                default=parameter.default,
                help="default: %(default)s",
            )


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. ``jobs`` defaults to ``find_jobs()``."""
    parser = argparse.ArgumentParser("flightlens", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (jobs or find_jobs()).items():
        doc = inspect.getdoc(job).replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new folder"
        )
        _add_options(subparser, job)
    return parser


def main(
    arguments: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run one job, and save its result as Parquet or show its first rows."""
    options = vars(build_parser(jobs).parse_args(arguments))
    job = options.pop("job")
    output_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("flightlens").setLevel(logging.INFO)
    spark = build_session()
    spark.sparkContext.setLogLevel("WARN")
    result = job(spark, **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show()
