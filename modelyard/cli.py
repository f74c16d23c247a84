"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass
from types import NoneType
from typing import Any, get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from modelyard import plans, streaming
from modelyard.session import build_session, resolve_output_dir
from modelyard.sources.model_store import ModelNotFound
from modelyard.sources.tables import Table

log = logging.getLogger("modelyard")

# Exit codes. Python itself exits with 1 on any other error.
BAD_INPUT, CHECK_FAILED = 2, 3

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (plans, streaming)
    for name in package.__all__
}

# These jobs write the gate_report table, which determines the exit code.
GATED_JOBS = (
    plans.served_quality_gates,
    plans.wine_gate_saved_versions,
    plans.wine_release_gates,
    streaming.wine_release_and_serve,
)


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the Spark session and the data directory."""
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    option = f"--{name.replace('_', '-')}"
    if annotation is bool:
        parser.add_argument(
            option, action=argparse.BooleanOptionalAction, default=default
        )
        return
    value_type = next(
        (t for t in get_args(annotation) if t is not NoneType), annotation
    )
    parser.add_argument(
        option,
        type=value_type,
        nargs="+" if get_origin(annotation) is Sequence else None,
        default=default,
        help=None if default is None else "default: %(default)s",
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="modelyard", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        for param in _get_job_parameters(job):
            if is_dataclass(param.annotation):
                for field in fields(param.annotation):
                    _add_option(subparser, field.name, field.type, field.default)
            else:
                _add_option(subparser, param.name, param.annotation, param.default)
    return parser


def _resolve_parameter_value(
    setting: inspect.Parameter, options: dict[str, Any]
) -> Any:
    if is_dataclass(setting.annotation):
        return setting.annotation(
            **{f.name: options[f.name] for f in fields(setting.annotation)}
        )
    return options[setting.name]


def _gate_failed(spark: SparkSession, folder: str) -> bool:
    report = Table(spark, f"{folder}/gate_report")
    return not report.read().where("NOT passed").isEmpty()


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and print its first rows. Return 2 for bad input and 3 if a quality gate fails."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    job = JOBS[options["job"]]
    spark = build_session(options["job"])
    if "output_dir" in options:
        options["output_dir"] = resolve_output_dir(spark, options["output_dir"])
        log.info("Writing to %s.", options["output_dir"])
    job_kwargs = {
        param.name: _resolve_parameter_value(param, options)
        for param in _get_job_parameters(job)
    }
    try:
        job(spark, options["data_dir"], **job_kwargs).show(
            options["show"], truncate=False
        )
    except (AnalysisException, ModelNotFound, ValueError) as error:
        print(f"error: {error}", file=sys.stderr)
        return BAD_INPUT
    if job in GATED_JOBS and _gate_failed(spark, options["output_dir"]):
        return CHECK_FAILED
    return 0
