"""Command-line interface: run a job, then show or save its result."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from ledgerfold.jobs import COMMANDS, Job
from ledgerfold.session import build_session
from ledgerfold.sources.namespaces import Layers

_TYPE_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    int: int,
    str: str,
}


def build_parser(jobs: Mapping[str, Job] = COMMANDS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its arguments from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="ledgerfold", description="General-ledger data jobs on Spark."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--output",
            metavar="FOLDER",
            help="save the result as Parquet in this new folder",
        )
        _, *params = inspect.signature(job).parameters.values()
        for param in params:
            _add_option(subparser, param)
    return parser


def run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job selected by the parsed ``args``."""
    job_kwargs = dict(vars(args))
    job = job_kwargs.pop("job")
    output_path = job_kwargs.pop("output")
    if "trial" in job_kwargs:
        job_kwargs["layers"] = (
            Layers.trial() if job_kwargs.pop("trial") else Layers.from_env()
        )
    try:
        result = job(spark, **job_kwargs)
        if output_path:
            result.write.parquet(output_path)
        else:
            result.show()
    finally:
        if "layers" in job_kwargs:
            job_kwargs["layers"].drop_trial(spark)


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = COMMANDS) -> None:
    """Parse the arguments and run the selected job. Entry point for ``python -m ledgerfold``."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerfold").setLevel(logging.INFO)
    with build_session(f"ledgerfold {args.job.__name__}") as spark:
        run_job(spark, args)


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    flag = f"--{param.name.replace('_', '-')}"
    if param.name == "source":
        parser.add_argument(
            "source",
            nargs="?" if param.default is None else None,
            help="the folder of the extracts",
        )
    elif param.default is param.empty:
        parser.add_argument(param.name)
    elif param.name == "layers":
        parser.add_argument(
            "--trial",
            action="store_true",
            help="store in new schemas beside the configured ones",
        )
    elif param.default is False:
        parser.add_argument(flag, action="store_true")
    else:
        type_parser = _TYPE_PARSERS[type(param.default)]
        parser.add_argument(
            flag, type=type_parser, default=param.default, help="default: %(default)s"
        )
