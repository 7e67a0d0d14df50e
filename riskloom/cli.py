"""Run a riskloom job on a folder of Parquet tables."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from riskloom.plans import (
    chains,
    customers,
    evaluation,
    exploration,
    ingestion,
    labels,
    preparation,
    scoring,
    segments,
    training,
)
from riskloom.session import get_session
from riskloom.streaming import jobs as streams

_JOB_MODULES = (
    ingestion,
    exploration,
    preparation,
    customers,
    segments,
    labels,
    training,
    evaluation,
    scoring,
    chains,
    streams,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per optional job parameter."""
    parser = argparse.ArgumentParser(prog="riskloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "data_dir", help="folder with a <table>.parquet entry per table"
        )
        subparser.add_argument(
            "--result", help="write the result here as a new Parquet table"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    if isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif isinstance(default, Mapping):
        parser.add_argument(flag, type=json.loads, default=default, metavar="JSON")
    elif isinstance(default, tuple):
        parser.add_argument(flag, nargs="+", default=default)
    elif default is None:
        parser.add_argument(flag)
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job, then write its result to Parquet or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    result_path = options.pop("result")
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    result_df = all_jobs()[job_name](
        get_session(f"riskloom {job_name}", spark_conf), **options
    )
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show()
