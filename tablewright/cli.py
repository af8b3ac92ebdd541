"""List the built-in jobs, or run one and store its result."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans import (
    end_to_end,
    joining,
    linear_models,
    loading,
    preparing,
    profiling,
    tree_models,
    wrangling,
)
from tablewright.session import build_session
from tablewright.sources.store import Store
from tablewright.streaming import payments, sales

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    end_to_end,
    loading,
    wrangling,
    joining,
    profiling,
    preparing,
    linear_models,
    tree_models,
    payments,
    sales,
)


def get_jobs() -> dict[str, Job]:
    """Return the built-in jobs (the public functions of the job modules), keyed by name."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def run_job(
    spark: SparkSession, job: Job, data_dir: str, output_dir: str | None
) -> DataFrame:
    """Run a job and, if ``output_dir`` is set, write its output there as the ``result`` table."""
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    result = (
        job(spark, data_dir, output_dir) if accepts_output_dir else job(spark, data_dir)
    )
    return Store(spark, output_dir).replace("result", result) if output_dir else result


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    """Run the CLI with the ``offered`` jobs, defaulting to all jobs from ``get_jobs``."""
    offered = offered or get_jobs()
    args = _build_parser(offered).parse_args(argv)
    if args.command == "list":
        summaries = {
            name: inspect.getdoc(job).splitlines()[0] for name, job in offered.items()
        }
        print("\n".join(f"{name:29}{summary}" for name, summary in summaries.items()))
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    run_job(spark, offered[args.job], args.data, args.output).show(args.rows)


def _build_parser(offered: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tablewright", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs and what they are for")
    run = subparsers.add_parser(
        "run", help="run a job and show the first rows of its result"
    )
    run.add_argument("job", choices=offered, metavar="JOB", help="a name from 'list'")
    run.add_argument(
        "--data", required=True, help="folder with the input tables and feeds"
    )
    run.add_argument(
        "--output", help="folder for the result, reports and stream checkpoints"
    )
    run.add_argument(
        "--master", help="Spark master; by default the one spark-submit was given"
    )
    run.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a session setting, KEY=VALUE",
    )
    run.add_argument("--rows", type=int, default=20, help="how many rows to show")
    return parser


def _setting(argument: str) -> tuple[str, str]:
    key, separator, value = argument.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {argument!r}")
    return key, value
