"""Run a corpus job on a folder of tables, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from pagestrata.llm import jobs
from pagestrata.session import session_builder
from pagestrata.sources.exports import write_parquet
from pagestrata.sources.files import current_folder


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pagestrata.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="job")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if job.__module__ == jobs.__name__:
            subparser = subparsers.add_parser(name, help=inspect.getdoc(job))
            subparser.set_defaults(job=job)
            subparser.add_argument(
                "--data", required=True, help="folder of the input tables"
            )
            subparser.add_argument(
                "--out", required=True, help="folder for the results of all jobs"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and return its exit code. Rerunning a job overwrites its previous output."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    output_path = f"{args.out}/{args.name}"
    row_count = write_parquet(args.job(spark, args.data), output_path)
    print(f"{row_count} rows in {current_folder(output_path)}")
    return 0
