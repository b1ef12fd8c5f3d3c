"""Command-line interface for the corpus jobs: `python -m rentroll.llm --help`."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rentroll.cli import discover_jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job on a directory of source tables and write the full result as Parquet."""
    jobs = discover_jobs(["llm.queries"])
    parser = argparse.ArgumentParser(
        prog="rentroll.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(job).splitlines()[0]
        )
        subparser.add_argument("--source-dir", required=True)
        subparser.add_argument(
            "--output", required=True, metavar="FOLDER", help="a new Parquet folder"
        )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("rentroll.llm").getOrCreate()
    jobs[args.job](spark, args.source_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
