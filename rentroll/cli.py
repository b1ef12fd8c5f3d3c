"""Command-line interface; see `python -m rentroll --help`. Cluster settings come from the Spark configuration."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rentroll.clock import DEFAULT_AS_OF
from rentroll.maintenance.service_levels import parse_policy
from rentroll.operators.selection import Selection
from rentroll.plans.portfolio import Portfolio
from rentroll.plans.serving import query_marts, register_views
from rentroll.quality.gates import build_gates
from rentroll.session import STANDALONE_SESSION_CONF
from rentroll.sources.warehouse import Warehouse

_JOB_MODULES = (
    "plans.loading",
    "plans.builds",
    "plans.comparisons",
    "plans.incremental",
    "plans.serving",
    "plans.overview",
    "cleaning.queries",
    "ledger.queries",
    "finance.queries",
    "leasing.queries",
    "maintenance.queries",
    "quality.queries",
    "streaming.actuals",
    "streaming.billing",
    "streaming.work_orders",
    "models.renewal",
    "models.late_rent",
    "models.repair_cost",
)


def discover_jobs(
    modules: Sequence[str] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name. A job is a function whose first two parameters are `spark` and `source_dir`."""
    return {
        name: member
        for module in modules
        for name, member in vars(import_module(f"rentroll.{module}")).items()
        if inspect.isfunction(member)
        and list(inspect.signature(member).parameters)[:2] == ["spark", "source_dir"]
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if it blocked a release, otherwise 0."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    result = options.action(options)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=40)
    return int("release_blocked" in result.columns and result.first().release_blocked)


def _get_spark_session() -> SparkSession:
    return (
        SparkSession.builder.appName("rentroll")
        .config(map=STANDALONE_SESSION_CONF)
        .getOrCreate()
    )


def _run_job(options: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[options.job]
    job_kwargs = {
        name: value
        for name in ("target_dir", "as_of", "include_inactive")
        if (value := getattr(options, name))
    }
    if options.on or options.properties:
        job_kwargs["selection"] = Selection(options.on, options.properties)
    if options.policy:
        job_kwargs["policy"] = parse_policy(options.policy.read_text(encoding="utf-8"))
    if unsupported_args := sorted(
        job_kwargs.keys() - inspect.signature(job).parameters.keys()
    ):
        raise SystemExit(f"{options.job} takes no {' or '.join(unsupported_args)}")
    return job(_get_spark_session(), options.source_dir, **job_kwargs)


def _run_sql(options: argparse.Namespace) -> DataFrame:
    spark = _get_spark_session()
    register_views(Warehouse(spark, options.target_dir))
    return query_marts(spark, options.query, dict(options.arg), options.require)


def _get_violations(options: argparse.Namespace) -> DataFrame:
    gate = build_gates(
        Portfolio.from_folder(_get_spark_session(), options.source_dir, options.as_of)
    )[options.gate]
    return gate.violations(options.test, options.table, options.column)


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the whole result to this new Parquet folder",
    )
    output_parser.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="rows to print without --output",
    )

    parser = argparse.ArgumentParser(
        prog="rentroll", description="Rental portfolio analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run_parser = subparsers.add_parser(
        "run", parents=[output_parser], help="run a job over a folder of extracts"
    )
    run_parser.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run_parser.add_argument("--source-dir", required=True)
    run_parser.add_argument(
        "--target-dir", help="the warehouse folder of a job that stores tables"
    )
    run_parser.add_argument("--as-of", type=date.fromisoformat, metavar="YYYY-MM-DD")
    run_parser.add_argument(
        "--on",
        type=date.fromisoformat,
        metavar="YYYY-MM-DD",
        help="report as on an earlier date",
    )
    run_parser.add_argument(
        "--properties",
        nargs="+",
        default=[],
        metavar="ID",
        help="show only these properties",
    )
    run_parser.add_argument(
        "--include-inactive",
        action="store_true",
        help="list sold and future properties too",
    )
    run_parser.add_argument(
        "--policy",
        type=Path,
        metavar="FILE",
        help="the versions of the service-level policy, as JSON",
    )
    run_parser.set_defaults(action=_run_job)

    sql_parser = subparsers.add_parser(
        "sql",
        parents=[output_parser],
        help="run a read-only query over published marts",
    )
    sql_parser.add_argument("query")
    sql_parser.add_argument("--target-dir", required=True)
    sql_parser.add_argument(
        "--arg", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    sql_parser.add_argument("--require", nargs="+", default=[], metavar="COLUMN")
    sql_parser.set_defaults(action=_run_sql)

    violations_parser = subparsers.add_parser(
        "violations",
        parents=[output_parser],
        help="list the rows that fail a data test",
    )
    for name in ("gate", "test", "table"):
        violations_parser.add_argument(name)
    violations_parser.add_argument("column", nargs="?")
    violations_parser.add_argument("--source-dir", required=True)
    violations_parser.add_argument(
        "--as-of", type=date.fromisoformat, default=DEFAULT_AS_OF, metavar="YYYY-MM-DD"
    )
    violations_parser.set_defaults(action=_get_violations)
    return parser
