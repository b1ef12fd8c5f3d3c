"""Shared fixtures for the Spark session and source data folders."""

import os

import pytest
from pyspark.sql import SparkSession

from rentroll import Portfolio
from rentroll.cli import discover_jobs
from rentroll.session import STANDALONE_SESSION_CONF
from tests.extracts import write_extracts
from tests.messy import generate_messy_portfolio

# Test tables are tiny, so code generation costs far more than query execution.
_FAST_STARTUP_CONF = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.buffer.pageSize": "1m",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.cache.maxEntries": "10000",
    "spark.sql.maxPlanStringLength": "100000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a time zone with daylight saving time, since no result may depend on it.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config(map=STANDALONE_SESSION_CONF | _FAST_STARTUP_CONF)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_dir):
    """Return the source folder of a realistic portfolio of about 30 properties."""
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    """Return the source folder of a small portfolio with many nulls, ties, overlaps and boundary values."""
    return write_extracts(
        tmp_path_factory.mktemp("messy"), **generate_messy_portfolio()
    )


@pytest.fixture(scope="session")
def portfolio_of(spark, tmp_path_factory):
    """Return a factory that builds a portfolio from hand-written rows, keyed by source."""

    def build_portfolio(**rows_by_source):
        return Portfolio.from_folder(
            spark, write_extracts(tmp_path_factory.mktemp("extracts"), **rows_by_source)
        )

    return build_portfolio


@pytest.fixture(scope="session")
def jobs_over(spark, tmp_path_factory):
    """Return a factory that writes rows, keyed by source, and returns a function to run a named job on them."""

    def make_job_runner(**rows_by_source):
        source_dir = write_extracts(
            tmp_path_factory.mktemp("extracts"), **rows_by_source
        )
        return lambda name, **options: discover_jobs()[name](
            spark, source_dir, **options
        )

    return make_job_runner


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
