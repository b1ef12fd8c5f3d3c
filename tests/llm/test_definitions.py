"""Test that every corpus job with a reference SQL query returns exactly the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rentroll import plain_sql
from rentroll.cli import discover_jobs
from tests.comparison import assert_same_rows, run_sql

JOBS_WITH_REFERENCE_SQL = {
    name: job
    for name, job in discover_jobs(["llm.queries"]).items()
    if name in plain_sql.names()
}


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    """Yield a future per job. Jobs run concurrently because each spends most of its time waiting on small stages."""

    def run_job(name):
        return JOBS_WITH_REFERENCE_SQL[name](spark, sample_dir).collect()

    with ThreadPoolExecutor() as pool:
        yield {name: pool.submit(run_job, name) for name in JOBS_WITH_REFERENCE_SQL}


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(results, sample_dir, name):
    (columns, expected), actual = (
        run_sql(plain_sql.build_query(name), sample_dir),
        results[name].result(),
    )
    assert list(actual[0].asDict()) == columns
    assert_same_rows(actual, expected)
