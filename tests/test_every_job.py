"""Test every job on empty tables, and compare each job with its reference SQL query where one exists."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from barcast.catalog import discover_jobs
from barcast.operators.groups import MAX_GROUP_ROWS_SETTING
from tests.support import EDGE_CASE_GROUP_ROWS, assert_same_rows, run_sql

JOBS = discover_jobs()


def get_reference_sql(name):
    module = f"{JOBS[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, empty_dir):
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future per selected test case. Jobs run concurrently because planning dominates on small tables."""
    limited_session = spark.newSession()
    limited_session.conf.set(MAX_GROUP_ROWS_SETTING, EDGE_CASE_GROUP_ROWS)

    def run_job(name, tables):
        session = limited_session if tables == "awkward" else spark
        return JOBS[name](session, folders[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    batch_pool = ThreadPoolExecutor(3)
    stream_pool = ThreadPoolExecutor(1)
    yield {
        (case["name"], case["tables"]): (
            stream_pool if case["name"].startswith("stream") else batch_pool
        ).submit(run_job, **case)
        for case in cases
    }
    for pool in (batch_pool, stream_pool):
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(results, folders, name, tables):
    expected = run_sql(folders[tables], get_reference_sql(name))
    assert expected.num_rows > 0
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", JOBS)
def test_job_returns_no_rows_for_empty_input(results, name, tables):
    assert results[name, tables].result().num_rows == 0
