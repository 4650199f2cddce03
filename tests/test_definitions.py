"""Check each job against its reference SQL definition on sample, edge-case and empty input."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from tests.support import assert_same_rows, run_query
from tundish.catalog import discover_jobs
from tundish.definitions import list_definition_names, build_definition_sql

JOBS = discover_jobs()
JOBS["partner_extracts"] = partial(
    JOBS["partner_extracts"], secret="made up for the test"
)
JOBS_WITH_DEFINITIONS = [name for name in JOBS if name in list_definition_names()]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected test. Jobs this small mostly wait, so they run concurrently."""

    def run_job(job: str, data_dir: str):
        return JOBS[job](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["job"], case["tables"]): pool.submit(
            run_job, case["job"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS_WITH_DEFINITIONS)
@pytest.mark.parametrize("tables", ["sample", "odd_rows", "no_rows"])
def test_job_matches_sql_definition(request, results, tables, job):
    expected = run_query(request.getfixturevalue(tables), build_definition_sql(job))
    actual = results[job, tables].result()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
    assert actual.num_rows or tables == "no_rows"


@pytest.mark.parametrize(
    "job", [name for name in JOBS if name not in JOBS_WITH_DEFINITIONS]
)
@pytest.mark.parametrize("tables", ["no_rows"])
def test_job_without_sql_definition_handles_empty_input(results, tables, job):
    result = results[job, tables].result()
    if job == "catalog_publish":
        # This job outputs column metadata, so it returns rows even for empty tables.
        assert set(result["n_rows"].to_pylist()) == {0}
    else:
        assert result.num_rows == 0
