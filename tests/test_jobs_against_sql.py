"""Check that each job with a reference SQL query returns the same rows as DuckDB."""

import functools

import pytest

from tests.stated_jobs import REFERENCE_SQL_BY_JOB
from tests.support import JobResults, assert_same_rows, run_sql

parametrize_jobs = pytest.mark.parametrize(
    "job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__
)


@pytest.fixture(scope="module")
def results(spark, data_dirs, request):
    """Return a function that lazily runs the selected jobs on a dataset and caches the results."""
    selected_jobs = {
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    }

    @functools.cache
    def get_results(dataset, broadcasts=True):
        return JobResults(
            spark,
            data_dirs[dataset],
            [job for job in REFERENCE_SQL_BY_JOB if job in selected_jobs],
        )

    return get_results


@parametrize_jobs
@pytest.mark.parametrize("dataset", ["awkward", "empty", "small"])
def test_job_matches_sql(results, data_dirs, dataset, job):
    assert_same_rows(
        results(dataset)[job], run_sql(data_dirs[dataset], REFERENCE_SQL_BY_JOB[job])
    )


@parametrize_jobs
@pytest.mark.usefixtures("nothing_is_small")
def test_job_matches_sql_with_broadcast_disabled(results, data_dirs, job):
    actual = results("awkward", broadcasts=False)[job]
    assert_same_rows(actual, run_sql(data_dirs["awkward"], REFERENCE_SQL_BY_JOB[job]))
