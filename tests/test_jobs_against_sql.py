"""Test that every job with reference SQL returns exactly the same result as that SQL.

Each job runs on the sample tables, on empty tables, and on edge-case data with the large-table
code paths forced on.
"""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from claimstar.jobs import all_jobs, get_reference_sql
from claimstar.runtime.scratch import scratch_scope
from tests.support import assert_matches_sql, treated_as_huge

JOBS_WITH_SQL = [name for name, job in all_jobs().items() if get_reference_sql(job)]
JOBS_WITHOUT_SQL = [name for name in all_jobs() if name not in JOBS_WITH_SQL]


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir", "empty_dir"])
def comparisons(request, session):
    """Compare each selected job with its reference SQL and return the futures by job name.

    Query planning dominates the runtime of small jobs, so several run concurrently.
    """
    data_dir = request.getfixturevalue(request.param)
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    }

    def compare_with_sql(job):
        with scratch_scope():
            assert_matches_sql(job(session, data_dir), get_reference_sql(job), data_dir)

    config_context = (
        treated_as_huge(session) if request.param == "awkward_dir" else nullcontext()
    )
    with config_context, ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(compare_with_sql, all_jobs()[name])
            for name in sorted(selected_jobs)
        }


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_without_reference_sql_returns_no_rows_on_empty_tables(
    spark, name, empty_dir
):
    assert all_jobs()[name](spark, empty_dir).collect() == []
