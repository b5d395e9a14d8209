"""Compare each job with its reference SQL, if any, on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from flightmart.jobs import discover_jobs, load_expected_sql
from tests.compare import assert_matches_sql

JOBS_WITH_EXPECTED_SQL = {
    name: job for name, job in discover_jobs().items() if load_expected_sql(job)
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""

    def run_comparison(name, source_dir):
        assert_matches_sql(
            JOBS_WITH_EXPECTED_SQL[name](spark, source_dir),
            JOBS_WITH_EXPECTED_SQL[name],
            source_dir,
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_comparison, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_EXPECTED_SQL)
def test_job_matches_expected_sql(comparisons, name, tables):
    comparisons[name, tables].result()
