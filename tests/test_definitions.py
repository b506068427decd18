"""Tests that every job with a SQL definition returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from kerbline.definitions import is_defined, sql_definition
from kerbline.jobs import JOBS
from tests.support import assert_same_rows, run_sql

# Sort keys for the jobs that guarantee row order.
SORT_COLUMNS = {
    "rpt_dangerous_corridors": ["total_severity_score", "segment_id", "factor_rank"],
    "rpt_factor_contributions": ["attribute_name", "rate_ratio"],
    "corridors_per_mile": ["severity_per_mile"],
    "street_only_corridors": ["street_rank", "segment_id", "factor_rank"],
    "empirical_bayes_ranking": ["smoothed_count"],
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected jobs concurrently, since a single job leaves most cores idle."""

    def run_job(job, source_dir):
        return JOBS[job](spark, source_dir).toArrow()

    cases = [
        (
            item.callspec.params["job"],
            request.getfixturevalue(item.callspec.params["data"]),
        )
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {case: pool.submit(run_job, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", list(filter(is_defined, JOBS)))
@pytest.mark.parametrize("data", ["awkward_town", "small_city", "empty_town"])
def test_job_matches_sql_definition(request, results, job, data):
    source_dir = request.getfixturevalue(data)
    actual = results[job, source_dir].result()
    expected = run_sql(source_dir, sql_definition(job))
    assert actual.schema.names == expected.schema.names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(actual, expected)
    for column in SORT_COLUMNS.get(job, []):
        assert actual[column].to_pylist() == pytest.approx(expected[column].to_pylist())
