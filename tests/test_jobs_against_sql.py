"""Tests that each job with a reference SQL query matches that query's result in DuckDB."""

import pytest

from coinloom.registry import get_all_jobs, get_reference_sql
from tests.comparing import assert_same_table, assert_scalable, run_sql

JOBS = get_all_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]
# These jobs report per listed coin or region, or on the whole table, even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "category_independence": 10,
    "generate_and_report": 7 + 8 + 4,
    "rebalance": 1,
    "region_activity_forecast": 4 * 28,
}

pytestmark = pytest.mark.usefixtures("scalable_writes")


def job_and_sql_results(spark, data_dir):
    def run_job_and_sql(name):
        result_df = JOBS[name](spark, data_dir)
        reference_sql = get_reference_sql(JOBS[name])
        assert_scalable(result_df)
        return result_df.toArrow(), reference_sql and run_sql(reference_sql, data_dir)

    return run_job_and_sql


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_data(name, spark, sample_dir, concurrently):
    actual, expected = concurrently(job_and_sql_results(spark, sample_dir))
    assert len(expected) > 0
    assert_same_table(actual, expected)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_large_scale_plan_matches_sql_on_edge_cases(
    name, large_scale, awkward_dir, concurrently
):
    actual, expected = concurrently(job_and_sql_results(large_scale, awkward_dir))
    assert len(expected) > 0
    assert_same_table(actual, expected)
