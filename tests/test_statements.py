"""Every job that can be expressed in SQL returns exactly the same rows as its reference query."""

import pytest

from queuelens.plans.catalog import JOBS
from queuelens.plans.statements import load_statements
from tests.support import assert_same_rows, get_physical_plan, submit_test_jobs, run_sql

STATEMENTS = load_statements()


@pytest.fixture(scope="module")
def job_results(request, spark, awkward_desk):
    def run_job(name: str):
        result_df = JOBS[name](spark, awkward_desk)
        return result_df, result_df.toArrow()

    return submit_test_jobs(request, run_job)


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql_on_edge_case_data(job_results, awkward_desk, name):
    result_df, actual = job_results[name].result()
    expected = run_sql(STATEMENTS[name], awkward_desk)

    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in get_physical_plan(result_df)
