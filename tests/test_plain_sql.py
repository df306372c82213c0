"""Compare each job that has a reference SQL query against that query's result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import CLUSTER_LIKE_SETTINGS, assert_same_rows, run_sql, settings
from venueloom.jobs import all_jobs, get_reference_sql_by_job

JOBS = all_jobs()
STATEMENTS = get_reference_sql_by_job()


def run_selected_jobs(request, spark, folder):
    """Concurrently run the jobs of the selected tests that use the requesting fixture."""

    def run_job(name):
        return JOBS[name](spark, folder).toArrow()

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    job_names = sorted({test.callspec.params["name"] for test in tests})
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


@pytest.fixture(scope="module", params=["sample", "messy"])
def folder_and_runs(request, spark):
    folder = request.getfixturevalue(request.param)
    with settings(spark, CLUSTER_LIKE_SETTINGS if request.param == "messy" else {}):
        return folder, run_selected_jobs(request, spark, folder)


@pytest.fixture(scope="module")
def empty_runs(request, spark, empty):
    return run_selected_jobs(request, spark, empty)


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(folder_and_runs, name):
    folder, runs = folder_and_runs
    actual = runs[name].result()
    expected = run_sql(folder, STATEMENTS[name])
    assert expected.num_rows > 0
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(empty, empty_runs, name):
    rows = empty_runs[name].result().to_pylist()
    if name in STATEMENTS:
        assert_same_rows(rows, run_sql(empty, STATEMENTS[name]).to_pylist())
    elif name == "run_demand_runbook":
        assert [row["total"] for row in rows] == [0] * 16
    elif name == "repair_critical_findings":
        assert [(row["total_before"], row["total_after"]) for row in rows] == [
            (0, 0)
        ] * 15
    else:
        assert rows == []
