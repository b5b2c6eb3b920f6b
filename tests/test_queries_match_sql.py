"""Every built-in job with a reference SQL query returns exactly that query's result."""

import inspect

import pytest

from changefold.cli import get_builtin_jobs
from changefold.sources.tables import SCHEMAS
from tests.odd_data import write_folder
from tests.support import assert_matches_sql, physical_plan, run_sql

JOBS = get_builtin_jobs()
SQL_BY_JOB = {
    name: sql
    for name, job in JOBS.items()
    if (sql := getattr(inspect.getmodule(job), f"{name.upper()}_SQL", None))
}


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, data_dir, written_plans, name):
    result = JOBS[name](spark, data_dir)
    assert_matches_sql(result, data_dir, SQL_BY_JOB[name])
    plans = "".join([*written_plans, physical_plan(result)])
    for slow_operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert slow_operator not in plans


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_reference_sql_returns_rows_for_edge_case_data(odd_folder, name):
    assert run_sql(odd_folder, SQL_BY_JOB[name]).num_rows > 0


@pytest.fixture(scope="module")
def folder_without_rows(tmp_path_factory):
    tables = {**dict.fromkeys(SCHEMAS, ()), "batch_plan": [("only", 5)]}
    return write_folder(tmp_path_factory.mktemp("empty"), tables)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(spark, folder_without_rows, name):
    result = JOBS[name](spark, folder_without_rows)
    if name in SQL_BY_JOB:
        assert_matches_sql(result, folder_without_rows, SQL_BY_JOB[name])
    else:
        assert result.count() == {"run_summary": 1, "approx_batch_cardinality": 2}.get(
            name, 0
        )
