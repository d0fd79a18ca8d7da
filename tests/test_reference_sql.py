"""Every job that has reference SQL returns exactly the DuckDB result."""

import os

import pytest

from vitrine.plans import jobs
from vitrine.plans.compare import duckdb_rows, same_rows
from vitrine.plans.reference_sql import reference_sql, reference_sql_names

FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"{tables} is absent")
    got = [tuple(r) for r in getattr(jobs, name)(spark, tables).collect()]
    cols, want = duckdb_rows(tables, reference_sql(name))
    assert list(getattr(jobs, name)(spark, tables).columns) == cols
    ok, msg = same_rows(got, want, rel_tol=0.0, abs_tol=0.0)
    assert ok, msg
