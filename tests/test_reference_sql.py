"""Every job that has reference SQL returns exactly what the SQL returns."""

from __future__ import annotations

import pytest

from bistroflow import jobs
from bistroflow.sql import available, reference_sql
from tests.compare import diff, duckdb_over, duckdb_rows, spark_rows
from tests.conftest import data_dir

FOLDERS = ("sf0.001", "odd", "sf0.01")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    job = getattr(jobs, name, None) or getattr(jobs, f"{name}_job")
    columns, got = spark_rows(job(spark, path))
    expected = duckdb_rows(duckdb_over(path), reference_sql(name), columns)
    assert len(got) == len(expected), diff(got, expected)
    assert got == expected, diff(got, expected)
