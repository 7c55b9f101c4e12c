"""Each job that has reference SQL returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import pytest

from fleetscope import jobs
from fleetscope.plans import reference_sql
from tests.helpers import duckdb_rows, norm_rows, spark_rows

ORDERED = {"list_gpus", "get_telemetry"}


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, small_tables, name):
    df = getattr(jobs, name)(spark, small_tables)
    cols, expected = duckdb_rows(small_tables, reference_sql()[name])
    assert df.columns == cols
    got = spark_rows(df)
    assert norm_rows(got, name in ORDERED) == norm_rows(expected, name in ORDERED)
