"""Every report with reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from ledgerlens.plans.reference import reference_sql, reference_sql_names

from helpers import assert_same_rows, duckdb_rows, job_for

NAMES = reference_sql_names()


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    df = job_for(name)(spark, sf001)
    assert_same_rows(df.collect(), duckdb_rows(sf001, reference_sql(name)), name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    df = job_for(name)(spark, odd)
    assert_same_rows(df.collect(), duckdb_rows(odd, reference_sql(name)), name)
