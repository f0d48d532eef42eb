"""Every job with reference SQL returns what DuckDB returns on the same tables."""

from __future__ import annotations

import pytest

from oracle import same_rows
from starloom.catalog import JOBS, REFERENCE_SQL


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, sf001, name):
    same_rows(JOBS[name](spark, sf001), REFERENCE_SQL[name], sf001)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    same_rows(JOBS[name](spark, odd), REFERENCE_SQL[name], odd)
