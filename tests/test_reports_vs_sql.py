"""Every listing report agrees with its reference SQL, run by DuckDB on the
same Parquet tables: the smallest scale and the odd-rows copy (NULLs,
repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from dinestat.plans import queries
from dinestat.plans.reference_sql import reference_sql, reference_sql_names

from .compare import differences, duckdb_views

REPORTS = [n for n in reference_sql_names() if hasattr(queries, n)]


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql_small(spark, small_dir, name):
    con = duckdb_views(small_dir)
    assert differences(getattr(queries, name)(spark, small_dir), reference_sql(name), con) == []


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql_odd(spark, odd_dir, name):
    con = duckdb_views(odd_dir)
    assert differences(getattr(queries, name)(spark, odd_dir), reference_sql(name), con) == []
