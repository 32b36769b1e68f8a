"""Every query with reference SQL returns the same rows as DuckDB running
that SQL over the same tables, on the regular and on the odd tables."""

from __future__ import annotations

import pytest

from perpscope import jobs, oracle
from tests.conftest import assert_same, run_duckdb

BATCH_QUERIES = sorted(n for n in oracle.all_sql() if hasattr(jobs, n))


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_matches_reference_sql(spark, sf01, name):
    assert_same(getattr(jobs, name)(spark, sf01), run_duckdb(sf01, oracle.all_sql()[name]))


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), run_duckdb(odd, oracle.all_sql()[name]))
