"""Each analysis or check with a SQL statement gives the statement's rows in
DuckDB, on the sf0.01 tables and on the small copy with odd rows (NULLs,
repeated rows, repeated keys)."""

import importlib

import pytest

from aislewise.plans.catalog import ANALYSES, JOBS

from tests.oracle import assert_same, run_sql


def _with_sql():
    cases = {name: (fn, sql) for name, (fn, sql) in ANALYSES.items() if sql}
    for name, (fn, sql_name) in JOBS.items():
        if sql_name:
            cases[name] = (fn, getattr(importlib.import_module(fn.__module__), sql_name))
    return cases


CASES = _with_sql()


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_at_sf001(spark, sf001, name):
    fn, sql = CASES[name]
    df = fn(spark, sf001)
    rows = df.collect()
    cols, expected = run_sql(sql, sf001)
    assert_same([tuple(r) for r in rows], df.columns, expected, cols)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    fn, sql = CASES[name]
    df = fn(spark, odd_dir)
    rows = df.collect()
    cols, expected = run_sql(sql, odd_dir)
    assert_same([tuple(r) for r in rows], df.columns, expected, cols)
