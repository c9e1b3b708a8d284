"""Run a statement in DuckDB over the Parquet tables and compare results."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def run_sql(sql: str, root: str):
    con = duckdb.connect()
    for file in os.listdir(root):
        path = os.path.join(root, file)
        con.execute(f"CREATE VIEW {file.removesuffix('.parquet')} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 4)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    return v


def _key(row):
    return tuple((v is not None, str(type(v)), v) if not isinstance(v, float) else (True, "f", v)
                 for v in row)


def normalize(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def close(a, b) -> bool:
    if a is None or b is None:
        return a is b
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-3 * max(1.0, abs(a), abs(b))
    return a == b


def assert_same(spark_rows, spark_cols, sql_rows, sql_cols, ordered=False):
    assert [c.lower() for c in spark_cols] == [c.lower() for c in sql_cols], (spark_cols, sql_cols)
    assert len(spark_rows) == len(sql_rows), (len(spark_rows), len(sql_rows))
    left = [tuple(_norm(v) for v in r) for r in spark_rows] if ordered else normalize(spark_rows)
    right = [tuple(_norm(v) for v in r) for r in sql_rows] if ordered else normalize(sql_rows)
    for lrow, rrow in zip(left, right):
        assert all(close(x, y) for x, y in zip(lrow, rrow)), (lrow, rrow)
