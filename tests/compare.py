"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb


def duckdb_rows(tables_dir: str, table_names, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in table_names:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(spark_rows, duck_rows, digits: int = 9):
    a = sorted((tuple(_norm(v, digits) for v in r) for r in spark_rows), key=lambda r: _key([str(x) for x in r]))
    b = sorted((tuple(_norm(v, digits) for v in r) for r in duck_rows), key=lambda r: _key([str(x) for x in r]))
    assert len(a) == len(b), f"row counts differ: spark {len(a)} duckdb {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=1e-7, abs_tol=1e-9), (x, y)
            else:
                assert u == v, (x, y)
