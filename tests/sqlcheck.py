"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def sql_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(folder)
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def assert_same(df, folder: str, sql: str, ordered: bool = True) -> None:
    """Same columns and rows; with ``ordered`` also the same row order."""
    cols, expected = sql_rows(folder, sql)
    got = rows_of(df)
    assert list(df.columns) == list(cols), (df.columns, cols)
    if ordered:
        assert got == expected, _diff(got, expected)
    else:
        assert sorted(got, key=_key) == sorted(expected, key=_key), _diff(got, expected)


def _diff(got, expected) -> str:
    gs, es = set(got), set(expected)
    return f"rows got={len(got)} expected={len(expected)}; only got: {list(gs - es)[:5]}; only expected: {list(es - gs)[:5]}"
