"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table under ``root`` registered as a view."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    # Doubles sort by a rounded form, so tiny differences between engines keep rows aligned.
    return tuple((x is None, repr(round(x, 4)) if isinstance(x, float) else repr(x)) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(root)
    rel = con.sql(sql)
    cols = list(rel.columns)
    rows = [tuple(_norm(x) for x in r) for r in rel.fetchall()]
    return cols, rows


def assert_matches_sql(df, root: str, sql: str, rel_tol: float = 1e-6) -> None:
    """Same columns, same multiset of rows (doubles within ``rel_tol``)."""
    cols, expected = rows_of_sql(root, sql)
    assert df.columns == cols, (df.columns, cols)
    actual = rows_of_spark(df)
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    for ra, re_ in zip(a, e):
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-9), (ra, re_)
            else:
                assert x == y, (ra, re_)
