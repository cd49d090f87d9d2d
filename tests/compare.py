"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from starhouse.plans.reference_sql import statement
from starhouse.schemas import BRONZE_TABLES


def duck_rows(source_dir: str, sql: str):
    con = duckdb.connect()
    for t in BRONZE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    con.execute("SET TimeZone = 'UTC'")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalize(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same(df, source_dir: str, sql: str, drop=(), float_tol: float = 1e-6):
    """Assert that ``df`` (minus ``drop`` columns) equals the SQL result."""
    cols = [c for c in df.columns if c not in drop]
    got = normalize(tuple(r) for r in df.select(*cols).collect())
    ref_cols, ref = duck_rows(source_dir, sql)
    ref_idx = [ref_cols.index(c) for c in cols]
    want = normalize(tuple(r[i] for i in ref_idx) for r in ref)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        for gv, wv, c in zip(g, w, cols):
            if isinstance(gv, float) and isinstance(wv, float):
                assert abs(gv - wv) <= float_tol * max(1.0, abs(wv)), f"row {i} col {c}: {g} != {w}"
            else:
                assert gv == wv, f"row {i} col {c}: {g} != {w}"


def assert_matches_reference(df, source_dir: str, name: str, drop=()):
    assert_same(df, source_dir, statement(name), drop=drop)
