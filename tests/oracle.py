"""Compare a Spark result with a DuckDB query over the same parquet tables.

Rows are compared as multisets. Doubles match within a relative tolerance,
since sums of the same values in another order may differ in the last bits.
"""

from __future__ import annotations

import math
import os
from collections import defaultdict

import duckdb

TABLES = ["fao_uploads", "cw_records", "cw_requests", "countries", "fao_items", "cw_sectors",
          "fao_categories", "ipcc_categories"]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v + 0.0
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _split(row):
    """(exact part, float part) of a normalized row."""
    return (tuple("<f>" if isinstance(x, float) else x for x in row),
            tuple(x for x in row if isinstance(x, float)))


def _group(rows):
    out = defaultdict(list)
    for r in rows:
        k, f = _split(r)
        out[k].append(f)
    for k in out:
        out[k].sort()
    return out


def _close(a, b, rel=1e-9, abs_=1e-9):
    return len(a) == len(b) and all(math.isclose(x, y, rel_tol=rel, abs_tol=abs_) for x, y in zip(a, b))


def compare(left_rows, right_rows, limit: int = 5):
    """(only_left, only_right) samples; both empty when the multisets match."""
    lg, rg = _group(left_rows), _group(right_rows)
    only_l, only_r = [], []
    for k in set(lg) | set(rg):
        a, b = lg.get(k, []), rg.get(k, [])
        if len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)):
            continue
        only_l.append((k, a[:3]))
        only_r.append((k, b[:3]))
    return only_l[:limit], only_r[:limit]


def spark_rows(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def duck_rows(con, sql, cols):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def diff(df, con, sql, limit: int = 5):
    """(only_spark, only_duck, spark_rows, duck_rows) for a result and a query."""
    cols, left = spark_rows(df)
    right = duck_rows(con, sql, cols)
    a, b = compare(left, right, limit)
    return a, b, len(left), len(right)
