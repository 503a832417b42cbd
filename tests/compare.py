"""Order-insensitive comparison of a Spark result with DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(map(_norm, v.values()))
    if isinstance(v, (list, tuple)):
        return tuple(map(_norm, v))
    return v


def _key(row):
    return tuple(_norm(v) for v in row)


def diff(spark_df, root: str, sql: str, limit: int = 5):
    """Return a description of the differences, or None when equal."""
    cols, expected = duckdb_rows(root, sql)
    got_cols = spark_df.columns
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        problems.append(f"columns differ: sql={cols} spark={got_cols}")
        return "\n".join(problems)
    got = [tuple(r) for r in spark_df.collect()]
    e, g = Counter(map(_key, expected)), Counter(map(_key, got))
    if e == g:
        return None
    missing = list((e - g).elements())
    extra = list((g - e).elements())
    problems.append(f"rows sql={len(expected)} spark={len(got)}; "
                    f"missing={len(missing)} extra={len(extra)}")
    for r in sorted(missing, key=str)[:limit]:
        problems.append(f"  only in sql:   {r}")
    for r in sorted(extra, key=str)[:limit]:
        problems.append(f"  only in spark: {r}")
    return "\n".join(problems)
