"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "",
                  round(float(v), 6) if isinstance(v, (float, Decimal)) else
                  (str(v) if v is not None else "")) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, Decimal)) or isinstance(b, (float, Decimal)):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same(spark_df, con, sql: str, rel: float = 1e-9, abs_: float = 1e-9) -> int:
    got = [tuple(r) for r in spark_df.collect()]
    rel_ = con.execute(sql)
    cols = [d[0] for d in rel_.description]
    want = rel_.fetchall()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got_s, want_s = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got_s, want_s):
        for c, a, b in zip(cols, g, w):
            assert _close(a, b, rel, abs_), f"column {c}: spark {a!r} != reference {b!r}\n{g}\n{w}"
    return len(got)
