"""Row-set comparison of a Spark result with DuckDB running reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("loan_portfolio", "portfolio_extract", "override_log")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v).__name__) if v is None else "", v if v is not None else 0) for v in
                 [round(x, 6) if isinstance(x, float) else x for x in row])


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def compare_rows(got: list, want: list, columns: list[str], rel: float = 1e-9, abs_: float = 1e-9) -> list[str]:
    """Differences between two unordered row lists, as messages (empty if equal)."""
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_sort_key)
    w = sorted((tuple(_norm(v) for v in r) for r in want), key=_sort_key)
    problems = []
    if len(g) != len(w):
        problems.append(f"row count {len(g)} != {len(w)}")
    for i, (a, b) in enumerate(zip(g, w)):
        for c, x, y in zip(columns, a, b):
            if not _close(x, y, rel, abs_):
                problems.append(f"row {i} column {c}: {x!r} != {y!r}")
                break
        if len(problems) > 5:
            break
    return problems


def spark_vs_sql(df, con, sql: str, rel: float = 1e-9, abs_: float = 1e-9) -> list[str]:
    got = [tuple(r) for r in df.collect()]
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = res.fetchall()
    problems = []
    if [c.lower() for c in df.columns] != [c.lower() for c in want_cols]:
        problems.append(f"columns {df.columns} != {want_cols}")
    return problems + compare_rows(got, want, df.columns, rel, abs_)
