"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["larvae_samples", "catch_records", "forecast_records", "zones", "trip_requests", "insight_requests",
          "saved_item_events", "chosen_trips", "species_profiles", "coast_knots", "species_names"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in sorted(v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of_spark(df, cols):
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=repr)


def rows_of_duck(con, sql, cols):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in cols]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in res.fetchall()), key=repr)


def _split(row):
    exact = tuple(x for x in row if not isinstance(x, float))
    approx = tuple(x for x in row if isinstance(x, float))
    return exact, approx


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    return len(a) == len(b) and all(math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol) for x, y in zip(a, b))


def diff(a, b, limit=5):
    """Rows of ``a`` and ``b`` that have no partner; non-float values must be equal
    and floats equal within a relative 1e-9."""
    groups_a, groups_b = {}, {}
    for r in a:
        e, f = _split(r)
        groups_a.setdefault(repr(e), []).append((r, f))
    for r in b:
        e, f = _split(r)
        groups_b.setdefault(repr(e), []).append((r, f))
    only_a, only_b = [], []
    for k in set(groups_a) | set(groups_b):
        xs = sorted(groups_a.get(k, []), key=lambda t: t[1])
        ys = sorted(groups_b.get(k, []), key=lambda t: t[1])
        unmatched = list(ys)
        for r, f in xs:
            hit = next((i for i, (_, g) in enumerate(unmatched) if _close(f, g)), None)
            if hit is None:
                only_a.append(r)
            else:
                unmatched.pop(hit)
        only_b.extend(r for r, _ in unmatched)
    return only_a[:limit], only_b[:limit]


def sql_columns(con, sql) -> list[str]:
    return [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
