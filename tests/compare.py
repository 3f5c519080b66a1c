"""Compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = [
    "price_bars", "trades", "feed_loads", "feed_lines", "feed_responses",
    "app_settings", "settings_changes",
]


def duck_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    # A zone with daylight saving, so the SQL is shown not to depend on it.
    con.execute("SET TimeZone = 'America/New_York'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("num", round(float(v), 6))
    if isinstance(v, float):
        return ("num", round(v, 6))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    return ("v", v)


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same(spark_df, sql: str, tables_dir: str, ordered: bool = False):
    cols, expected = duck_rows(sql, tables_dir)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    assert spark_df.columns == cols, (spark_df.columns, cols)
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
