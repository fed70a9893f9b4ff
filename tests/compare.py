"""Compare a Spark result with the same question asked in plain SQL through DuckDB."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

from stayspark.schema import TABLE_NAMES

_TABLES = (*TABLE_NAMES, "change_feed", "exchange_rate")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in _TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return ("d", str(v.normalize()) if v == v else "nan")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, float):
        return ("f", round(v, 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("v", v)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return list(df.columns), [tuple(_norm(x) for x in r) for r in rows]


def sql_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(folder)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def assert_same(df, folder: str, sql: str, ordered_by: int | None = None) -> None:
    """Same columns, same multiset of rows; optionally the same order of a leading column."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = sql_rows(folder, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    sc, dc = Counter(s_rows), Counter(d_rows)
    if sc != dc:
        extra = list((sc - dc).items())[:5]
        missing = list((dc - sc).items())[:5]
        raise AssertionError(f"{len(s_rows)} vs {len(d_rows)} rows; extra {extra}; missing {missing}")
    if ordered_by is not None:
        assert [r[:ordered_by] for r in s_rows] == [r[:ordered_by] for r in d_rows]
