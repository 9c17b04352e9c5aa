"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb

FEED_TABLES = ["order_feed", "price_feed", "position_feed", "bill_yields",
               "position_limits"]


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def normal(v):
    """A value in a form both engines agree on: exact decimals, rounded doubles, UTC times."""
    if v is None or isinstance(v, (bool, int, str, dt.date)) and not isinstance(v, dt.datetime):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, float):
        return float(f"{v:.9g}")
    if isinstance(v, dict):
        return tuple(normal(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(normal(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(normal(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def spark_rows(df, columns):
    return sorted((tuple(normal(r[c]) for c in columns) for r in df.collect()), key=_key)


def sql_rows(con, sql):
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, sorted((tuple(normal(x) for x in r) for r in cur.fetchall()), key=_key)


# Free-text columns: only whether they are set is compared.
PRESENCE_ONLY = {"reason"}


def assert_same(df, con, sql):
    columns = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    shown = ", ".join(f"{c} IS NOT NULL AS {c}" if c in PRESENCE_ONLY else c for c in columns)
    columns, expected = sql_rows(con, f"SELECT {shown} FROM ({sql})")
    for c in PRESENCE_ONLY & set(columns):
        df = df.withColumn(c, df[c].isNotNull())
    assert sorted(df.columns) == sorted(columns), (df.columns, columns)
    got = spark_rows(df, columns)
    got_set, expected_set = set(got), set(expected)
    missing = [r for r in expected if r not in got_set][:5]
    extra = [r for r in got if r not in expected_set][:5]
    assert len(got) == len(expected) and not missing and not extra, (
        f"rows {len(got)} vs {len(expected)}; missing {missing}; extra {extra}")
