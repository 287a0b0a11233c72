"""Helpers for tests: run reference SQL in DuckDB and compare with Spark output."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "geotally" / "plans" / "sql"
TABLES = ("trips", "trip_lines", "feed_files", "zones")


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.quantize(decimal.Decimal("0.01"))))
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("num", v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    return ("v", v)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(spark_df, tables_dir: str, sql: str, ordered: bool = False):
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(tables_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in s_rows] == [tuple(_norm(v) for v in r) for r in d_rows]
    s, d = as_multiset(s_rows), as_multiset(d_rows)
    if s != d:
        only_s = list((s - d).items())[:5]
        only_d = list((d - s).items())[:5]
        raise AssertionError(f"{len(s_rows)} vs {len(d_rows)} rows; only spark {only_s}; only duckdb {only_d}")
    return len(s_rows)
