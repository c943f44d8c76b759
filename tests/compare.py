"""Helpers to compare a Spark result with a DuckDB restatement over the same Parquet files."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ("raw_leads", "stage_history", "lead_sources", "funnel_stages", "response_buckets", "lead_owners", "lead_losses", "sales_reps")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalized(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> list:
    return normalized([tuple(r) for r in df.collect()])


def sql_rows(con, sql: str) -> list:
    return normalized(con.execute(sql).fetchall())


def assert_same(df, con, sql: str):
    got, want = spark_rows(df), sql_rows(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference: spark {g} vs sql {w}"
