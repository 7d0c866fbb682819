"""Multiset comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = ["bank_clients", "accounts", "cards", "terminal_snapshots", "passport_blacklist", "card_transactions"]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize()))
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duckdb_rows(data_dir: str, sql: str, **tables) -> list[tuple]:
    """Rows of a query over the tables of a folder and, by name, further Arrow tables."""
    con = duckdb.connect()
    for name, table in tables.items():
        con.register(name, table)
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def assert_same_bag(spark_df, sql_rows, columns=None):
    cols = columns or spark_df.columns
    got = bag(tuple(r[c] for c in cols) for r in spark_df.collect())
    want = bag(sql_rows)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
