"""Helpers to compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import decimal
import math

import duckdb

TABLES = ("listing_items", "region_rules", "wage_stats", "inflation_rates")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    return v


def _order_key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def normalized(records, ordered: bool = False):
    rows = [tuple(_norm(x) for x in r) for r in records]
    return rows if ordered else sorted(rows, key=_order_key)


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    rel = con.execute(sql)
    return [d[0] for d in rel.description], rel.fetchall()


def assert_same(df, data_dir: str, sql: str, ordered: bool = False) -> None:
    columns, expected = duckdb_rows(data_dir, sql)
    assert df.columns == columns
    got = normalized(df.collect(), ordered)
    want = normalized(expected, ordered)
    assert len(got) == len(want)
    assert got == want
