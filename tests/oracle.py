"""Compare a Spark DataFrame with a DuckDB query over the same input tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

INPUT_TABLES = ["order_lines", "snapshot_dates", "csv_files"]


def duckdb_rows(sql: str, data_dir: str, tables: dict | None = None) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name, table in (tables or {}).items():
        con.register(name, table)
    for name in INPUT_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return v.normalize() if v == v else "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def compare(df, sql: str, data_dir: str, tables: dict | None = None) -> list[str]:
    """Problems found comparing `df` with `sql` as multisets; empty when equal."""
    return compare_rows(df, *duckdb_rows(sql, data_dir, tables))


def compare_rows(df, names: list[str], expected: list[tuple]) -> list[str]:
    """Problems found comparing `df` with the expected columns and rows as a multiset."""
    got = [tuple(r) for r in df.collect()]
    problems = []
    if list(df.columns) != names:
        problems.append(f"columns differ: spark {df.columns} vs expected {names}")
    a, b = normalise(got), normalise(expected)
    if a != b:
        extra = list((a - b).elements())[:3]
        missing = list((b - a).elements())[:3]
        problems.append(f"rows differ: spark {len(got)} vs expected {len(expected)}; "
                        f"only in spark {extra}; only expected {missing}")
    return problems
