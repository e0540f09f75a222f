"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLE_NAMES = (
    "books entries accounts journal_totals postings cost_centre_rules cycles review_notes "
    "employees employee_fields payslips stoppages"
).split()


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLE_NAMES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v != 0 else decimal.Decimal(0)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(df, sql: str, root: str) -> None:
    scols, srows = spark_rows(df)
    dcols, drows = duckdb_rows(sql, root)
    drows = [tuple(_norm(v) for v in r) for r in drows]
    assert scols == dcols, f"columns differ: {scols} vs {dcols}"
    s, d = Counter(srows), Counter(drows)
    only_spark = list((s - d).elements())[:5]
    only_duck = list((d - s).elements())[:5]
    assert s == d, f"{len(srows)} vs {len(drows)} rows; only in Spark {only_spark}; only in DuckDB {only_duck}"
