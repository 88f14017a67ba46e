"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("fastq_lines", "sequence_index", "staged_files", "encounters")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def _key(row):
    return tuple((x is None, str(type(x)) if x is not None else "", x if x is not None else 0)
                 for x in row)


def rows_of_spark(df, columns=None):
    cols = columns or df.columns
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def rows_of_sql(con, sql: str, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def same_rows(left, right, digits: int = 6) -> tuple[bool, str]:
    a = sorted((tuple(_norm(v, digits) for v in r) for r in left), key=_key)
    b = sorted((tuple(_norm(v, digits) for v in r) for r in right), key=_key)
    if a == b:
        return True, ""
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if x != y][:5]
    return False, f"first differences: {diffs}"


def assert_matches(df, con, sql: str, digits: int = 6):
    cols = df.columns
    ok, why = same_rows(rows_of_spark(df, cols), rows_of_sql(con, sql, cols), digits)
    assert ok, why
