"""Helpers to compare DataFrames with DuckDB results as multisets of rows."""

import datetime
import math

import duckdb

TABLES = ("homicide_cases", "case_export_lines", "municipalities", "recode_rules")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def norm_value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return norm_value(v.item())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def sort_key(row):
    return tuple((x is None, isinstance(x, float), round(x, 4) if isinstance(x, float) else str(x))
                 for x in row)


def spark_rows(df, columns):
    return sorted((tuple(norm_value(r[c]) for c in columns) for r in df.collect()), key=sort_key)


def sql_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    data = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return sorted((tuple(norm_value(row[i]) for i in idx) for row in data), key=sort_key)


def close(x, y):
    if isinstance(x, float) and isinstance(y, float):
        return abs(x - y) <= max(1e-9, 1e-6 * max(abs(x), abs(y)))
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(close(a, b) for a, b in zip(x, y))
    if isinstance(x, float) and isinstance(y, int) or isinstance(x, int) and isinstance(y, float):
        return close(float(x), float(y))
    return x == y


def first_difference(a, b):
    """Index and rows of the first pair that differs beyond float tolerance."""
    for i, (x, y) in enumerate(zip(a, b)):
        if not close(x, y):
            return i, x, y
    return len(a), None, None
