"""Compare DataFrames as multisets of rows after normalising types."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("purchase_log", "window_output_log", "batch_output_log", "runs", "shoppers", "products")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return int(v.value // 1000)
    if hasattr(v, "item"):
        return _norm_value(v.item())
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows(pdf: pd.DataFrame, columns: list[str]) -> Counter:
    pdf = pdf[columns]
    out = Counter()
    for rec in pdf.itertuples(index=False, name=None):
        out[tuple(_norm_value(x) for x in rec)] += 1
    return out


def spark_rows(df) -> tuple[list[str], Counter]:
    pdf = df.toPandas()
    for c in pdf.columns:
        if pd.api.types.is_datetime64_any_dtype(pdf[c]):
            pdf[c] = pdf[c].astype("object").where(pdf[c].notna(), None)
    return list(pdf.columns), rows(pdf, list(pdf.columns))


def duck_rows(con, sql: str, columns: list[str]) -> Counter:
    pdf = con.execute(sql).df()
    for c in pdf.columns:
        if pd.api.types.is_datetime64_any_dtype(pdf[c]):
            pdf[c] = pdf[c].astype("object").where(pdf[c].notna(), None)
    return rows(pdf, columns)


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_a}\nsql-only {sum((b - a).values())}: {only_b}"


def same_rows(a, b):
    """Whether two DataFrames hold the same rows, those of ``b`` in the column order of ``a``."""
    return Counter(map(tuple, a.collect())) == Counter(map(tuple, b.select(*a.columns).collect()))
