"""Order-insensitive comparison of query results with rounded floating-point values."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pandas as pd


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits}g}")
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(pdf: pd.DataFrame, digits: int = 9) -> Counter:
    out = Counter()
    for rec in pdf.itertuples(index=False, name=None):
        out[tuple(None if x is pd.NA else _norm(x, digits) for x in rec)] += 1
    return out


def spark_rows(df, digits: int = 9) -> Counter:
    return rows_of(pd.DataFrame([tuple(r) for r in df.collect()], columns=df.columns), digits)


def duckdb_rows(sql: str, data_dir: str, tables: list[str], digits: int = 9) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    data = rel.fetchall()
    con.close()
    pdf = pd.DataFrame(data, columns=cols)
    return cols, rows_of(pdf, digits)
