"""Helpers for comparing a Spark result with reference rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
import pandas as pd

LANDED = ("bar_fetches", "fetch_log", "universe", "company_info", "export_lines")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per landed table, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    tbl = con.sql(sql).to_arrow_table()
    cols = tbl.column_names
    return cols, [tuple(r[c] for c in cols) for r in tbl.to_pylist()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return v.normalize() if v == v else "NaN"
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return Decimal(v).normalize()
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        elif isinstance(v, Decimal):
            out.append((1, str(v)))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel: float) -> bool:
    if a == b:
        return True
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or a == "NaN" or b == "NaN":
            return False
        fa, fb = float(a), float(b)
        return abs(fa - fb) <= rel * max(1.0, abs(fa), abs(fb))
    return False


def mismatches(got: list[tuple], want: list[tuple], rel: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between two multisets of rows; floats compare with tolerance ``rel``."""
    g = sorted(([_norm(v) for v in r] for r in got), key=_sort_key)
    w = sorted(([_norm(v) for v in r] for r in want), key=_sort_key)
    out = []
    if len(g) != len(w):
        out.append(f"row count {len(g)} != {len(w)}")
    for a, b in zip(g, w):
        if len(out) >= limit:
            break
        if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b)):
            out.append(f"{a} != {b}")
    return out
