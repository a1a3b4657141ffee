"""Helpers to compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("lead_rows", "sheet_files", "rm_roster", "campaigns", "disposition_codes", "volume_plans", "monthly_targets")


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "item"):
        return v.item()
    return v


def _sort_key(row):
    """Order rows so that 116 and 116.0 (a nullable long read back as float) sort alike."""
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((1, f"{round(float(v), 6):.6f}".rjust(40)))
        else:
            out.append((2, repr(v)))
    return tuple(out)


def frames_equal(spark_df, expected: pd.DataFrame, tol: float = 1e-9) -> list[str]:
    """Compare as multisets of rows (column names must match); returns differences."""
    got = spark_df.toPandas()
    cols = list(got.columns)
    if sorted(cols) != sorted(expected.columns):
        return [f"columns differ: {cols} vs {list(expected.columns)}"]
    expected = expected[cols]
    rows_a = sorted((tuple(_norm(v) for v in r) for r in got.itertuples(index=False)), key=_sort_key)
    rows_b = sorted((tuple(_norm(v) for v in r) for r in expected.itertuples(index=False)), key=_sort_key)
    if len(rows_a) != len(rows_b):
        return [f"row counts differ: {len(rows_a)} vs {len(rows_b)}"]
    diffs = []
    for a, b in zip(rows_a, rows_b):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    ok = x is None and y is None
                else:
                    ok = abs(float(x) - float(y)) <= tol * max(1.0, abs(float(y)))
            else:
                ok = x == y
            if not ok:
                diffs.append(f"{a} != {b}")
                break
        if len(diffs) > 5:
            break
    return diffs
