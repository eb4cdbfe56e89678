"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("grid_obs", "hourly_slabs", "watersheds", "dem_tiles", "dem_meta", "query_points",
          "archive_files", "download_plans", "fetch_log", "terrain_sheets")


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v, digits: int):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple, np.ndarray)):
        seq = v.tolist() if isinstance(v, np.ndarray) else v
        return tuple(_norm(x, digits) for x in seq)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of(df: pd.DataFrame, columns: list[str], digits: int) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x if not (isinstance(x, float) and pd.isna(x)) else None, digits) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def plainly_equal(a: pd.DataFrame, b: pd.DataFrame, digits: int) -> bool:
    """Whether both hold the same rows, decided column-wise; False also where columns hold lists or other types."""
    try:
        pd.testing.assert_frame_equal(*(x.round(digits).sort_values(list(a.columns), ignore_index=True) for x in (a, b)),
                                      check_dtype=False, check_exact=True)
        return True
    except (AssertionError, TypeError):
        return False


def compare(spark_rows: pd.DataFrame, ref: pd.DataFrame, digits: int = 6) -> list[str]:
    """Differences between two results (empty when equal up to ``digits`` decimals)."""
    problems = []
    cols = list(spark_rows.columns)
    missing = [c for c in cols if c not in ref.columns]
    if missing:
        return [f"reference lacks columns {missing}"]
    if plainly_equal(spark_rows, ref[cols], digits):
        return []
    a, b = rows_of(spark_rows, cols, digits), rows_of(ref, cols, digits)
    if len(a) != len(b):
        problems.append(f"row count {len(a)} vs reference {len(b)}")
    sa, sb = set(a), set(b)
    only_a, only_b = [r for r in a if r not in sb], [r for r in b if r not in sa]
    if only_a or only_b:
        problems.append(f"{len(only_a)} rows only in job, e.g. {only_a[:2]}; "
                        f"{len(only_b)} only in reference, e.g. {only_b[:2]}")
    return problems
