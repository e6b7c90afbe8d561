"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os
import re

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "listings_train listings_test active_train active_test periods_train periods_test "
    "base_predictions search_trials lexicon glossary"
).split()


def duck(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        if re.search(rf"\b{t}\b", sql):
            path = os.path.join(tables_dir, f"{t}.parquet")
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v + 0.0
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.date()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    return v


def _sort_part(x):
    # Numbers sort by value rounded to 6 places, so an integer column read back
    # as floats (because it holds nulls) orders like its integer twin.
    if x is None:
        return (True, 0, 0.0)
    if isinstance(x, (int, float)):
        return (False, 0, round(float(x), 6))
    return (False, 1, str(x))


def rows(pdf: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in pdf.astype(object).itertuples(index=False)]
    return sorted(out, key=lambda r: tuple(_sort_part(x) for x in r))


def assert_same(spark_df, sql: str, tables_dir: str, tol: float = 1e-6):
    got = spark_df.toPandas()
    want = duck(sql, tables_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows(got), rows(want)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=tol, abs_tol=tol), (a, b)
            else:
                assert x == y, (a, b)
