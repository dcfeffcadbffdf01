"""Compare a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

TABLES = ["assay_map", "qc_lots", "eqa_results", "analyte_info", "perf_targets",
          "mu_doc_requests", "mu_templates", "eqa_exclusions"]


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NaT or v is pd.NA:
        return None
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row: tuple) -> tuple:
    def one(v):
        if v is None:
            return (2, 0.0, "")
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return (0, round(float(v), 6), "")
        return (1, 0.0, str(v))
    return tuple(one(v) for v in row)


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def assert_same_rows(actual: DataFrame, expected: pd.DataFrame, tol: float = 1e-9) -> None:
    """Same columns (by name) and the same rows, in any order; doubles within tol."""
    columns = list(actual.columns)
    assert sorted(columns) == sorted(expected.columns), (columns, list(expected.columns))
    got = sorted(_rows(actual.toPandas(), columns), key=_key)
    want = sorted(_rows(expected, columns), key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    bad = [(g, w) for g, w in zip(got, want)
           if not all(_close(x, y, tol) for x, y in zip(g, w))]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
