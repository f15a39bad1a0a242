"""Comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "shop_topic",
    "tick_topic",
    "price_bars",
    "portfolio_holdings",
    "allocation_problems",
    "api_requests",
    "scoring_requests",
    "model_registry",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_frame(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_datetime64()
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        return tuple(_norm(v) for v in value.tolist())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if value is pd.NaT:
        return None
    return value


def _equal(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_equal(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    try:
        return bool(pd.Timestamp(a) == pd.Timestamp(b)) if "datetime" in str(type(a)) + str(type(b)) else a == b
    except (TypeError, ValueError):
        return a == b


def frames_match(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-12):
    """Multiset comparison of two frames with the same columns; returns a list
    of problems (empty when they match)."""
    problems = []
    if list(spark_pdf.columns) != list(duck_pdf.columns):
        return [f"columns differ: {list(spark_pdf.columns)} vs {list(duck_pdf.columns)}"]
    if len(spark_pdf) != len(duck_pdf):
        problems.append(f"row counts differ: {len(spark_pdf)} vs {len(duck_pdf)}")
    cols = list(spark_pdf.columns)

    def rows(pdf):
        out = [tuple(_norm(v) for v in rec) for rec in pdf.astype(object).itertuples(index=False, name=None)]
        return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))

    left, right = rows(spark_pdf), rows(duck_pdf)
    for i, (a, b) in enumerate(zip(left, right)):
        for c, x, y in zip(cols, a, b):
            if not _equal(x, y, rel, abs_tol):
                problems.append(f"row {i} column {c}: {x!r} vs {y!r}")
                break
        if len(problems) > 10:
            break
    return problems
