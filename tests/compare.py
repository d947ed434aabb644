"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = [
    "house_sales", "patient_records", "patient_scores", "orders", "customer", "lineitem",
]


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    return v


def _key(row):
    out = []
    for v in row:
        v = _norm(v)
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.6g}"))
        else:
            out.append((2, str(v)))
    return out


def _same(a, b, rel: float, abs_tol: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_rows, expected, rel: float = 1e-9, abs_tol: float = 1e-9, ordered: bool = False) -> None:
    got = [tuple(r) for r in spark_rows]
    exp = [tuple(r) for r in expected]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    if not ordered:
        got, exp = sorted(got, key=_key), sorted(exp, key=_key)
    for g, e in zip(got, exp):
        assert len(g) == len(e), f"width {g} vs {e}"
        assert all(_same(x, y, rel, abs_tol) for x, y in zip(g, e)), f"{g} != {e}"
