"""Multiset comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = (
    "area", "claim_info", "mort_10_13", "dd_table", "pre_add_exp_ratio", "prem_std_real",
    "prem_cv_real", "policy_client", "policy_benefit", "policy_surrender",
    "policy_cover", "death_register", "claim_notice",
)


def duckdb_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _key(row: tuple) -> tuple:
    """Sort key that orders equal rows from both engines the same way.

    Decimals are normalised (0.50 and 0.5 sort together) and floats are rounded
    to 6 significant digits, so values equal within tolerance sort together.
    """
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        elif isinstance(v, Decimal):
            out.append((2, str(v.normalize())))
        else:
            out.append((2, str(v)))
    return tuple(out)


def same_value(a, b, rel: float, absolute: float = 0.0) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=absolute)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(str(a)) == Decimal(str(b))
    return a == b


def assert_same_rows(spark_rows: list[tuple], ref_rows: list[tuple], rel: float = 1e-9,
                     label: str = "", absolute: float = 0.0) -> None:
    assert len(spark_rows) == len(ref_rows), f"{label}: {len(spark_rows)} rows vs {len(ref_rows)}"
    left = sorted(spark_rows, key=_key)
    right = sorted(ref_rows, key=_key)
    for a, b in zip(left, right):
        ok = len(a) == len(b) and all(same_value(x, y, rel, absolute) for x, y in zip(a, b))
        assert ok, f"{label}: first difference\n spark: {a}\n ref:   {b}"
