"""Each job against the DuckDB reference SQL stored beside it."""

from __future__ import annotations

import importlib
from pathlib import Path

import pytest

import lifebook.plans
from tests.compare import assert_same_rows, duckdb_rows

PLANS = Path(lifebook.plans.__file__).parent
MODULES = ("factor_table", "book", "claims", "clients", "policies", "pricing", "validation",
           "landing", "modeling", "movements", "reserving")
# Floating-point results are accepted within this relative error.
REL = 1e-9
# Differences of large sums that may cancel to 0, with the absolute error accepted there (in yuan).
CANCELLING = {"policy_value_reserve": 1e-6, "in_force_reserve_by_product": 1e-3}


def job(name: str):
    for m in MODULES:
        mod = importlib.import_module(f"lifebook.plans.{m}")
        fn = getattr(mod, name, None)
        if callable(fn):
            return fn
    return None


CASES = sorted(p.stem for p in PLANS.glob("*.sql") if job(p.stem) is not None)


@pytest.mark.parametrize("name", CASES)
def test_matches_reference(spark, sf001, name):
    sql = (PLANS / f"{name}.sql").read_text()
    cols, ref = duckdb_rows(sql, sf001)
    df = job(name)(spark, sf001)
    assert df.columns == cols, f"{name}: columns {df.columns} vs {cols}"
    got = [tuple(r) for r in df.collect()]
    assert_same_rows(got, ref, REL, name, CANCELLING.get(name, 0.0))


ODD_CASES = [c for c in CASES if c not in ("policy_book_projection", "book_projection_restart",
                                          "policy_book_healthy_lives")]


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_reference_on_odd_rows(spark, odd, name):
    sql = (PLANS / f"{name}.sql").read_text()
    cols, ref = duckdb_rows(sql, odd)
    got = [tuple(r) for r in job(name)(spark, odd).collect()]
    assert_same_rows(got, ref, REL, name, CANCELLING.get(name, 0.0))
