"""Hand-computed premiums, triangles and reserves, and the stored warehouse as a later session finds it."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lifebook.assumptions import Assumptions
from lifebook.plans import pricing
from lifebook.plans.movements import policy_movement_by_year
from lifebook.plans.reserving import chain_ladder, development_triangle
from lifebook.plans.warehouse_build import OBJECTS, build_warehouse, catalog_profile

SERIES = """age_buy int, sex string, ppp int, policy_year int, lx double, lx_d double, dx_d double, dx_ci double,
            db1 double, db2 double, db3 double, db4 double, db5 double, expense double"""


def test_premiums_of_a_three_year_series(spark):
    rows = [(40, "F", 2, 1, 1.0, 1.0, 0.05, 0.15, 1.0, 0.1, 0.0, 1.0, 1.0, 0.5),
            (40, "F", 2, 2, 0.9, 0.8, 0.12, 0.08, 1.0, 0.1, 0.0, 1.0, 1.0, 0.1),
            (40, "F", 2, 3, 0.7, 0.6, 0.42, 0.18, 1.0, 0.0, 0.2, 1.0, 0.0, 0.0)]
    found = pricing.premiums(pricing.discounted_flows(spark.createDataFrame(rows, SERIES), 0.25), 100).first()
    # A year discounts by 0.8.  Benefits: 0.215, 0.208 and 0.6 at the ends of the years, 0.12 at the start of the third.
    benefits = 0.8 * 0.215 + 0.64 * 0.208 + 0.512 * 0.6 + 0.64 * 0.12
    assert found["net_premium"] == pytest.approx(100 * benefits / (1 + 0.8 * 0.8))
    assert found["gross_premium"] == pytest.approx(100 * benefits / (0.5 + 0.8 * 0.8 * 0.9))
    assert found["waiver_premium"] == pytest.approx(100 * benefits / 1.64 - 100 * benefits / 1.72)
    unknown = spark.createDataFrame(rows, SERIES).withColumn("expense", F.lit(None).cast("double"))
    assert pricing.premiums(pricing.discounted_flows(unknown, 0.25), 100).first()["gross_premium"] is None


def test_factor_table_takes_any_sum_assured(spark, sf0001):
    ten, hundred = (pricing.gross_premium_table(spark, sf0001, Assumptions(sa=s)).where("age_buy = 30 AND ppp = 20 AND sex = 'M'").first()
                    for s in (10_000, 100_000))
    assert hundred["gross_premium"] == pytest.approx(10 * ten["gross_premium"])
    full = pricing.full_factor_table(spark, sf0001, Assumptions(sa=100_000))
    assert full.where("sa != 100000 OR db1 IS NULL OR db4 != 1").count() == 0


def test_chain_ladder_of_four_years(spark):
    """Made-up notices: corrections in amount and accident year, a repeat, and rows that must not count."""
    notices = [(1, 1, "2021-03-01", "2021-04-01", 100), (2, 1, "20210601", "2022-01-05", 50), (3, 1, "2021-12-31", "2024-02-01", 30),
               (4, 1, "2022-05-01", "2022-06-01", 200), (4, 2, "2022-05-01", "2023-06-01", 300), (5, 1, "2023-01-01", "2023-02-01", 120),
               (6, 1, "2024-01-01", "2024-02-01", 80), (7, 1, "2023-02-01", "2023-03-01", 10), (7, 2, "2022-12-30", "2024-03-01", 10),
               (8, 1, "2022-01-01", None, 999), (9, 1, "2022-13-01", "2022-02-01", 999), (10, 1, "2022-03-01", "2022-02-01", 999),
               (11, 1, "2024-01-01", "2025-01-01", 999), (12, 1, "2024-05-01", "2024-06-01", None), (1, 1, "2021-03-01", "2021-04-01", 100)]
    rows = [(a, b, "P", c, d, None if e is None else Decimal(e)) for a, b, c, d, e in notices]
    schema = "claim_id long, notice_no int, pol_no string, accident_date string, report_date string, claim_mnt decimal(16,4)"
    for order in (rows, rows[::-1]):
        triangle = development_triangle(spark.createDataFrame(order, schema))
        cells = {(r["accident_year"], r["delay"]): (r["claims"], float(r["incurred"])) for r in triangle.collect()}
        assert cells == {(2021, 0): (1, 100), (2021, 1): (2, 150), (2021, 2): (2, 150), (2021, 3): (3, 180),
                         (2022, 0): (1, 200), (2022, 1): (1, 300), (2022, 2): (2, 310),
                         (2023, 0): (2, 130), (2023, 1): (1, 120), (2024, 0): (2, 80)}
    first, second, third = (150 + 300 + 120) / (100 + 200 + 130), (150 + 310) / (150 + 300), 180 / 150
    ultimate = {2021: 180, 2022: 310 * third, 2023: 120 * second * third, 2024: 80 * first * second * third}
    for r in chain_ladder(triangle).collect():
        assert r["ultimate"] == pytest.approx(ultimate[r["accident_year"]])
        assert r["ibnr"] == pytest.approx(r["ultimate"] - float(r["reported"]))
    assert development_triangle(spark.createDataFrame([], schema)).count() == 0


def test_movement_balances_have_no_gaps(spark, sf001):
    rows = sorted(policy_movement_by_year(spark, sf001).collect())
    for before, after in zip(rows, rows[1:]):
        if before["insur_code"] == after["insur_code"]:
            assert after["year"] == before["year"] + 1 and after["opening"] == before["closing"]
    assert all(r["closing"] == r["opening"] + r["sold"] - r["surrendered"] - r["died"] for r in rows)
    assert all(r["opening"] == 0 for r in rows if r["year"] == min(x["year"] for x in rows if x["insur_code"] == r["insur_code"]))


def test_a_later_session_finds_the_warehouse(spark, sf0001, tmp_path):
    for sum_assured in (10_000, 20_000):  # the second run replaces the first
        build_warehouse(spark, sf0001, "built_dw", str(tmp_path), Assumptions(sa=sum_assured))
    later = spark.newSession()
    found = {r["object_name"]: tuple(r)[1:] for r in catalog_profile(later, "built_dw").collect()}
    assert found == dict(zip(OBJECTS, [(n, 19_338, 0) for n in (10, 12, 15, 16, 17, 33)]))
    assert [r["sa"] for r in later.table("built_dw.prem_src0").select("sa").distinct().collect()] == [20_000]
    assert later.table("built_dw.prem_src").columns[24:27] == ["ppp_", "bpp_", "expense"]
