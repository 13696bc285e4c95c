"""Grid, rates and survivorship: stated sizes, hand-derived values and edge cases."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.errors import PySparkException

from lifebook.assumptions import Product
from lifebook.operators import grid as G
from lifebook.operators import rates as R
from lifebook.operators import recurrence as REC
from lifebook.plans import factor_table as FT

D = Decimal
MP = ["age_buy", "sex", "ppp"]


def test_grid_sizes_follow_the_product_rules(spark):
    grid = G.projection_grid(spark)
    assert grid.count() == 19338 == Product().grid_row_count()
    assert grid.select(*MP).distinct().count() == 274 == Product().model_point_count()
    per_term = {r.ppp: (r.points, r.rows, r.paying) for r in grid.withColumn(
        "paying", F.when(F.col("policy_year") <= F.col("ppp"), 1).otherwise(0)).groupBy("ppp").agg(
        F.countDistinct("age_buy", "sex").alias("points"), F.count("*").alias("rows"),
        F.sum("paying").alias("paying")).collect()}
    assert per_term == {10: (86, 5762, 860), 15: (76, 5282, 1140), 20: (66, 4752, 1320),
                        30: (46, 3542, 1380)}
    top = {r.ppp: r.m for r in grid.groupBy("ppp").agg(F.max("age_buy").alias("m")).collect()}
    assert top == {10: 60, 15: 55, 20: 50, 30: 40}


def test_spot_check_model_point(spark, sf0001):
    rows = FT.model_point_spot_check(spark, sf0001).orderBy("policy_year").collect()
    assert len(rows) == 88
    assert [r.age for r in rows] == list(range(18, 106))
    assert [r.ppp_ for r in rows] == [1] * 20 + [0] * 68
    assert all(r.bpp_ == 1 for r in rows)
    assert [r.lx for r in rows[:4]] == [D("1.000000000000"), D("0.999688670000"),
                                        D("0.999373088281"), D("0.999051959726")]


def test_lx_never_rises_and_ignores_the_term(spark, sf0001):
    f = FT.premium_factor_table(spark, sf0001)
    rises = f.alias("a").join(f.alias("b"), [F.col("a.age_buy") == F.col("b.age_buy"),
                                             F.col("a.sex") == F.col("b.sex"),
                                             F.col("a.ppp") == F.col("b.ppp"),
                                             F.col("b.policy_year") == F.col("a.policy_year") + 1])
    assert rises.where(F.col("b.lx") > F.col("a.lx")).count() == 0
    by_term = f.groupBy("age_buy", "sex", "policy_year").agg(F.countDistinct("lx").alias("n"))
    assert by_term.where("n > 1").count() == 0


def _decrement_rows(spark):
    """Three made-up years ending at the last rate age (values chosen by hand)."""
    return spark.createDataFrame(
        [(1, 103, D("0.1"), D("0.5"), D("0.15")), (2, 104, D("0.2"), D("0.25"), D("0.1")),
         (3, 105, D("1"), D("0.4"), D("0.3"))],
        "policy_year int, age int, qx decimal(17,12), kx decimal(17,12), qx_ci decimal(17,12)",
    ).withColumns({"age_buy": F.lit(103), "sex": F.lit("M"), "ppp": F.lit(10), "bpp_": F.lit(1)})


def test_decrement_golden(spark):
    net = R.net_mortality_rate(_decrement_rows(spark))
    lx = REC.in_force_survivorship(net, MP).orderBy("policy_year").collect()
    assert [r.qx_d for r in lx] == [D("0.05"), D("0.15"), D("0.7")]
    assert [r.lx for r in lx] == [D("1"), D("0.9"), D("0.72")]
    hl = REC.healthy_lives_projection(net, MP).orderBy("policy_year").collect()
    assert [r.lx_d for r in hl] == [D("1"), D("0.8"), D("0.6")]
    assert [r.dx_d for r in hl] == [D("0.05"), D("0.12"), D("0.42")]
    assert [r.dx_ci for r in hl] == [D("0.15"), D("0.08"), D("0.18")]
    assert sum(r.dx_d + r.dx_ci for r in hl) == D("1")


def test_healthy_exits_sum_to_one(spark, sf0001):
    h = FT.healthy_lives_table(spark, sf0001)
    sums = h.groupBy(*MP).agg(F.sum(F.col("dx_d") + F.col("dx_ci")).alias("s"))
    worst = sums.agg(F.max(F.abs(F.col("s") - 1)).alias("e")).first().e
    assert worst < D("1e-9")


def _series(spark, years, rate):
    rows = [(y, r) for y, r in zip(years, rate)]
    return spark.createDataFrame(rows, "policy_year int, qx decimal(17,12)").withColumns(
        {"age_buy": F.lit(18), "sex": F.lit("F"), "ppp": F.lit(10)})


def test_fold_rejects_missing_or_repeated_years(spark):
    for years in ([1, 2, 4], [1, 2, 2, 3], [2, 3]):
        df = _series(spark, years, [D("0.1")] * len(years))
        with pytest.raises(PySparkException):
            REC.in_force_survivorship(df, MP).collect()


def test_fold_edges(spark):
    one = REC.in_force_survivorship(_series(spark, [1], [D("0.3")]), MP).collect()
    assert [r.lx for r in one] == [D("1")]
    dead = REC.in_force_survivorship(_series(spark, [1, 2, 3, 4], [D("0.5"), D("1"), D("0.1"),
                                                                   D("0.1")]), MP)
    assert [r.lx for r in dead.orderBy("policy_year").collect()] == [D("1"), D("0.5"), D("0"), D("0")]
    gap = REC.in_force_survivorship(_series(spark, [1, 2, 3], [D("0.5"), None, D("0.1")]), MP)
    assert [r.lx for r in gap.orderBy("policy_year").collect()] == [D("1"), D("0.5"), None]


def _rate_rows(spark, sex, age, policy_year=1, bpp=10):
    """One grid row with made-up rate-table values attached."""
    return spark.createDataFrame(
        [(18, sex, 10, bpp, policy_year, age, D("0.01"), D("0.02"), D("0.3"), D("0.4"),
          D("0.005"), D("0.006"))],
        "age_buy int, sex string, ppp int, bpp int, policy_year int, age int, cl1 decimal(10,8), "
        "cl2 decimal(10,8), k_male decimal(10,8), k_female decimal(10,8), male decimal(10,8), "
        "female decimal(10,8)")


def test_sex_other_than_m_takes_female_rates(spark):
    for sex, expected in (("M", D("0.01")), ("m", D("0.02")), (None, D("0.02")), ("F", D("0.02"))):
        r = R.decrement_rates(R.period_flags(_rate_rows(spark, sex, 30))).first()
        assert r.qx == expected


def test_beyond_last_rate_age_and_multiplier(spark):
    r = R.decrement_rates(R.period_flags(_rate_rows(spark, "M", 106))).first()
    assert (r.qx, r.kx, r.qx_ci) == (D("0"), D("0"), D("0.005"))
    half = R.decrement_rates(R.period_flags(_rate_rows(spark, "M", 30)), multiplier=D("0.5")).first()
    assert (half.qx, half.kx, half.qx_ci) == (D("0.005"), D("0.3"), D("0.005"))
    after = R.decrement_rates(R.period_flags(_rate_rows(spark, "M", 30, policy_year=11, bpp=10))).first()
    assert (after.qx, after.kx, after.qx_ci, after.qx_d, after.ppp_) == (0, 0, 0, 0, 0)


def test_eligibility_bounds(spark):
    p = Product()
    df = spark.createDataFrame([(10, 60), (10, 61), (None, 30), (15, None), (25, 30), (30, 17)],
                               "ppp int, age_buy int")
    got = [r.e for r in df.select(p.eligible(F.col("ppp"), F.col("age_buy")).alias("e")).collect()]
    assert got == [True, False, False, False, False, False]
    old = spark.createDataFrame([(106,), (105,)], "age_buy int")
    assert G.policy_year_expansion(old).count() == 1


def test_rate_table_problems(spark):
    mort = spark.createDataFrame(
        [(a, D("0.01"), D("0.01"), D("0.5"), D("0.5"), D("0.5"), D("0.5")) for a in range(106) if a != 40]
        + [(50, D("0.01"), D("0.01"), D("0.5"), D("0.5"), D("0.5"), D("0.5")),
           (200, None, None, None, None, None, None)],
        "age int, cl1 decimal(10,8), cl2 decimal(10,8), cl3 decimal(10,8), cl4 decimal(10,8), "
        "cl5 decimal(10,8), cl6 decimal(10,8)")
    ill = spark.createDataFrame(
        [(a, D("0.001"), D("0.001") if a != 7 else None, D("0.2"), D("0.2") if a != 8 else D("1.5"))
         for a in range(106)],
        "age int, male decimal(10,8), female decimal(10,8), k_male decimal(10,8), k_female decimal(10,8)")
    got = {tuple(r) for r in R.rate_table_problems(mort, ill).collect()}
    assert got == {("mort_10_13", 40, "missing"), ("mort_10_13", 50, "repeated"),
                   ("dd_table", 7, "null_rate"), ("dd_table", 8, "out_of_range")}
    with pytest.raises(R.RateTableError):
        R.require_sound_rate_tables(mort, ill)


def test_stage_counts_expose_a_missing_age(spark, tmp_path, sf0001):
    mort = spark.read.parquet(f"{sf0001}/mort_10_13.parquet").where("age <> 60")
    for t in ("dd_table",):
        spark.read.parquet(f"{sf0001}/{t}.parquet").write.parquet(str(tmp_path / f"{t}.parquet"))
    mort.write.parquet(str(tmp_path / "mort_10_13.parquet"))
    counts = {r.stage: r.row_count for r in FT.stage_row_counts(spark, str(tmp_path)).collect()
              if r.stage != "survivorship"}
    assert counts["grid"] == 19338 and counts["rates"] < 19338
    with pytest.raises(R.RateTableError):
        FT.premium_factor_table(spark, str(tmp_path))
