"""Caller extension points: scalar UDF and window aggregate."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lifebook.functions.udfs import halving_of_frame, register_scalar, register_window_aggregate
from lifebook.operators.recurrence import seeded_smoothing
from lifebook.plans.claims import claim_cost_trend


def test_scalar_udf_keeps_nulls(spark):
    register_scalar(spark, "tag_name", lambda s: s + "_x", T.StringType())
    df = spark.createDataFrame([("a",), (None,), ("王",)], "name string")
    df.createOrReplaceTempView("names_for_udf")
    got = [r.t for r in spark.sql("SELECT tag_name(name) AS t FROM names_for_udf").collect()]
    assert sorted(got, key=str) == sorted(["a_x", None, "王_x"], key=str)


def test_window_aggregate_agrees_with_fold(spark):
    agg = register_window_aggregate(spark, "halving", halving_of_frame, T.DoubleType())
    rows = [("k", 1, 6.0, 1.0), ("k", 2, 23.0, None), ("k", 3, 8.0, None), ("k", 4, 4.0, None),
            ("k", 5, 10.0, None), ("j", 1, 23.0, 1.0), ("j", 2, 14.0, None), ("j", 3, 17.0, None),
            ("j", 4, 20.0, None)]
    df = spark.createDataFrame(rows, "c1 string, c2 int, c3 double, c4 double")
    w = Window.partitionBy("c1").orderBy("c2").rowsBetween(Window.unboundedPreceding, 0)
    by_udf = {(r.c1, r.c2): r.s for r in df.select("c1", "c2", agg("c3", "c4").over(w).alias("s")).collect()}
    by_fold = {(r.c1, r.c2): r.smoothed for r in seeded_smoothing(df, ["c1"], "c2", "c3", "c4").collect()}
    assert by_udf == by_fold
    assert [by_fold[("k", i)] for i in range(1, 6)] == [1.0, 12.0, 10.0, 7.0, 8.5]
    assert [by_fold[("j", i)] for i in range(1, 5)] == [1.0, 7.5, 12.25, 16.125]


def largest_cost(months: pd.Series, costs: pd.Series) -> float:
    return costs.max()


def test_cost_trend_takes_a_measure_of_the_caller(spark, sf001):
    rows = {(r["insur_code"], r["month"]): r for r in claim_cost_trend(spark, sf001, largest_cost, months=3).collect()}
    for (code, month), r in rows.items():
        recent = [x["cost"] for (c, m), x in rows.items() if c == code and 0 <= (month.year - m.year) * 12 + month.month - m.month < 3]
        assert r["trend"] == max(recent) and r["months_used"] == len(recent)
