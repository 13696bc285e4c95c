"""Properties: results do not depend on session decimal rules, partitioning or input order."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lifebook.operators import scan
from lifebook.plans import factor_table


def test_factors_ignore_the_decimal_precision_setting(spark, sf0001):
    base = factor_table.stages_from_landing(spark, sf0001).survivorship
    want = sorted(map(tuple, base.collect()))
    old = spark.conf.get("spark.sql.decimalOperations.allowPrecisionLoss")
    spark.conf.set("spark.sql.decimalOperations.allowPrecisionLoss", "false")
    try:
        strict = factor_table.stages_from_landing(spark, sf0001).survivorship
        assert sorted(map(tuple, strict.collect())) == want
    finally:
        spark.conf.set("spark.sql.decimalOperations.allowPrecisionLoss", old)


series = st.lists(
    st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(0, 6),
              st.integers(-300, 300).map(lambda v: Decimal(v) / 4)),
    min_size=1, max_size=60)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=series, parts=st.integers(1, 5))
def test_running_sum_any_input_and_partitioning(spark, rows, parts):
    start = date(2021, 1, 1)
    data = [(k, start + timedelta(days=d), a) for k, d, a in rows]
    df = spark.createDataFrame(data, "k string, d date, a decimal(16,4)").repartition(parts)
    got = sorted(tuple(r) for r in scan.running_sum(df, "k", "d", "a").select(
        "k", "seq", "d", "a", "running_amount").collect())
    want = []
    for key in {k for k, _, _ in data}:
        items = sorted((d, a) for k, d, a in data if k == key)
        run = Decimal(0)
        for i, (d, a) in enumerate(items, 1):
            run += a
            want.append((key, i, d, a, run))
    assert got == sorted(want)
