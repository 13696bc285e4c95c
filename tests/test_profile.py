"""Column profiles against a plain count over the collected rows."""

from __future__ import annotations

from decimal import Decimal

from lifebook.plans.profile import column_profile, landing_profile
from lifebook.sources.landing import LANDING_DDL, REGISTER_DDL, Landing


def by_hand(df) -> dict:
    rows, result = [tuple(r) for r in df.collect()], {}
    for name, column in zip(df.columns, zip(*rows)):
        known = [v for v in column if v is not None]
        blank = sum(isinstance(v, str) and not v.strip(" ") for v in known)
        ends = [f"{v:f}" if isinstance(v, Decimal) else str(v) for v in (min(known), max(known))] if known else [None, None]
        result[name.lower()] = (len(column), len(column) - len(known), blank, len(set(known)), *ends)
    return result


def test_every_landing_column(spark, odd):
    got = {}
    for table, column, *values in landing_profile(spark, odd).collect():
        got.setdefault(table, {})[column] = tuple(values)
    assert set(got) == set(LANDING_DDL | REGISTER_DDL)
    for table, columns in got.items():
        assert columns == by_hand(Landing(spark, odd).table(table)), table


def test_awkward_values(spark):
    long = "x" * 40
    rows = [(None, Decimal("0"), -3), ("", Decimal("12345.5"), 20), ("  ", Decimal("0"), 100), (long, None, None), (long + "y", None, None),
            ("\U0001F600", None, None), ("\uffee", None, None), ("\t", None, None), (" a", None, None), ("a", None, None)]
    df = spark.createDataFrame(rows, "Text string, amount decimal(20,8), `a.b` int")
    assert {r[0]: tuple(r)[1:] for r in column_profile(df).collect()} == {
        "text": (10, 1, 2, 9, "", "\U0001F600"), "amount": (10, 7, 0, 2, "0.00000000", "12345.50000000"), "a.b": (10, 7, 0, 3, "-3", "100")}
    empty = column_profile(df.limit(0)).collect()
    assert sorted(tuple(r) for r in empty) == [(c, 0, 0, 0, 0, None, None) for c in ("a.b", "amount", "text")]
