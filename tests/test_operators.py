"""Operators checked against brute-force Python on small made-up rows.

Inputs include a hot key holding most rows, many rows on one day, exact ties
and large groups of identical rows, which exercise the skew-splitting paths.
"""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from lifebook.functions import dates as Dt
from lifebook.functions import text
from lifebook.operators import recurrence as REC
from lifebook.operators import scan
from lifebook.operators.graph import min_label_components
from lifebook.plans.modeling import stratified_sample


def _claim_rows(seed: int = 7):
    """Made-up claim series: one hot policy with many rows and ties, plus small ones."""
    rng = random.Random(seed)
    rows = []
    start = date(2020, 1, 1)
    for i in range(400):
        d = start + timedelta(days=rng.randrange(30))
        amt = Decimal(rng.choice([-50, 0, 10, 10, 25, 300, 1234])) + Decimal("0.0001") * rng.randrange(3)
        rows.append(("HOT", d, amt))
    for p in range(30):
        for _ in range(rng.randrange(1, 6)):
            rows.append((f"P{p}", start + timedelta(days=rng.randrange(900)),
                         Decimal(rng.randrange(-100, 5000))))
    rows += [("TIE", start, Decimal("5"))] * 70
    return rows


def _brute(rows, seed=None):
    by = defaultdict(list)
    for k, d, a in rows:
        by[k].append((d, a))
    out = []
    for k, items in by.items():
        items.sort()
        run, s = Decimal(0), None
        for i, (d, a) in enumerate(items, 1):
            run += a
            s = (float(a) if seed is None else seed) if i == 1 else (s + float(a)) / 2
            out.append((k, i, d, a, run, s))
    return out


def test_running_sum_matches_brute_force(spark):
    rows = _claim_rows()
    df = spark.createDataFrame(rows, "pol_no string, claim_date date, claim_mnt decimal(16,4)")
    out = scan.running_sum(df, "pol_no", "claim_date", "claim_mnt")
    got = sorted(tuple(r) for r in out.select("pol_no", "seq", "claim_date", "claim_mnt",
                                              "running_amount").collect())
    want = sorted((k, i, d, a, run) for k, i, d, a, run, _ in _brute(rows))
    assert got == want


def test_halving_smoothing_matches_sequential_fold(spark):
    rows = _claim_rows(11)
    df = spark.createDataFrame(rows, "pol_no string, claim_date date, claim_mnt decimal(16,4)")
    for seed in (None, 8.0):
        seed_col = None if seed is None else F.lit(seed)
        got = {(r.pol_no, r.seq): r.smoothed for r in
               scan.halving_smoothing(df, "pol_no", "claim_date", "claim_mnt", seed=seed_col).collect()}
        want = {(k, i): s for k, i, _, _, _, s in _brute(rows, seed)}
        assert got.keys() == want.keys()
        for key, w in want.items():
            assert abs(got[key] - w) <= 1e-12 * abs(w), key


def test_a_large_amount_fades_exactly_over_many_rows(spark):
    amounts = [5, 100_000] + [0] * 1_200
    rows = [("a", date(2020, 1, 1) + timedelta(days=i), Decimal(v)) for i, v in enumerate(amounts)]
    same_day = [("b", date(2020, 1, 1), Decimal(v).scaleb(-4)) for v in range(-300, 1)]  # distinct amounts on one day
    rows += same_day + [("b", date(2020, 1, 2), Decimal(0))] * 40
    df = spark.createDataFrame(rows, "k string, d date, v decimal(16,4)")
    got = {(r.k, r.seq): r.smoothed for r in scan.halving_smoothing(df, "k", "d", "v").collect()}
    want = {(k, i): s for k, i, _, _, _, s in _brute(rows)}
    assert got.keys() == want.keys()
    for key, w in want.items():
        # Below 1e-300 doubles lose digits themselves.
        assert abs(got[key] - w) <= (1e-12 * abs(w) if abs(w) > 1e-300 else 1e-312), key


def test_stated_smoothing_examples(spark):
    rows = [("a", 1, 3.0, 4.0), ("a", 2, 5.0, 0.0), ("b", 1, 7.0, 8.0), ("b", 2, 9.0, 1.0),
            ("b", 3, 11.0, 2.0)]
    df = spark.createDataFrame(rows, "k string, t int, v double, seed double")
    got = {(r.k, r.t): r.smoothed for r in REC.seeded_smoothing(df, ["k"], "t", "v", "seed").collect()}
    assert got == {("a", 1): 4.0, ("a", 2): 4.5, ("b", 1): 8.0, ("b", 2): 8.5, ("b", 3): 9.75}
    one = spark.createDataFrame([("b", date(2020, 1, d), Decimal(v)) for d, v in ((1, 7), (2, 9), (3, 11))],
                                "k string, d date, v decimal(16,4)")
    got2 = [r.smoothed for r in scan.halving_smoothing(one, "k", "d", "v", seed=F.lit(8.0))
            .orderBy("seq").collect()]
    assert got2 == [8.0, 8.5, 9.75]


def test_replicate_splits_large_counts_into_blocks(spark):
    df = spark.createDataFrame([("x", 10), ("y", 1), ("z", 3)], "k string, n long")
    out = scan.replicate(df, "n", "i", block=4)
    got = sorted((r.k, r.i) for r in out.collect())
    assert got == sorted([("x", i) for i in range(1, 11)] + [("y", 1)] + [("z", i) for i in range(1, 4)])


def test_dates_accept_only_listed_layouts(spark):
    vals = ["2020-02-29", "2021-02-29", "20200229", "2020/02/29 10:11", "2020-02-29 23:59:59",
            "2020-02-29 24:00:00", "0000-00-00 00:00:00", "2020-2-9", " 2020-02-29", None, ""]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r.d for r in df.select(Dt.parse_date("s", Dt.PURCHASE_TIME_FORMATS).alias("d")).collect()]
    feb = date(2020, 2, 29)
    assert got == [None, None, feb, feb, feb, None, None, None, None, None, None]
    got = [r.d for r in df.select(Dt.claim_date("s").alias("d")).collect()]
    assert got == [feb, None, feb, None, feb, None, None, None, None, None, None]


def test_anniversaries_move_29_february_to_28(spark):
    df = spark.createDataFrame(
        [(date(2020, 2, 29), date(2021, 2, 27)), (date(2020, 2, 29), date(2021, 2, 28)),
         (date(2020, 2, 29), date(2024, 2, 28)), (date(2019, 3, 1), date(2020, 2, 29)),
         (date(2019, 3, 1), date(2019, 3, 1))], "s date, e date")
    got = [r.y for r in df.select(Dt.policy_year_on(F.col("s"), F.col("e")).alias("y")).collect()]
    assert got == [1, 2, 4, 1, 1]


def test_claim_item_folding(spark):
    items = ["Hospitalization", "hospitalization ", "住院 医疗", "住院医疗", "ＩＣＵ住院津贴",
             "icu住院津贴：自由文本说明", None]
    df = spark.createDataFrame([(v,) for v in items], "s string")
    key = text.fold_key(text.nfkc(text.item_prefix("s")))
    got = [r.k for r in df.select(key.alias("k")).collect()]
    assert got == ["hospitalization", "hospitalization", "住院医疗", "住院医疗", "icu住院津贴",
                   "icu住院津贴", None]


def test_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = [f"C{i:03d}" for i in range(120)]
    edges = [(n, f"v{rng.randrange(60)}") for n in nodes if rng.random() < 0.7]
    edges += [(n, "shared") for n in nodes[:40:3]]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for n, v in edges:
        if v in first:
            a, b = find(n), find(first[v])
            parent[max(a, b)] = min(a, b)
        else:
            first[v] = n
    want = {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}
    ndf = spark.createDataFrame([(n,) for n in nodes], "node string")
    edf = spark.createDataFrame(edges, "node string, value string")
    got = {r.node: r.label for r in min_label_components(ndf, edf).collect()}
    assert got == want


def test_stratified_sample_takes_exact_stratum_sizes(spark):
    rows = [(f"P{i:05d}", 10 if i % 3 else 20) for i in range(3000)] + [(f"Q{i}", 30) for i in range(5)]
    df = spark.createDataFrame(rows, "pol_no string, ppp int")
    a = stratified_sample(df, "ppp", "pol_no", 0.1, seed=1, buckets=64)
    sizes = {r.ppp: r["count"] for r in a.groupBy("ppp").count().collect()}
    assert sizes == {10: 200, 20: 100, 30: 1}
    b = stratified_sample(df, "ppp", "pol_no", 0.1, seed=1, buckets=64)
    assert sorted(r.pol_no for r in a.collect()) == sorted(r.pol_no for r in b.collect())
    assert a.select("pol_no").distinct().count() == a.count()


def test_hot_policy_is_spread_over_partitions(spark):
    """A made-up policy holding most claims is scanned by many tasks, not one."""
    start = date(2020, 1, 1)
    rows = [("HOT", start + timedelta(days=i % 200), Decimal(i % 7)) for i in range(4000)]
    rows += [(f"P{i}", start, Decimal(1)) for i in range(50)]
    df = spark.createDataFrame(rows, "pol_no string, claim_date date, claim_mnt decimal(16,4)")
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    old = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        out = scan.running_sum(df, "pol_no", "claim_date", "claim_mnt").withColumn(
            "pid", F.spark_partition_id()).where("pol_no = 'HOT'").cache()
        assert out.select("pid").distinct().count() > 1
        assert out.agg(F.max("seq")).first()[0] == 4000
        out.unpersist()
    finally:
        spark.conf.set(key, old)
