"""End-to-end job behaviour: sinks, reruns, restarts and laws stated for the results."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lifebook.plans import book, claims, clients, factor_table, modeling, policies, validation
from lifebook.operators.graph import connected_components
from lifebook.sources import delimited
from lifebook.sources.landing import landing_schema
from lifebook.sources.warehouse import Warehouse, current_version, publish_version


def test_in_force_year_one_equals_policies(spark, sf001):
    rows = book.in_force_by_sex_year(spark, sf001).collect()
    for r in rows:
        assert r.expected_in_force <= r.policies
        if r.policy_year == 1:
            assert r.expected_in_force == Decimal(r.policies)
    counts = book.model_point_policy_counts(spark, sf001)
    eligible = book.policy_model_point_map(spark, sf001).where("eligible").count()
    assert counts.count() == 274
    assert counts.agg(F.sum("policies")).first()[0] == eligible


@pytest.mark.parametrize("project", [book.book_projection, book.book_healthy_lives])
def test_projection_keeps_model_points_together_in_equal_tasks(spark, sf0001, tmp_path, project):
    for table in ("mort_10_13", "dd_table"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").write.parquet(str(tmp_path / f"{table}.parquet"))
    # A made-up book: 4,000 policies over four issue ages in turn, all of one owner.
    rows = [(f"P{i}", "C1", 20, 30 + i % 4, None, None, "A", 1, None) for i in range(4000)]
    spark.createDataFrame(rows, landing_schema("policy_benefit")).write.parquet(str(tmp_path / "policy_benefit.parquet"))
    owner = [("C1", None, None, None, "M", None, None, None, None, None)]
    spark.createDataFrame(owner, landing_schema("policy_client")).write.parquet(str(tmp_path / "policy_client.parquet"))
    placed = project(spark, str(tmp_path)).select("pol_no", F.spark_partition_id().alias("task"),
                                                  F.monotonically_increasing_id().alias("at"))
    series = placed.groupBy("task", "pol_no").agg(F.min("at").alias("at"), F.count("*").alias("years")).collect()
    assert len(series) == 4000
    tasks = {}
    for r in sorted(series, key=lambda r: r["at"]):
        tasks.setdefault(r.task, []).append(r.years)  # the issue age decides the number of years
    assert len(tasks) >= 4 * spark.sparkContext.defaultParallelism
    assert max(map(len, tasks.values())) < 3 * 4000 / len(tasks)
    assert all(sum(a != b for a, b in zip(x, x[1:])) < 4 for x in tasks.values())


def test_restart_redoes_only_unfinished_parts(spark, sf0001, tmp_path):
    root = str(tmp_path / "proj")
    first = book.write_projection_in_parts(spark, sf0001, root, parts=6, max_parts=2)
    assert first.select("pol_no").distinct().count() > 0
    done = book.write_projection_in_parts(spark, sf0001, root, parts=3)  # the staged number of parts holds
    clean = book.book_projection(spark, sf0001)
    assert done.count() == clean.count()
    assert done.exceptAll(clean).count() == 0 and clean.exceptAll(done).count() == 0
    again = book.write_projection_in_parts(spark, sf0001, root, parts=6)
    assert again.count() == clean.count()


def test_create_if_absent_keeps_stored_rows(spark, sf0001, tmp_path):
    wh = str(tmp_path / "wh")
    first = factor_table.factor_table_create_if_absent(spark, sf0001, table="t1", database="db_keep",
                                                       warehouse=wh)
    n = first.count()
    spark.sql("INSERT INTO db_keep.t1 SELECT * FROM db_keep.t1 LIMIT 0")
    second = factor_table.factor_table_create_if_absent(spark, sf0001, table="t1", database="db_keep",
                                                        warehouse=wh)
    assert second.count() == n == 19338


def test_tsv_round_trip_keeps_awkward_text(spark, tmp_path):
    # Made-up client rows with tabs, newlines, quotes, spaces, empty text and Chinese names.
    rows = [("C1", "a\tb", None, "", " M ", "2000-01-01", "省", " 市 ", None, 1),
            ("C1", "a\tb", None, "", " M ", "2000-01-01", "省", " 市 ", None, 1),
            ("C2", 'say "hi"\nbye', "X", "  ", "f", None, "", "c", "d", None)]
    schema = landing_schema("policy_client")
    df = spark.createDataFrame(rows, schema)
    back = clients.tsv_roundtrip(df, str(tmp_path / "tsv"), schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_factor_export_reads_back_exactly(spark, sf0001):
    back = factor_table.factor_table_tsv_export(spark, sf0001)
    table = factor_table.stages_from_landing(spark, sf0001).survivorship
    assert back.schema.simpleString() == table.schema.simpleString()
    assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0
    files = [f for f in os.listdir(back.inputFiles()[0].rsplit("/", 1)[0].replace("file:", ""))
             if f.endswith(".csv")]
    assert files


def test_csv_extract_keeps_empty_and_spaced_names(spark, tmp_path):
    # Made-up extract rows: empty, spaced and null names.
    df = spark.createDataFrame([("C1", ""), ("C2", " 王 "), ("C3", None), ("C4", 'a,"b"')],
                               "user_id string, name string")
    path = str(tmp_path / "user.csv")
    delimited.write_csv_with_header(df, path)
    back = clients.read_client_extract(spark, path)
    assert back.schema.simpleString() == "struct<user_id:string,name:string>"
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_status_merge_is_idempotent(spark, sf0001, tmp_path):
    wh = str(tmp_path / "wh")
    once = policies.policy_status_upsert(spark, sf0001, warehouse=wh)
    rows = sorted(map(tuple, once.collect()), key=str)
    from lifebook.sources.landing import Landing
    twice = policies.merge_into_status_table(spark, f"{wh}/policy_status",
                                             Landing(spark, sf0001).policy_surrender)
    assert sorted(map(tuple, twice.collect()), key=str) == rows


def test_a_failed_merge_leaves_the_status_table(spark, sf0001, tmp_path):
    wh = str(tmp_path / "wh")
    rows = sorted(map(tuple, policies.policy_status_upsert(spark, sf0001, warehouse=wh).collect()), key=str)
    failing = spark.read.parquet(f"{sf0001}/policy_surrender.parquet").withColumn(
        "elapse_date", F.when(F.col("pol_no").isNotNull(), F.raise_error(F.lit("stopped"))).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        policies.merge_into_status_table(spark, f"{wh}/policy_status", failing)
    assert sorted(map(tuple, current_version(spark, f"{wh}/policy_status").collect()), key=str) == rows


def test_only_the_newest_version_is_read(spark, tmp_path):
    table = str(tmp_path / "t")
    old = publish_version(spark.range(3), table)
    publish_version(spark.range(5), table)
    now = current_version(spark, table)
    assert now.count() == 5
    assert not set(now.inputFiles()) & set(old.inputFiles())


def test_validation_tags_repeats_and_counts_reasons(spark, sf001, tmp_path):
    wh = str(tmp_path / "wh")
    tagged = validation.claim_validation(spark, sf001, warehouse=wh)
    raw = spark.read.parquet(f"{sf001}/claim_info.parquet")
    assert tagged.count() == raw.count()
    repeats = tagged.where("reason = 'repeat'").count()
    assert repeats == raw.count() - raw.distinct().count()
    counts = {r.reason: r.rows for r in spark.read.parquet(f"{wh}/claims_reason_counts").collect()}
    assert sum(counts.values()) == raw.count()
    assert validation.clean_rows(spark, "claims", wh).count() == counts[None]
    assert validation.quarantined_rows(spark, "claims", wh).count() == raw.count() - counts[None]


def test_client_dimension_ignores_case_space_and_order(spark, sf001):
    dim = clients.client_dimension_clean(spark, sf001)
    assert dim.count() == dim.select("user_id").distinct().count()
    assert dim.where(~F.col("sex").isin("M", "F")).count() == 0


def test_approximations_within_stated_bounds(spark, sf001):
    c = spark.read.parquet(f"{sf001}/claim_info.parquet")
    exact = {r.insur_code: r.n for r in c.groupBy("insur_code").agg(
        F.countDistinct("user_id").alias("n")).collect()}
    for r in claims.distinct_claimants_approx(spark, sf001).collect():
        assert abs(r.claimants - exact[r.insur_code]) <= 0.02 * max(exact[r.insur_code], 1)
    pos = c.distinct().where("claim_mnt > 0 and insur_code is not null")
    for r in claims.claim_amount_quantiles_approx(spark, sf001).collect():
        amounts = sorted(float(x.claim_mnt) for x in pos.where(F.col("insur_code") == r.insur_code)
                         .select("claim_mnt").collect())
        n = len(amounts)
        for p, q in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(1 for a in amounts if a < q)
            at_or_below = sum(1 for a in amounts if a <= q)
            assert below <= (p + 0.01) * n and at_or_below >= (p - 0.01) * n


def test_surrender_score_ranks_holdout(spark, sf001):
    scores = modeling.surrender_propensity(spark, sf001)
    feats = modeling.surrender_features(spark, sf001).select("pol_no", "label", "holdout")
    rows = scores.join(feats, "pol_no").where("holdout").select("score", "label").collect()
    pos = [r.score for r in rows if r.label == 1]
    neg = [r.score for r in rows if r.label == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    auc = wins / (len(pos) * len(neg))
    assert 0.0 <= min(r.score for r in rows) and max(r.score for r in rows) <= 1.0
    assert auc >= 0.6, auc


def test_persistency_never_rises_within_a_cohort(spark, sf001):
    rows = policies.persistency_by_cohort(spark, sf001).orderBy("cohort", "duration").collect()
    previous = {}
    for r in rows:
        assert r.persisting <= r.exposed
        if r.cohort in previous:
            assert r.persisting <= previous[r.cohort]
        previous[r.cohort] = r.persisting


@pytest.mark.parametrize("fraction", [0.01, 0.05])
def test_policy_sample_sizes(spark, sf001, fraction):
    pmap = book.policy_model_point_map(spark, sf001).where("eligible")
    want = {r.ppp: int(r["count"] * fraction + 0.5) for r in pmap.groupBy("ppp").count().collect()}
    got = modeling.stratified_policy_sample(spark, sf001, fraction=fraction, seed=5)
    sizes = {r.ppp: r["count"] for r in got.groupBy("ppp").count().collect()}
    assert sizes == {k: v for k, v in want.items() if v > 0}


def test_landing_rerun_replaces_rows_and_keeps_types(spark, sf0001, tmp_path):
    from lifebook.plans.landing import landing_snapshot_import
    from lifebook.sources.snapshot import declare_factor_table

    wh = str(tmp_path / "wh")
    first = {r.table_name: r.row_count for r in landing_snapshot_import(
        spark, sf0001, database="land_rerun", warehouse=wh).collect()}
    second = {r.table_name: r.row_count for r in landing_snapshot_import(
        spark, sf0001, database="land_rerun", warehouse=wh).collect()}
    assert first == second
    assert second["claim_info"] == spark.read.parquet(f"{sf0001}/claim_info.parquet").count()
    assert spark.table("land_rerun.policy_benefit").schema.simpleString() == \
        landing_schema("policy_benefit").simpleString()
    name = declare_factor_table(spark, "land_rerun")
    assert len(spark.table(name).columns) == 33 and spark.table(name).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_identity_clusters_match_union_find(spark, tables):
    import re as _re

    from tests.conftest import data_root

    source = os.path.join(data_root(), tables)
    rows = spark.read.parquet(f"{source}/policy_client.parquet").select("user_id", "id_card", "phone").collect()
    parent = {r.user_id: r.user_id for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for r in rows:
        keys = []
        if r.id_card is not None and r.id_card.strip():
            keys.append("id:" + r.id_card.strip().upper())
        if r.phone is not None and _re.sub(r"[^0-9]", "", r.phone):
            keys.append("ph:" + _re.sub(r"[^0-9]", "", r.phone))
        for k in keys:
            if k in owner:
                a, b = find(r.user_id), find(owner[k])
                parent[max(a, b)] = min(a, b)
            else:
                owner[k] = r.user_id
    members = {}
    for u in parent:
        members.setdefault(find(u), []).append(u)
    want = {u: (min(members[find(u)]), len(members[find(u)])) for u in parent}
    got = {r.user_id: (r.cluster_id, r.cluster_size) for r in
           clients.client_identity_clusters(spark, source).collect()}
    assert got == want
    assert tables == "sf0.01" or any(size > 1 for _, size in want.values())


def test_pricing_laws(spark, sf0001):
    from lifebook.plans import pricing

    res = pricing.policy_value_reserve(spark, sf0001)
    first = [r.reserve for r in res.where("policy_year = 1").collect()]
    assert len(first) == 274 and max(abs(v) for v in first) < 1e-6
    full = pricing.full_factor_table(spark, sf0001)
    assert len(full.columns) == 33 and full.count() == 19338
    assert dict(full.dtypes)["qx"] == "decimal(17,12)" and dict(full.dtypes)["age_buy"] == "smallint"
    low = {(r.age_buy, r.sex, r.ppp): r.annuity_factor
           for r in pricing.premium_annuity_factor(spark, sf0001, interest=0.035).collect()}
    high = {(r.age_buy, r.sex, r.ppp): r.annuity_factor
            for r in pricing.premium_annuity_factor(spark, sf0001, interest=0.05).collect()}
    for k, a in low.items():
        assert 1.0 <= a <= k[2] and high[k] < a
    com = pricing.commutation_columns(spark, sf0001)
    assert com.where("dx <= 0 or dx_d_ <= 0").count() == 0


def test_views_scans_and_assumptions(spark, sf0001, tmp_path):
    from lifebook.assumptions import assumption_table
    from lifebook.plans.landing import landing_snapshot_import
    from lifebook.sources.warehouse import persistent_view, table_scan

    landing_snapshot_import(spark, sf0001, database="land_views", warehouse=str(tmp_path / "wh"))
    view = persistent_view(spark, "land_views.in_force_policies",
                           "SELECT pol_no, user_id FROM land_views.policy_benefit WHERE pol_flag = 1")
    direct = table_scan(spark, "land_views.policy_benefit").where("pol_flag = 1").count()
    assert view.count() == direct
    spark.catalog.setCurrentDatabase("land_views")
    assert table_scan(spark, "in_force_policies").count() == direct
    spark.catalog.setCurrentDatabase("default")
    row = assumption_table(spark).first()
    assert len(row) == 23 and row.sa == 10000 and row.nursing_age == 75 and row.b_time2_t == 106
    assert str(row.interest_rate) == "0.0350" and str(row.interest_rate_cv) == "0.0550"


def test_tsv_keeps_line_ends_and_null_like_text(spark):
    # Made-up values that a reader could mistake for line ends or nulls.
    values = ["a\rb", "a\r\nb", "a\nb", "\\N", "\\\\N", "\\", "", None, "N"]
    path = Warehouse(spark).run_path("awkward_tsv")
    rows = spark.createDataFrame(list(enumerate(values)), "n int, value string")
    delimited.write_tsv(rows, path)
    got = {r["n"]: r["value"] for r in delimited.read_tsv(spark, path, rows.schema).collect()}
    assert got == dict(enumerate(values))


def test_chain_of_links_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1000)] + [(5000, 5001)], "a long, b long")
    labels = {r["node"]: r["label"] for r in connected_components(links).collect()}
    assert set(labels.values()) == {0, 5000} and len(labels) == 1003
