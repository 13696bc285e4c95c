"""Claims jobs: landing, validation and analytics over ``claim_info``.

A claim has no id and double deliveries repeat rows exactly, so every analysis
starts from distinct rows; ``distinct()`` aggregates map-side first, so a large
group of copies collapses before the shuffle.  Aggregations by client pre-aggregate
per user_id before any join, which keeps the group account (a tenth of all
claims) from skewing the join.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lifebook.functions import dates as D
from lifebook.functions import text
from lifebook.functions.decimals import MONEY_TOTAL
from lifebook.functions.udfs import median_slope, register_window_aggregate
from lifebook.operators import policies as P
from lifebook.operators import scan
from lifebook.operators.cleaning import client_dimension
from lifebook.sources.landing import Landing, landing_schema
from lifebook.sources.warehouse import Warehouse

CLAIM_COLUMNS = tuple(f.name for f in landing_schema("claim_info").fields)


def distinct_claims(claims: DataFrame) -> DataFrame:
    return claims.distinct()


def _claims(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_claims(Landing(spark, source_dir).claim_info)


def _net(col: str = "claim_mnt") -> F.Column:
    return F.sum(col).cast(MONEY_TOTAL)


def claim_dedup(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """The deduplicated claims table (replaces earlier contents)."""
    return Warehouse(spark, warehouse).overwrite(_claims(spark, source_dir), "claims_dedup")


def claims_by_product_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly claim counts and net amounts per product."""
    c = _claims(spark, source_dir).withColumn("__d", D.claim_date())
    return c.where(F.col("__d").isNotNull()).groupBy(
        "insur_code", D.month_start(F.col("__d")).alias("month")
    ).agg(F.count(F.lit(1)).alias("claims"), _net().alias("net_amount"))


def claim_cost_trend(spark: SparkSession, source_dir: str, measure: Callable[[pd.Series, pd.Series], float] = median_slope,
                     months: int = 24) -> DataFrame:
    """Average claim per product and month, and how fast it has been rising over the ``months`` calendar months up to then.

    ``measure`` turns the ordered month numbers and average claims of one window into a number; the default is the median
    change per month over all pairs, which one extreme month hardly moves.  No number gives null.  It runs in Python over
    at most ``months`` rows at a time, and a product has one row per calendar month, so its series stay short.
    """
    trend = register_window_aggregate(spark, "claim_cost_trend_measure", measure, T.DoubleType())
    rows = claims_by_product_month(spark, source_dir).where("net_amount IS NOT NULL").select(
        "insur_code", "month", (F.year("month") * 12 + F.month("month")).alias("number"),
        (F.col("net_amount").cast("double") / F.col("claims")).alias("cost"))
    recent = Window.partitionBy("insur_code").orderBy("number").rangeBetween(1 - months, 0)
    found = rows.select("*", F.count("*").over(recent).cast("int").alias("months_used"), trend("number", "cost").over(recent).alias("trend"))
    return found.select("insur_code", "month", "cost", "months_used", F.nanvl("trend", F.lit(None).cast("double")).alias("trend"))


def client_claim_totals(claims: DataFrame) -> DataFrame:
    """Per user_id: claim count, net amount, first and last parsed claim date."""
    d = D.claim_date()
    return claims.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("claims"),
        _net().alias("net_amount"),
        F.min(d).alias("first_claim_date"),
        F.max(d).alias("last_claim_date"),
    )


def claims_per_client_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim count, net amount and first and last claim date per client."""
    return client_claim_totals(_claims(spark, source_dir))


def top_claimants(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` clients with the largest net claim amount (ties by user_id).

    ``orderBy(...).limit(k)`` plans as a per-partition top-k and a merge of
    k rows per partition; only those k rows are ranked.
    """
    totals = client_claim_totals(_claims(spark, source_dir)).where(F.col("net_amount").isNotNull())
    top = totals.orderBy(F.col("net_amount").desc(), F.col("user_id").asc()).limit(k)
    w = Window.orderBy(F.col("net_amount").desc(), F.col("user_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_id", "claims",
                      "net_amount")


def claims_after_surrender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims dated after their policy's termination date."""
    land = Landing(spark, source_dir)
    ends = P.termination_dates(P.policy_status(land.policy_benefit, land.policy_surrender))
    c = _claims(spark, source_dir).select("pol_no", D.claim_date().alias("claim_date"), "claim_mnt")
    j = c.join(ends, "pol_no", "inner").where(F.col("claim_date") > F.col("termination_date"))
    return j.select(
        "pol_no", "claim_date", F.col("termination_date").alias("elapse_date"), "claim_mnt",
        F.datediff("claim_date", "termination_date").cast("int").alias("days_after"),
    )


def claim_item_key(col: str = "claim_item") -> F.Column:
    """Folded claim type: text before the note separator, NFKC, lower case, no spaces."""
    return text.fold_key(text.nfkc(text.item_prefix(col)))


def claim_item_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims and amounts per claim type, spelling variants folded together.

    Rows are first aggregated on the raw text before the note separator, so
    the Unicode normalisation (Python) runs once per distinct spelling, not
    once per claim.
    """
    c = _claims(spark, source_dir)
    by_prefix = c.groupBy(text.item_prefix("claim_item").alias("__p")).agg(
        F.count(F.lit(1)).alias("__n"), F.sum("claim_mnt").alias("__s"))
    keyed = by_prefix.withColumn("item_key", text.fold_key(text.nfkc(F.col("__p"))))
    return keyed.groupBy("item_key").agg(
        F.sum("__n").cast("bigint").alias("claims"), F.sum("__s").cast(MONEY_TOTAL).alias("net_amount"))


def _dated(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _claims(spark, source_dir).select("pol_no", D.claim_date().alias("claim_date"), "claim_mnt")
    return c.where(F.col("pol_no").isNotNull() & F.col("claim_date").isNotNull()
                   & F.col("claim_mnt").isNotNull())


def claims_running_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per policy, running net claim amount in (claim date, amount) order."""
    out = scan.running_sum(_dated(spark, source_dir), "pol_no", "claim_date", "claim_mnt")
    return out.select("pol_no", "seq", "claim_date", "claim_mnt", "running_amount")


def claim_amount_smoothing(spark: SparkSession, source_dir: str, seed: float | None = None) -> DataFrame:
    """Per policy, amounts smoothed in (claim date, amount) order with weight 1/2."""
    seed_col = None if seed is None else F.lit(float(seed))
    out = scan.halving_smoothing(_dated(spark, source_dir), "pol_no", "claim_date", "claim_mnt",
                                 seed=seed_col)
    return out.select("pol_no", "seq", "claim_date", "claim_mnt", "smoothed")


def claim_policy_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each claim placed in the policy year in which it occurred."""
    c = _claims(spark, source_dir).select(
        "pol_no", D.leading_date("buy_datetime").alias("purchase_date"),
        D.claim_date().alias("claim_date"), "claim_mnt")
    c = c.where(F.col("pol_no").isNotNull() & F.col("purchase_date").isNotNull()
                & F.col("claim_date").isNotNull() & (F.col("claim_date") >= F.col("purchase_date")))
    return c.select("pol_no", "purchase_date", "claim_date",
                    D.policy_year_on(F.col("purchase_date"), F.col("claim_date")).cast("int")
                    .alias("policy_year"), "claim_mnt")


def claims_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims and net amounts per compass region and province of the client."""
    land = Landing(spark, source_dir)
    per_user = _claims(spark, source_dir).where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("__n"), F.sum("claim_mnt").alias("__s"))
    dim = client_dimension(land.policy_client).select("user_id", "direction", "province")
    j = per_user.join(dim, "user_id", "inner")
    return j.groupBy("direction", "province").agg(
        F.sum("__n").cast("bigint").alias("claims"), F.sum("__s").cast(MONEY_TOTAL).alias("net_amount"))


def client_policy_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per client: policies held, in force, claims made, net claimed."""
    land = Landing(spark, source_dir)
    dim = client_dimension(land.policy_client).select("user_id")
    status = P.policy_status(land.policy_benefit, land.policy_surrender)
    pols = status.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("policies"),
        F.sum(F.when(F.col("pol_flag") == 1, 1).otherwise(0)).alias("in_force"))
    cl = _claims(spark, source_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("claims"), _net().alias("net_claim_amount"))
    j = dim.join(pols, "user_id", "left").join(cl, "user_id", "left")
    return j.select(
        "user_id",
        F.coalesce("policies", F.lit(0)).cast("bigint").alias("policies"),
        F.coalesce("in_force", F.lit(0)).cast("bigint").alias("in_force"),
        F.coalesce("claims", F.lit(0)).cast("bigint").alias("claims"),
        "net_claim_amount",
    )


def distinct_claimants_approx(spark: SparkSession, source_dir: str, lg_k: int = 16) -> DataFrame:
    """Approximate distinct claimants per product from mergeable HLL sketches.

    With ``lg_k`` = 16 the relative standard error is about 1.04 / 2^(lg_k/2),
    0.4%; small groups are counted exactly.  Sketches merge map-side, so a
    product holding most claims never gathers its user ids on one task.
    """
    c = Landing(spark, source_dir).claim_info
    return c.groupBy("insur_code").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("claimants"))


def claim_amount_quantiles_approx(spark: SparkSession, source_dir: str,
                                  accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of positive amounts per product.

    ``percentile_approx`` keeps a mergeable sketch per group, so a product
    holding most claims is summarised map-side; rank error is 1/accuracy.
    """
    c = _claims(spark, source_dir).where((F.col("claim_mnt") > 0) & F.col("insur_code").isNotNull())
    q = F.percentile_approx(F.col("claim_mnt").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return c.groupBy("insur_code").agg(q.alias("__q")).select(
        "insur_code", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"),
        F.col("__q")[2].alias("p99"))
