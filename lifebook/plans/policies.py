"""Policy and surrender jobs: status merge, reports, persistency and lapses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifebook.functions import dates as D
from lifebook.operators import cleaning
from lifebook.operators import policies as P
from lifebook.sources.landing import Landing
from lifebook.sources.warehouse import Warehouse, current_version, publish_version


def _status(spark: SparkSession, source_dir: str) -> DataFrame:
    land = Landing(spark, source_dir)
    return P.policy_status(land.policy_benefit, land.policy_surrender)


def merge_into_status_table(spark: SparkSession, path: str, surrender: DataFrame) -> DataFrame:
    """Apply surrenders to the status table stored at ``path`` (see :func:`publish_version`).

    Only matched rows change and the merge is idempotent.  The merged table
    becomes the newest version once it is written in full, so a merge that fails
    changes nothing.
    """
    return publish_version(P.merge_surrenders(current_version(spark, path), surrender), path)


def policy_status_upsert(spark: SparkSession, source_dir: str,
                         warehouse: str | None = None) -> DataFrame:
    """Land the policy snapshot, then merge surrender records into it in place.

    Surrender rows naming no policy are written to ``surrender_orphans``.
    """
    land = Landing(spark, source_dir)
    wh = Warehouse(spark, warehouse)
    publish_version(P.landed_status(P.distinct_policies(land.policy_benefit)), wh.path("policy_status"))
    wh.overwrite(P.orphan_surrenders(land.policy_surrender, land.policy_benefit), "surrender_orphans")
    return merge_into_status_table(spark, wh.path("policy_status"), land.policy_surrender)


def duplicate_policy_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Policy numbers on more than one row, and whether all copies agree.

    Rows are first counted per distinct full row, then per pol_no, so the copies
    of a policy are never gathered on one task.
    """
    b = Landing(spark, source_dir).policy_benefit
    variants = b.groupBy(*b.columns).agg(F.count(F.lit(1)).alias("__n"))
    per_pol = variants.groupBy("pol_no").agg(
        F.sum("__n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("__variants"))
    return per_pol.where(F.col("copies") > 1).select(
        "pol_no", "copies", (F.col("__variants") == 1).alias("identical"))


def orphan_surrender_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct surrender rows that name no known policy."""
    land = Landing(spark, source_dir)
    return P.orphan_surrenders(land.policy_surrender, land.policy_benefit).select(
        "pol_no", "user_id", "buy_datetime", "elapse_date")


def surrender_keep_days_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surrender rows whose stated days held disagree with their dates."""
    s = Landing(spark, source_dir).policy_surrender.distinct()
    computed = F.datediff(D.iso_date("elapse_date"), D.leading_date("buy_datetime"))
    out = s.select("pol_no", "keep_days", computed.cast("int").alias("computed_days"))
    out = out.withColumn("difference", (F.col("keep_days") - F.col("computed_days")).cast("int"))
    bad = F.col("keep_days").isNull() | F.col("computed_days").isNull() | (F.col("difference") != 0)
    return out.where(bad)


def surrender_by_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surrenders per product and the policy year in which they happened."""
    land = Landing(spark, source_dir)
    s = P.distinct_surrenders(land.policy_surrender).select(
        "pol_no", D.leading_date("buy_datetime").alias("purchase"),
        D.iso_date("elapse_date").alias("surrendered"))
    s = s.where(F.col("surrendered").isNotNull() & F.col("purchase").isNotNull()
                & (F.col("surrendered") >= F.col("purchase")))
    codes = P.distinct_policies(land.policy_benefit).select("pol_no", "insur_code")
    j = s.join(codes, "pol_no", "inner")
    return j.groupBy("insur_code", D.policy_year_on(F.col("purchase"), F.col("surrendered"))
                     .cast("int").alias("policy_year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("surrenders"))


def _purchased(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct policies whose purchase time parses, with purchase date."""
    b = P.distinct_policies(Landing(spark, source_dir).policy_benefit)
    return b.withColumn("purchase", D.purchase_date()).where(F.col("purchase").isNotNull())


def product_mix_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """New policies per purchase year, product and payment term."""
    return _purchased(spark, source_dir).groupBy(
        F.year("purchase").cast("int").alias("purchase_year"), "insur_code", "ppp"
    ).agg(F.count(F.lit(1)).cast("bigint").alias("policies"))


def age_at_purchase_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Policies whose recorded issue age differs from the owner's age at purchase."""
    land = Landing(spark, source_dir)
    pols = _purchased(spark, source_dir).where(F.col("age_buy").isNotNull()).select(
        "pol_no", "user_id", "age_buy", "purchase")
    births = cleaning.client_dimension(land.policy_client).where(
        F.col("birthday").isNotNull()).select("user_id", "birthday")
    j = pols.join(births, "user_id", "inner").withColumn(
        "computed_age", D.anniversaries_passed(F.col("birthday"), F.col("purchase")).cast("int"))
    return j.where(F.col("age_buy") != F.col("computed_age")).select(
        "pol_no", "user_id", "age_buy", "computed_age")


def policies_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Policies sold and in force per compass region and province of the owner.

    Policies are counted per owner first, so an owner of very many policies
    adds one row to the join, not one row per policy.
    """
    land = Landing(spark, source_dir)
    per_user = _status(spark, source_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("__n"),
        F.sum(F.when(F.col("pol_flag") == 1, 1).otherwise(0)).alias("__f"))
    dim = cleaning.client_dimension(land.policy_client).select("user_id", "direction", "province")
    j = per_user.join(dim, "user_id", "inner")
    return j.groupBy("direction", "province").agg(
        F.sum("__n").cast("bigint").alias("policies"), F.sum("__f").cast("bigint").alias("in_force"))


def _observed_years(purchase: F.Column, end: F.Column) -> F.Column:
    """Anniversaries 1..k of ``purchase`` that fall on or before ``end``."""
    k = D.anniversaries_passed(purchase, end)
    return F.when(k >= 1, F.sequence(F.lit(1), k)).otherwise(F.array().cast("array<int>"))


def persistency_by_cohort(spark: SparkSession, source_dir: str,
                          end_date: date | str = "2025-06-30") -> DataFrame:
    """Share of each purchase-year cohort still in force at each anniversary.

    Each policy expands to its observed anniversaries (at most the years
    between purchase and ``end_date``), then counts are aggregated.
    """
    end = F.lit(str(end_date)).cast("date")
    pols = _purchased(spark, source_dir).select("pol_no", "purchase")
    status = _status(spark, source_dir)
    terminated_no_date = status.where((F.col("pol_flag") == 0) & F.col("elapse_date").isNull()).select("pol_no")
    ends = P.termination_dates(status)
    pols = pols.join(terminated_no_date, "pol_no", "left_anti").join(ends, "pol_no", "left")
    years = pols.select(
        F.year("purchase").cast("int").alias("cohort"), "purchase", "termination_date",
        F.explode(_observed_years(F.col("purchase"), end)).alias("duration"))
    persisting = F.coalesce(F.col("termination_date") > D.anniversary(F.col("purchase"), F.col("duration")),
                            F.lit(True))
    out = years.groupBy("cohort", "duration").agg(
        F.count(F.lit(1)).cast("bigint").alias("exposed"),
        F.sum(persisting.cast("int")).cast("bigint").alias("persisting"))
    return out.select("cohort", F.col("duration").cast("int"), "exposed", "persisting",
                      (F.col("persisting") / F.col("exposed")).cast("double").alias("persistency"))


def lapse_rate_graduation(spark: SparkSession, source_dir: str,
                          end_date: date | str = "2025-06-30", span: int = 2) -> DataFrame:
    """Crude and graduated surrender rates by policy year.

    Exposure: a policy is exposed in policy year t when it was in force at the
    start of year t (anniversary t-1 on or before the end date and before any
    termination); it counts as a surrender in year t when it was surrendered
    during that year.  Crude rate = surrenders / exposed.  The graduated rate
    is an exposure-weighted moving average over years t-span..t+span, which
    smooths sampling noise in thinly exposed late years.
    """
    land = Landing(spark, source_dir)
    end = F.lit(str(end_date)).cast("date")
    pols = _purchased(spark, source_dir).select("pol_no", "purchase")
    sur = P.distinct_surrenders(land.policy_surrender).select(
        "pol_no", D.iso_date("elapse_date").alias("surrendered"))
    pols = pols.join(sur, "pol_no", "left")
    last = F.least(end, F.coalesce(F.col("surrendered"), end))
    started = D.anniversaries_passed(F.col("purchase"), last) + 1
    years = pols.where(last >= F.col("purchase")).select(
        "purchase", "surrendered",
        F.explode(F.sequence(F.lit(1), started)).alias("policy_year"))
    in_year = F.col("surrendered").isNotNull() & (
        D.policy_year_on(F.col("purchase"), F.col("surrendered")) == F.col("policy_year"))
    crude = years.groupBy("policy_year").agg(
        F.count(F.lit(1)).cast("bigint").alias("exposed"),
        F.sum(in_year.cast("int")).cast("bigint").alias("surrenders"))
    w = Window.orderBy("policy_year").rowsBetween(-span, span)
    return crude.select(
        F.col("policy_year").cast("int"), "exposed", "surrenders",
        (F.col("surrenders") / F.col("exposed")).alias("crude_rate"),
        (F.sum("surrenders").over(w) / F.sum("exposed").over(w)).alias("graduated_rate"),
    )


def surrender_rate_by_income_band(spark: SparkSession, source_dir: str, band: int = 20000) -> DataFrame:
    """Share of policies surrendered per owner income band and payment term.

    Bands are ``band`` yuan wide (lower bound shown); owners without an income
    form the null band.  Policies are counted per (owner, term) before joining
    the client dimension, so an owner of very many policies adds few rows.
    """
    land = Landing(spark, source_dir)
    pol = P.distinct_policies(land.policy_benefit).select("pol_no", "user_id", "ppp")
    sur = P.distinct_surrenders(land.policy_surrender).select("pol_no", F.lit(1).alias("__s"))
    per_owner = pol.join(sur, "pol_no", "left").groupBy("user_id", "ppp").agg(
        F.count(F.lit(1)).alias("__n"), F.count("__s").alias("__k"))
    income = cleaning.client_dimension(land.policy_client).select(
        "user_id", (F.floor(F.col("income") / band) * band).cast("int").alias("income_band"))
    j = per_owner.join(income, "user_id", "left")
    out = j.groupBy("income_band", "ppp").agg(
        F.sum("__n").cast("bigint").alias("policies"), F.sum("__k").cast("bigint").alias("surrendered"))
    return out.withColumn("surrender_rate", F.col("surrendered") / F.col("policies"))
