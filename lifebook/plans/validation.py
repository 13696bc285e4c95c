"""Validation of raw landing rows into clean and quarantine tables.

Each raw row gets a reason: null for a valid row, else the first rule it
fails.  Exact repeats are found by counting identical rows (aggregated
map-side) instead of numbering them in a window, so a group holding a large
share of all rows never lands on one task: of n identical rows one is
checked against the other rules and n-1 are tagged ``repeat``, expanded back
to rows in blocks by :func:`lifebook.operators.scan.replicate`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lifebook.assumptions import DEFAULT_PRODUCT
from lifebook.functions import dates as D
from lifebook.operators.scan import replicate
from lifebook.sources.landing import Landing
from lifebook.sources.warehouse import Warehouse


def _first_failing(rules: list[tuple[str, Column]]) -> Column:
    out = F.lit(None).cast("string")
    for name, failed in reversed(rules):
        out = F.when(F.coalesce(failed, F.lit(False)), F.lit(name)).otherwise(out)
    return out


def _expand(checked: DataFrame, cols: list[str]) -> DataFrame:
    rows = replicate(checked, "__n", "__k", spread_by=cols[:1])
    return rows.select(*cols, F.when(F.col("__k") == 1, F.col("__reason"))
                       .otherwise(F.lit("repeat")).alias("reason"))


def _counts(checked: DataFrame) -> DataFrame:
    first = checked.groupBy(F.col("__reason").alias("reason")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"))
    repeats = checked.where(F.col("__n") > 1).agg(
        F.sum(F.col("__n") - 1).cast("bigint").alias("rows")).select(
        F.lit("repeat").alias("reason"), "rows").where(F.col("rows").isNotNull())
    return first.unionByName(repeats)


def _publish(spark: SparkSession, tagged: DataFrame, counts: DataFrame, name: str,
             warehouse: str | None) -> DataFrame:
    """One write of all rows, partitioned into ``outcome=clean`` and
    ``outcome=quarantine``; the two partitions are the clean and quarantine
    tables (``clean_rows`` / ``quarantined_rows`` read them)."""
    wh = Warehouse(spark, warehouse)
    outcome = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    stored = wh.overwrite(tagged.withColumn("outcome", outcome), f"{name}_checked", ["outcome"])
    wh.overwrite(counts, f"{name}_reason_counts")
    return stored.drop("outcome")


def clean_rows(spark: SparkSession, name: str, warehouse: str | None = None) -> DataFrame:
    """Rows that passed every rule, without the reason column."""
    return spark.read.parquet(f"{Warehouse(spark, warehouse).path(name + '_checked')}/outcome=clean").drop(
        "reason")


def quarantined_rows(spark: SparkSession, name: str, warehouse: str | None = None) -> DataFrame:
    """Rows that failed a rule, with the first failing rule as ``reason``."""
    return spark.read.parquet(f"{Warehouse(spark, warehouse).path(name + '_checked')}/outcome=quarantine")


def claim_validation(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Every raw claim with the first failing rule as its reason (null if valid).

    Rules in order: repeat, null_policy, unknown_policy, bad_date,
    before_purchase, null_amount.  Writes clean and quarantine tables and the
    count of rows per reason.
    """
    land = Landing(spark, source_dir)
    raw = land.claim_info
    cols = raw.columns
    counted = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    known = land.policy_benefit.select("pol_no").distinct().withColumn("__known", F.lit(True))
    j = counted.join(known, "pol_no", "left")
    cdate = D.claim_date()
    checked = j.withColumn("__reason", _first_failing([
        ("null_policy", F.col("pol_no").isNull()),
        ("unknown_policy", F.col("__known").isNull()),
        ("bad_date", cdate.isNull()),
        ("before_purchase", cdate < D.leading_date("buy_datetime")),
        ("null_amount", F.col("claim_mnt").isNull()),
    ]))
    stored = _publish(spark, _expand(checked, cols), _counts(checked), "claims", warehouse)
    return stored.select("pol_no", "claim_date", "reason")


def policy_benefit_validation(spark: SparkSession, source_dir: str,
                              warehouse: str | None = None) -> DataFrame:
    """Every raw policy row with the first failing rule as its reason.

    Rules in order: repeat, bad_term, bad_age, bad_buy_time, unknown_client.
    """
    land = Landing(spark, source_dir)
    product = DEFAULT_PRODUCT
    raw = land.policy_benefit
    cols = raw.columns
    counted = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    clients = land.policy_client.select("user_id").distinct().withColumn("__known", F.lit(True))
    j = counted.join(clients, "user_id", "left")
    ppp, age = F.col("ppp"), F.col("age_buy")
    checked = j.withColumn("__reason", _first_failing([
        ("bad_term", ppp.isNull() | ~ppp.isin(*product.terms)),
        ("bad_age", age.isNull() | (age < product.min_issue_age) | (age > F.lit(product.pay_end_age) - ppp)),
        ("bad_buy_time", D.purchase_date().isNull()),
        ("unknown_client", F.col("__known").isNull()),
    ]))
    stored = _publish(spark, _expand(checked, cols), _counts(checked), "policies", warehouse)
    return stored.select("pol_no", "reason")
