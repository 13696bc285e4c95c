"""Claims reserving: the development triangle of reported claims and the claims still to be reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifebook.functions import dates as D
from lifebook.functions.decimals import MONEY_TOTAL
from lifebook.sources.landing import Landing

LAST_YEAR = 2024


def development_triangle(notices: DataFrame, last_year: int = LAST_YEAR) -> DataFrame:
    """(accident_year, delay, claims, incurred): claims known ``delay`` years after the accident year, cumulative.

    At the end of a year a claim stands as its highest notice reported by then says, whatever the order of rows.  Each
    claim becomes one entry per year in which that changes, and the withdrawal of the entry before it; entries add up per
    accident year and calendar year, and only those few sums are accumulated.
    """
    dated = notices.select("claim_id", "notice_no", "claim_mnt", D.register_date("accident_date").alias("accident"),
                           D.register_date("report_date").alias("reported"))
    known = dated.where((F.col("accident") <= F.col("reported")) & (F.year("reported") <= last_year)).select(
        "claim_id", F.year("reported").alias("year"),
        F.struct("notice_no", F.year("accident").alias("accident_year"), F.coalesce("claim_mnt", F.lit(0)).alias("amount")).alias("notice"))
    by_year = known.groupBy("claim_id", "year").agg(F.max("notice").alias("notice"))
    so_far = Window.partitionBy("claim_id").orderBy("year")
    states = by_year.select("claim_id", "year", F.max("notice").over(so_far).alias("state"))
    changes = states.withColumn("before", F.lag("state").over(so_far)).where("before IS NULL OR state != before")
    entries = changes.select("year", F.explode(F.array(
        F.struct(F.lit(1).alias("sign"), "state.accident_year", "state.amount"),
        F.struct(F.lit(-1).alias("sign"), "before.accident_year", "before.amount"))).alias("e")).select("year", "e.*")
    sums = (entries.where("accident_year IS NOT NULL").groupBy("accident_year", "year")
            .agg(F.sum("sign").alias("claims"), F.sum(F.col("sign") * F.col("amount")).alias("incurred")))
    cells = known.select("notice.accident_year").distinct().select(
        "accident_year", F.explode(F.sequence("accident_year", F.lit(last_year))).alias("year"))
    until = Window.partitionBy("accident_year").orderBy("year")
    return cells.join(sums, ["accident_year", "year"], "left").select(
        "accident_year", (F.col("year") - F.col("accident_year")).alias("delay"),
        F.coalesce(F.sum("claims").over(until), F.lit(0)).alias("claims"),
        F.coalesce(F.sum("incurred").over(until), F.lit(0)).cast(MONEY_TOTAL).alias("incurred"))


def chain_ladder(triangle: DataFrame, last_year: int = LAST_YEAR) -> DataFrame:
    """(accident_year, reported, ultimate, ibnr) from a cumulative triangle, with volume-weighted development factors.

    The factor from one delay to the next is the ratio of both columns' sums over the years that have reached the next; 1
    where the lower sum is 0.  Nothing is added beyond the triangle's largest delay.  The triangle has one row per pair of
    calendar years, so the windows over it are small.
    """
    cells = triangle.select("accident_year", "delay", F.col("incurred").cast("double").alias("c"))
    following = cells.select("accident_year", (F.col("delay") - 1).alias("delay"), F.col("c").alias("next"))
    sums = cells.join(following, ["accident_year", "delay"]).groupBy("delay").agg(F.sum("c").alias("c"), F.sum("next").alias("next"))
    factor = F.when(F.col("c") == 0, 1.0).otherwise(F.try_divide("next", "c"))
    to_end = sums.select("delay", F.product(factor).over(Window.orderBy(F.desc("delay"))).alias("growth"))
    latest = triangle.where(F.col("accident_year") + F.col("delay") == last_year)
    ultimate = F.col("reported").cast("double") * F.coalesce("growth", F.lit(1.0))
    return (latest.join(to_end, "delay", "left").select("accident_year", F.col("incurred").alias("reported"), "growth")
            .select("accident_year", "reported", ultimate.alias("ultimate"), (ultimate - F.col("reported").cast("double")).alias("ibnr")))


def claim_development_triangle(spark: SparkSession, source_dir: str, last_year: int = LAST_YEAR) -> DataFrame:
    """Incurred claim amounts by accident year and reporting delay."""
    return development_triangle(Landing(spark, source_dir).claim_notice, last_year)


def ibnr_reserve(spark: SparkSession, source_dir: str, last_year: int = LAST_YEAR) -> DataFrame:
    """Claims incurred but not yet reported, per accident year."""
    return chain_ladder(claim_development_triangle(spark, source_dir, last_year), last_year)
