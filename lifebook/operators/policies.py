"""Policy-level operators: distinct policies, status merge and model points.

``policy_benefit`` repeats some rows exactly, so a pol_no identifies one policy;
``dropDuplicates(["pol_no"])`` removes the copies with a map-side partial
aggregation, so no single task receives all copies of a hot policy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifebook.assumptions import DEFAULT_PRODUCT, Product
from lifebook.functions.dates import iso_date, purchase_date, register_date
from lifebook.operators.cleaning import owner_sex

STATUS_COLUMNS = ("pol_no", "user_id", "pol_flag", "elapse_date")
MAP_COLUMNS = ("pol_no", "user_id", "sex", "ppp", "age_buy", "insur_code", "eligible")


def distinct_policies(benefit: DataFrame) -> DataFrame:
    return benefit.dropDuplicates(["pol_no"])


def distinct_surrenders(surrender: DataFrame) -> DataFrame:
    return surrender.dropDuplicates(["pol_no"])


def landed_status(policies: DataFrame) -> DataFrame:
    """The status columns of distinct policies, as stored before any merge."""
    return policies.select(
        "pol_no", "user_id", F.col("pol_flag").cast("smallint").alias("pol_flag"),
        iso_date("elapse_date").alias("elapse_date"),
    )


def merge_surrenders(status: DataFrame, surrender: DataFrame) -> DataFrame:
    """Mark surrendered policies terminated with their surrender date.

    Matched rows get pol_flag 0 and the surrender's elapse_date (ISO date),
    or, where the surrender carries none, the policy's own date.  Unmatched
    policies keep their values; surrenders of unknown policies add nothing.
    Applying it twice gives the same table as applying it once.
    """
    sur = distinct_surrenders(surrender).select(
        "pol_no", F.lit(True).alias("__matched"), F.col("elapse_date").alias("__s_raw"),
        iso_date("elapse_date").alias("__s_date"),
    )
    j = status.join(sur, "pol_no", "left")
    matched = F.col("__matched").isNotNull()
    return j.select(
        "pol_no", "user_id",
        F.when(matched, F.lit(0)).otherwise(F.col("pol_flag")).cast("smallint").alias("pol_flag"),
        F.when(matched & F.col("__s_raw").isNotNull(), F.col("__s_date"))
        .otherwise(F.col("elapse_date")).alias("elapse_date"),
    )


def policy_status(benefit: DataFrame, surrender: DataFrame) -> DataFrame:
    """One row per distinct pol_no with surrenders merged in."""
    return merge_surrenders(landed_status(distinct_policies(benefit)), surrender)


def orphan_surrenders(surrender: DataFrame, benefit: DataFrame) -> DataFrame:
    """Distinct surrender rows that name no policy."""
    known = benefit.select("pol_no").distinct()
    return surrender.distinct().join(known, "pol_no", "left_anti")


def termination_dates(status: DataFrame) -> DataFrame:
    """pol_no and termination date of terminated policies that have a date."""
    return status.where((F.col("pol_flag") == 0) & F.col("elapse_date").isNotNull()).select(
        "pol_no", F.col("elapse_date").alias("termination_date")
    )


def model_point_map(benefit: DataFrame, client: DataFrame,
                    product: Product = DEFAULT_PRODUCT) -> DataFrame:
    """Every sold policy with its model point and whether the product allows it.

    sex is 'M' only when the owner has client rows and all of them say M
    (after trimming and upper-casing); anything else takes female rates.
    The join on user_id is where an owner of very many policies concentrates
    rows; adaptive execution splits that skewed partition.
    """
    pol = distinct_policies(benefit).select("pol_no", "user_id", "ppp", "age_buy", "insur_code")
    sexes = owner_sex(client)
    j = pol.join(sexes, "user_id", "left")
    return j.select(
        "pol_no", "user_id",
        F.coalesce(F.col("owner_sex"), F.lit("F")).alias("sex"),
        "ppp", "age_buy", "insur_code",
        product.eligible(F.col("ppp"), F.col("age_buy")).alias("eligible"),
    )


def eligible_policies(pmap: DataFrame) -> DataFrame:
    return pmap.where(F.col("eligible"))


def policy_lives(benefit: DataFrame, surrender: DataFrame, deaths: DataFrame) -> DataFrame:
    """One row per policy whose purchase date is known: what it is, when it was bought and how it ended.

    Columns pol_no, user_id, insur_code, ppp, age_buy, purchase, ended and died.  ``ended`` is the earlier of termination
    (after the surrender merge) and death, null while in force; ``died`` tells whether death ended it, as it does when both
    fall on one day.  Policies are left out if a termination or death has no valid date or lies before the purchase.
    Each table is read once and reduced to its distinct policies before the join.
    """
    policies = benefit.select("pol_no", "user_id", "insur_code", "ppp", "age_buy", purchase_date().alias("purchase"),
                              (F.col("pol_flag") == 0).alias("terminated"), iso_date("elapse_date").alias("own_date")).distinct()
    surrendered = surrender.select("pol_no", F.lit(True).alias("surrendered"), F.col("elapse_date").isNotNull().alias("dated"),
                                   iso_date("elapse_date").alias("surrender_date")).distinct()
    died = deaths.select("pol_no", F.lit(True).alias("registered"), register_date("death_date").alias("death")).distinct()
    all_of = (policies.where("purchase IS NOT NULL").join(surrendered, "pol_no", "left").join(died, "pol_no", "left")
              .withColumn("terminated", F.col("terminated") | F.col("surrendered").isNotNull())
              .withColumn("termination", F.when(F.col("terminated"), F.when(F.col("dated"), F.col("surrender_date"))
                                                .otherwise(F.col("own_date")))))
    sound = ((~F.col("terminated") | F.coalesce(F.col("termination") >= F.col("purchase"), F.lit(False)))
             & (F.col("registered").isNull() | F.coalesce(F.col("death") >= F.col("purchase"), F.lit(False))))
    return all_of.where(sound).select(
        "pol_no", "user_id", "insur_code", "ppp", "age_buy", "purchase", F.least("termination", "death").alias("ended"),
        F.coalesce(F.col("death") <= F.coalesce("termination", "death"), F.lit(False)).alias("died"))


def sums_assured(cover: DataFrame, default: int = 10_000) -> DataFrame:
    """(pol_no, sum_assured) in yuan per policy with a cover row; ``default`` where it states none."""
    return cover.distinct().select("pol_no", F.coalesce("sum_assured", F.lit(default)).cast("decimal(14,2)").alias("sum_assured"))
