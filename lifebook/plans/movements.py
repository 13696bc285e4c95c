"""How the book moved and what it experienced: sales, surrenders, deaths, cover per person and expected cash flows.

All jobs start from one frame of policy lives (purchase, end and cause of end), so the business tables are read once.
Policies are then counted per product, model point or owner before anything is joined to them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifebook.assumptions import DEFAULT_PRODUCT
from lifebook.functions import dates as D
from lifebook.operators import grid as G
from lifebook.operators import policies as P
from lifebook.operators.cleaning import owner_sex
from lifebook.plans import factor_table as FT
from lifebook.plans.clients import client_identity_clusters
from lifebook.sources.landing import Landing

MP = list(G.MODEL_POINT)
END_DATE = "2025-06-30"


def _lives(spark: SparkSession, source_dir: str) -> DataFrame:
    land = Landing(spark, source_dir)
    return P.policy_lives(land.policy_benefit, land.policy_surrender, land.death_register)


def _eligible_lives(spark: SparkSession, source_dir: str, bought_by: date | str | None = None) -> DataFrame:
    """Lives that the product rules allow, bought by a date if one is given, with the owner's sex as the rate tables take it."""
    lives = _lives(spark, source_dir).where(DEFAULT_PRODUCT.eligible(F.col("ppp"), F.col("age_buy")))
    if bought_by is not None:
        lives = lives.where(F.col("purchase") <= F.lit(str(bought_by)).cast("date"))
    sexes = owner_sex(Landing(spark, source_dir).policy_client)
    return lives.join(sexes, "user_id", "left").withColumn("sex", F.coalesce("owner_sex", F.lit("F")))


def _healthy_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Healthy lives and exits per model point and year with ``prem``, the standard premium per 10,000 yuan, and ``expense``.

    Both are 0 where none is stated; ``ppp_`` is 1 in payment years, else 0.
    """
    land = Landing(spark, source_dir)
    healthy = FT.healthy_lives(FT.stages_from_landing(spark, source_dir)).select(
        *MP, "policy_year", *(F.col(c).cast("double") for c in ("qx_d", "qx_ci", "lx_d", "dx_d", "dx_ci")))
    loadings = land.pre_add_exp_ratio.select("ppp", "r1", "r2", "r3", "r4", "r5", "r6_")
    premiums = land.prem_std_real.groupBy(*MP).agg(F.max("prem").cast("double").alias("prem"))
    return (healthy.join(loadings, "ppp", "left").join(premiums, MP, "left")
            .withColumn("ppp_", (F.col("policy_year") <= F.col("ppp")).cast("int"))
            .withColumn("expense", F.coalesce(FT.loading_column().cast("double"), F.lit(0.0)))
            .withColumn("prem", F.coalesce("prem", F.lit(0.0))).drop("r1", "r2", "r3", "r4", "r5", "r6_"))


def _covers_in_force(spark: SparkSession, source_dir: str, on: date | str) -> DataFrame:
    """(pol_no, user_id, purchase, sum_assured) of the policies in force after a date; 10,000 yuan where no sum is known."""
    day = F.lit(str(on)).cast("date")
    in_force = _lives(spark, source_dir).where((F.col("purchase") <= day) & F.coalesce(F.col("ended") > day, F.lit(True)))
    cover = P.sums_assured(Landing(spark, source_dir).policy_cover)
    return in_force.join(cover, "pol_no", "left").select(
        "pol_no", "user_id", "purchase", F.coalesce("sum_assured", F.lit(10_000)).cast("decimal(14,2)").alias("sum_assured"))


def policy_movement_by_year(spark: SparkSession, source_dir: str, last_year: int = 2024) -> DataFrame:
    """Policies at the start of each year, sold, surrendered, died and at its end, per product.

    Years run from the product's first purchase to ``last_year`` without gaps.  Every policy becomes at most two dated
    entries, which are added up per product and year; balances run over those few rows.
    """
    lives = _lives(spark, source_dir)
    entries = lives.select("insur_code", F.explode(F.array(
        F.struct(F.year("purchase").alias("year"), F.lit("sold").alias("entry")),
        F.struct(F.year("ended").alias("year"), F.when(F.col("died"), "died").otherwise("surrendered").alias("entry")))).alias("e"))
    counts = (entries.select("insur_code", "e.*").where(F.col("year") <= last_year).groupBy("insur_code", "year")
              .agg(*(F.count_if(F.col("entry") == name).alias(name) for name in ("sold", "surrendered", "died"))))
    years = counts.groupBy("insur_code").agg(F.min("year").alias("first")).select(
        "insur_code", F.explode(F.sequence("first", F.lit(last_year))).alias("year"))
    so_far = Window.partitionBy("insur_code").orderBy("year")
    change = F.col("sold") - F.col("surrendered") - F.col("died")
    return (years.join(counts, ["insur_code", "year"], "left").fillna(0, ["sold", "surrendered", "died"])
            .withColumn("closing", F.sum(change).over(so_far))
            .select("insur_code", "year", (F.col("closing") - change).alias("opening"), "sold", "surrendered", "died", "closing"))


def experience_mortality_ratio(spark: SparkSession, source_dir: str, end_date: date | str = END_DATE) -> DataFrame:
    """Actual deaths against those expected from the life table, by age band of ten years and sex.

    A policy is exposed for the days of each policy year that it was in force, as a share of the year, and for the whole
    year in which it ends by death.  Exposure is summed per attained age before the life table is joined.
    """
    end = F.lit(str(end_date)).cast("date")
    lives = _eligible_lives(spark, source_dir, end_date).select(
        "sex", "age_buy", "purchase", F.least("ended", end).alias("stop"), (F.col("died") & (F.col("ended") <= end)).alias("died"))
    last = D.policy_year_on(F.col("purchase"), F.col("stop"))
    years = lives.select("*", F.posexplode(F.sequence(F.lit(1), last))).withColumn("last", F.col("col") == last)
    start, following = D.anniversary(F.col("purchase"), F.col("col") - 1), D.anniversary(F.col("purchase"), F.col("col"))
    death = F.col("died") & F.col("last")
    exposure = F.when(death, 1.0).otherwise(F.datediff(F.least(following, F.col("stop")), start) / F.datediff(following, start))
    by_age = (years.groupBy("sex", (F.col("age_buy") + F.col("pos")).alias("age"))
              .agg(F.sum(exposure).alias("exposure"), F.count_if(death).alias("deaths")))
    table = Landing(spark, source_dir).mort_10_13
    rate = F.when(F.col("sex") == "M", F.col("cl1")).otherwise(F.col("cl2")).cast("double")
    bands = (by_age.join(table, "age", "left").groupBy((F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band"), "sex")
             .agg(F.sum("exposure").alias("exposure"), F.sum("deaths").alias("deaths"),
                  F.coalesce(F.sum(F.col("exposure") * rate), F.lit(0.0)).alias("expected")))
    return bands.where("exposure > 0").withColumn("ratio", F.try_divide(F.col("deaths").cast("double"), F.col("expected")))


def person_cover_accumulation(spark: SparkSession, source_dir: str, on: date | str = END_DATE) -> DataFrame:
    """Total sum assured in force per person, over all client ids that share an identity number or a phone.

    Policies are summed per client id before the ids are joined to persons, so an owner of very many policies is one row.
    """
    per_client = (_covers_in_force(spark, source_dir, on).groupBy("user_id")
                  .agg(F.count("*").alias("n"), F.sum("sum_assured").alias("s")))
    persons = client_identity_clusters(spark, source_dir).select("user_id", "cluster_id")
    return per_client.join(persons, "user_id").groupBy("cluster_id").agg(
        F.count("*").alias("client_ids"), F.sum("n").alias("policies"), F.sum("s").cast("decimal(26,2)").alias("sum_assured"))


def reinsurance_cession(spark: SparkSession, source_dir: str, on: date | str = END_DATE,
                        retention: int = 3_000_000) -> DataFrame:
    """The part of each policy in force that is passed on to the reinsurer, because its person's cover exceeds the retention.

    A person's policies fill the retention by purchase date, then policy number.  Cover is first added up per client id
    and day, which tells the day on which each person's retention is full.  Only that day's policies are put in order:
    those of later days are ceded whole.  So a person with very many policies is spread over tasks by day and policy.
    """
    covers = _covers_in_force(spark, source_dir, on)
    persons = client_identity_clusters(spark, source_dir).select("user_id", "cluster_id")
    by_day = Window.partitionBy("cluster_id").orderBy(F.unix_date("purchase"))
    days = (covers.groupBy("user_id", "purchase").agg(F.sum("sum_assured").alias("s")).join(persons, "user_id")
            .withColumn("earlier", F.coalesce(F.sum("s").over(by_day.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            .withColumn("by_evening", F.sum("s").over(by_day.rangeBetween(Window.unboundedPreceding, 0)))
            .where(F.col("by_evening") > retention).select("user_id", "purchase", "cluster_id", "earlier"))
    alone = F.when(F.col("earlier") >= retention, F.col("pol_no"))
    same_day = Window.partitionBy("cluster_id", "purchase", alone).orderBy("pol_no").rowsBetween(Window.unboundedPreceding, -1)
    room = F.lit(retention) - F.col("earlier") - F.coalesce(F.sum("sum_assured").over(same_day), F.lit(0))
    kept = F.least("sum_assured", F.greatest(room, F.lit(0))).cast("decimal(26,2)")
    return (covers.join(days, ["user_id", "purchase"]).withColumn("retained", kept)
            .select("pol_no", "cluster_id", F.col("purchase").alias("purchase_date"), "sum_assured", "retained",
                    (F.col("sum_assured") - F.col("retained")).cast("decimal(26,2)").alias("ceded")).where("ceded > 0"))


def book_cash_flow_projection(spark: SparkSession, source_dir: str, on: date | str = END_DATE) -> DataFrame:
    """Expected premiums, expenses and claims in yuan of the policies in force, per product and year ahead, undiscounted.

    In force are eligible policies bought by the date and not ended by it.  A policy in policy year t follows the healthy
    lives of its model point from t on, relative to those alive and healthy at t; year ahead 1 is policy year t as a whole.
    Premiums are the standard premiums of the model point, 0 where there is none.  A claim pays the sum assured, 10,000 yuan
    where none is known.  Over all years, claims add up to the sum assured in force.  Policies are summed per product, model
    point and policy year first, so the projection depends on the product rules and not on the size of the book.
    """
    land, day = Landing(spark, source_dir), F.lit(str(on)).cast("date")
    in_force = _eligible_lives(spark, source_dir, on).where(F.coalesce(F.col("ended") > day, F.lit(True)))
    groups = (in_force.join(P.sums_assured(land.policy_cover), "pol_no", "left")
              .groupBy("insur_code", *MP, D.policy_year_on(F.col("purchase"), day).alias("now"))
              .agg(F.count("*").alias("n"), F.sum(F.coalesce("sum_assured", F.lit(10_000))).cast("double").alias("s")))
    healthy = _healthy_years(spark, source_dir)
    years = healthy.select(
        *MP, "policy_year", "lx_d", (F.col("dx_d") + F.col("dx_ci")).alias("exits"),
        (F.col("prem") / 10_000 * F.col("lx_d") * F.col("ppp_")).alias("premium"), "expense")
    now = healthy.select(*MP, F.col("policy_year").alias("now"), F.col("lx_d").alias("alive"))
    ahead = groups.join(now, [*MP, "now"]).join(years, MP).where(F.col("policy_year") >= F.col("now"))
    share = F.col("s") / F.col("alive")
    return ahead.groupBy("insur_code", (F.col("policy_year") - F.col("now") + 1).cast("int").alias("year_ahead")).agg(
        F.sum("n").alias("policies"), F.sum(share * F.col("premium")).alias("premiums"),
        F.sum(share * F.col("premium") * F.col("expense")).alias("expenses"), F.sum(share * F.col("exits")).alias("claims"))


def new_business_value(spark: SparkSession, source_dir: str, interest: float = 0.035, risk_discount: float = 0.115) -> DataFrame:
    """Value to the insurer of the eligible policies bought in each year, per product, ended ones included.

    A policy earns what its standard premiums, less expenses, exceed the net premiums that pay for its claims at the
    interest rate.  The excess is held to the end of the policy year and discounted at the risk discount rate; surrenders
    aren't anticipated.  Values are worked out per model point, so policies only need to be counted and their sums added up.
    """
    t, alive, paying = F.col("policy_year"), F.col("lx_d"), F.col("lx_d") * F.col("ppp_")
    held = paying * (1 + interest) / F.pow(F.lit(1 + risk_discount), t)
    points = _healthy_years(spark, source_dir).groupBy(*MP).agg(
        F.max("prem").alias("prem"), F.sum(held).alias("net"), F.sum(held * (1 - F.col("expense"))).alias("gross"),
        (F.sum(alive * (F.col("qx_d") + F.col("qx_ci")) / F.pow(F.lit(1 + interest), t))
         / F.sum(paying / F.pow(F.lit(1 + interest), t - 1))).alias("net_premium"))
    cover = P.sums_assured(Landing(spark, source_dir).policy_cover)
    sold = (_eligible_lives(spark, source_dir).join(cover, "pol_no", "left").groupBy("insur_code", F.year("purchase").alias("year"), *MP)
            .agg(F.count("*").alias("n"), F.sum(F.coalesce("sum_assured", F.lit(10_000))).cast("double").alias("s")))
    premium = F.col("s") * F.coalesce("prem", F.lit(0.0)) / 10_000
    return (sold.join(points, MP, "left").groupBy("insur_code", "year")
            .agg(F.sum("n").alias("policies"), F.sum(premium).alias("first_premiums"),
                 F.sum(premium * F.col("gross") - F.col("s") * F.col("net_premium") * F.col("net")).alias("value"))
            .withColumn("margin", F.when(F.col("first_premiums") != 0, F.try_divide("value", "first_premiums"))))
