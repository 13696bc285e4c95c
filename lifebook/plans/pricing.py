"""Pricing and valuation measures built on the factor tables.

Standard commutation definitions with v = 1 / (1 + i):

* dx = lx v^age, dx_d_ = lx_d v^age (survival factors)
* cx = dx_d v^(age+1), ci_cx = dx_ci v^(age+1) (exit factors, end of year)
* cx_, ci_cx_ the same discounted to mid-year, v^(age+1/2)

The warehouse declares premiums, reserves and benefits without formulas, so the definitions are this library's own.
Per unit of sum assured the product pays, to policies that were healthy at the start of a policy year:

* on critical illness: the illness benefit, and the care benefit before the nursing age (end of year);
* on death: the death benefit (end of year);
* on reaching the old-age benefit's age: that benefit (start of year).

Premiums are level and paid at the start of each payment year by the healthy; illness waives them.  One equation prices
all of it: premiums less expense loadings are worth as much as the benefits.  It is used on two bases: the pricing basis,
and the valuation basis for policy values, each with its own interest rate and mortality multiplier.

All per-model-point work is over the bounded grid; series windows are per model point (at most
``maturity_age - min_issue_age`` rows each).
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifebook.assumptions import DEFAULT_ASSUMPTIONS, DEFAULT_PRODUCT, Assumptions, Product
from lifebook.functions import dates as D
from lifebook.functions import text
from lifebook.functions.decimals import RATE
from lifebook.operators import grid as G
from lifebook.operators import policies as P
from lifebook.plans import factor_table as FT
from lifebook.plans.book import policy_model_point_map
from lifebook.sources.landing import Landing

MP = list(G.MODEL_POINT)
# Folded claim types that count as a critical-illness claim.
CRITICAL_ILLNESS_KEYS = ("重大疾病", "criticalillness")
FULL_COLUMNS = (
    "age_buy", "nursing_age", "sex", "t_age", "ppp", "bpp", "interest_rate", "sa",
    "policy_year", "age", "qx", "kx", "qx_d", "qx_ci", "dx_d", "dx_ci", "lx", "lx_d",
    "cx", "cx_", "ci_cx", "ci_cx_", "dx", "dx_d_", "ppp_", "bpp_", "expense",
    "db1", "db2_factor", "db2", "db3", "db4", "db5",
)
# Declared types of the dimension columns; sa is widened to int so sums assured above 32,767 fit.
FULL_TYPES = {
    "age_buy": "smallint", "nursing_age": "smallint", "t_age": "smallint", "ppp": "smallint",
    "bpp": "smallint", "policy_year": "smallint", "age": "smallint", "sa": "int",
}


@dataclass(frozen=True)
class Basis:
    """Yearly interest and the multiplier of death rates."""

    interest: float
    mortality: Decimal

    @classmethod
    def pricing(cls, a: Assumptions) -> Basis:
        return cls(float(a.interest_rate), a.mort_ratio_prem)

    @classmethod
    def valuation(cls, a: Assumptions) -> Basis:
        return cls(float(a.interest_rate_cv), a.mort_ratio_cv)


def _v(interest: float) -> Column:
    return F.lit(1.0 / (1.0 + float(interest)))


def _pow(v: Column, e: Column) -> Column:
    return F.pow(v, e.cast("double"))


def factors_with_healthy(spark: SparkSession, source_dir: str, product: Product = DEFAULT_PRODUCT) -> DataFrame:
    """Factor-table rows with healthy lives and exits on the same key."""
    stages = FT.stages_from_landing(spark, source_dir, product)
    healthy = FT.healthy_lives(stages).select(*MP, "policy_year", "lx_d", "dx_d", "dx_ci")
    return stages.survivorship.join(healthy, [*MP, "policy_year"], "inner")


def commutation(df: DataFrame, interest: float) -> DataFrame:
    v = _v(interest)
    age = F.col("age")
    return df.withColumns({
        "dx": F.col("lx").cast("double") * _pow(v, age),
        "dx_d_": F.col("lx_d").cast("double") * _pow(v, age),
        "cx": F.col("dx_d").cast("double") * _pow(v, age + 1),
        "ci_cx": F.col("dx_ci").cast("double") * _pow(v, age + 1),
        "cx_": F.col("dx_d").cast("double") * _pow(v, age + F.lit(0.5)),
        "ci_cx_": F.col("dx_ci").cast("double") * _pow(v, age + F.lit(0.5)),
    })


def commutation_columns(spark: SparkSession, source_dir: str, interest: float = 0.035) -> DataFrame:
    """Discounted survival and exit factors per model point and year."""
    c = commutation(factors_with_healthy(spark, source_dir), interest)
    return c.select("age_buy", "sex", "ppp", "policy_year", "age", "dx", "dx_d_", "cx", "ci_cx")


def premium_annuity_factor(spark: SparkSession, source_dir: str, interest: float = 0.035) -> DataFrame:
    """Present value of 1 paid at the start of each payment year while in force."""
    stages = FT.stages_from_landing(spark, source_dir)
    v = _v(interest)
    term = stages.survivorship.where(F.col("policy_year") <= F.col("ppp"))
    return term.groupBy(*MP).agg(
        F.sum(F.col("lx").cast("double") * _pow(v, F.col("policy_year") - 1)).alias("annuity_factor"))


def benefit_columns(a: Assumptions = DEFAULT_ASSUMPTIONS) -> dict[str, Column]:
    """Benefit measures of a row, per unit of sum assured so that any sum fits the declared types.

    db1 illness benefit; db2_factor 1 before the nursing age and db2 the care benefit; db3 old-age benefit in the year the
    attained age reaches ``mb_time``; db4 death benefit; db5 1 while premiums are due and can be waived.
    """
    covered, cared_for = F.col("bpp_") == 1, F.col("age") < a.nursing_age
    amounts = {
        "db1": F.when(covered, F.lit(a.disability_ratio)),
        "db2_factor": F.when(cared_for, 1),
        "db2": F.when(covered & cared_for, F.lit(a.nursing_ratio)),
        "db3": F.when(covered & (F.col("age") == a.mb_time), F.lit(a.mb_ratio)),
        "db4": F.when(covered, 1),
        "db5": F.col("ppp_"),
    }
    return {name: F.coalesce(amount, F.lit(0)).cast(RATE) for name, amount in amounts.items()}


def discounted_flows(rows: DataFrame, interest: float) -> DataFrame:
    """``rows`` with each year's expected flows, discounted to issue.

    Adds ``benefits`` per unit of sum assured, and per unit of yearly premium: ``due`` from all policies in force,
    ``paid`` by the healthy among them, and ``kept`` after expenses (null without an expense loading).
    """
    at_start, at_end = _pow(_v(interest), F.col("policy_year") - 1), _pow(_v(interest), F.col("policy_year"))
    n = {c: F.col(c).cast("double") for c in ("lx", "lx_d", "dx_d", "dx_ci", "db1", "db2", "db3", "db4", "db5", "expense")}
    return rows.withColumns({
        "benefits": at_end * (n["dx_ci"] * (n["db1"] + n["db2"]) + n["dx_d"] * n["db4"]) + at_start * n["lx_d"] * n["db3"],
        "due": at_start * n["lx"] * n["db5"],
        "paid": at_start * n["lx_d"] * n["db5"],
        "kept": at_start * n["lx_d"] * n["db5"] * (1 - n["expense"]),
    })


def premiums(flows: DataFrame, sum_assured: int) -> DataFrame:
    """Level yearly premiums per model point from discounted flows.

    ``gross_premium`` = sum assured x benefits / premiums kept after expenses.  ``net_premium`` leaves expenses out, and
    ``waiver_premium`` is the part of it that pays for premiums waived on illness.
    """
    values = flows.groupBy(*MP).agg(*(F.sum(c).alias(c) for c in ("benefits", "due", "paid")),
                                    F.when(F.count("kept") == F.count("*"), F.sum("kept")).alias("kept"))
    benefits = F.lit(float(sum_assured)) * F.col("benefits")
    net, gross = benefits / F.col("paid"), benefits / F.col("kept")
    return values.select(*MP, F.col("benefits").alias("apv_benefit"), F.col("paid").alias("premium_annuity"), net.alias("net_premium"),
                         (net - benefits / F.col("due")).alias("waiver_premium"), (gross - net).alias("expense_premium"),
                         gross.alias("gross_premium"))


def _flows(spark: SparkSession, source_dir: str, a: Assumptions, basis: Basis) -> DataFrame:
    """Discounted flows of all model points on a basis, with benefits and expense loadings."""
    rows = factors_with_healthy(spark, source_dir, a.product(mortality_multiplier=basis.mortality))
    loadings = Landing(spark, source_dir).pre_add_exp_ratio.select("ppp", "r1", "r2", "r3", "r4", "r5", "r6_")
    rows = rows.join(loadings, "ppp", "left").withColumn("expense", FT.loading_column())
    return discounted_flows(rows.withColumns(benefit_columns(a)), basis.interest)


def net_premium_by_model_point(spark: SparkSession, source_dir: str,
                               assumptions: Assumptions = DEFAULT_ASSUMPTIONS) -> DataFrame:
    """Level annual net premium per model point for the sum assured, on the pricing basis.

    Also returns the present values behind it: of the benefits per unit of sum assured, and of one unit of premium a year.
    """
    basis = Basis.pricing(assumptions)
    rows = factors_with_healthy(spark, source_dir, assumptions.product()).withColumn("expense", F.lit(0))
    flows = discounted_flows(rows.withColumns(benefit_columns(assumptions)), basis.interest)
    return premiums(flows, assumptions.sa).select(*MP, "apv_benefit", "premium_annuity", "net_premium")


def gross_premium_table(spark: SparkSession, source_dir: str, assumptions: Assumptions = DEFAULT_ASSUMPTIONS) -> DataFrame:
    """Yearly gross premium per model point for the sum assured, on the pricing basis, with what it pays for.

    benefit_premium + waiver_premium + expense_premium = gross_premium.  A term without an expense loading has no gross
    premium.
    """
    found = premiums(_flows(spark, source_dir, assumptions, Basis.pricing(assumptions)), assumptions.sa)
    return found.select(*MP, F.lit(assumptions.sa).alias("sum_assured"), (F.col("net_premium") - F.col("waiver_premium")).alias("benefit_premium"),
                        "waiver_premium", "expense_premium", "gross_premium")


def policy_value_reserve(spark: SparkSession, source_dir: str,
                         assumptions: Assumptions = DEFAULT_ASSUMPTIONS) -> DataFrame:
    """Prospective policy value per healthy life at the start of each policy year, on the valuation basis.

    What future benefits are worth, less future gross premiums after expenses, all discounted to that year.  Premiums are
    those of the same basis, so the first value is 0.
    """
    basis = Basis.valuation(assumptions)
    flows = _flows(spark, source_dir, assumptions, basis)
    level = premiums(flows, assumptions.sa).select(*MP, "gross_premium")
    future = Window.partitionBy(*MP).orderBy("policy_year").rowsBetween(0, Window.unboundedFollowing)
    alive = F.col("lx_d").cast("double") * _pow(_v(basis.interest), F.col("policy_year") - 1)
    value = float(assumptions.sa) * F.sum("benefits").over(future) - F.col("gross_premium") * F.sum("kept").over(future)
    return flows.join(F.broadcast(level), MP).select(*MP, "policy_year", "age", "lx_d", "gross_premium",
                                                    F.when(alive > 0, value / alive).alias("reserve"))


def full_factor_table(spark: SparkSession, source_dir: str,
                      assumptions: Assumptions = DEFAULT_ASSUMPTIONS) -> DataFrame:
    """All 33 declared columns of the premium factor table; benefits are per unit of sum assured."""
    land = Landing(spark, source_dir)
    rows = factors_with_healthy(spark, source_dir, assumptions.product())
    base = commutation(rows, float(assumptions.interest_rate))
    exp = land.pre_add_exp_ratio.select("ppp", "r1", "r2", "r3", "r4", "r5", "r6_")
    base = base.join(exp, "ppp", "left").withColumn("expense", FT.loading_column())
    base = base.withColumns(benefit_columns(assumptions))
    casts = {c: F.col(c).cast(RATE) for c in ("cx", "cx_", "ci_cx", "ci_cx_", "dx", "dx_d_",
                                              "ppp_", "bpp_")}
    base = base.withColumns(casts)
    return base.select(*[F.col(c).cast(FULL_TYPES[c]).alias(c) if c in FULL_TYPES else F.col(c)
                         for c in FULL_COLUMNS])


def premium_reference_reconciliation(spark: SparkSession, source_dir: str,
                                     assumptions: Assumptions = DEFAULT_ASSUMPTIONS) -> DataFrame:
    """Computed gross premiums per 10,000 sum assured against the stored references.

    Standard premiums are computed on the pricing basis, policy-value premiums on the valuation basis.  Differences are
    computed minus reference.
    """
    land = Landing(spark, source_dir)
    computed = [premiums(_flows(spark, source_dir, assumptions, basis), 10_000).select(*MP, F.col("gross_premium").alias(name))
                for basis, name in ((Basis.pricing(assumptions), "computed_prem"), (Basis.valuation(assumptions), "computed_prem_cv"))]
    std = land.prem_std_real.select(*MP, F.col("prem").cast("double").alias("reference_prem"))
    ref_cv = land.prem_cv_real.select(*MP, F.col("prem_cv").cast("double").alias("reference_prem_cv"))
    out = computed[0].join(computed[1], MP).join(std, MP, "left").join(ref_cv, MP, "left")
    return out.select(
        *MP, "computed_prem", "reference_prem",
        (F.col("computed_prem") - F.col("reference_prem")).alias("prem_diff"),
        "computed_prem_cv", "reference_prem_cv",
        (F.col("computed_prem_cv") - F.col("reference_prem_cv")).alias("prem_cv_diff"),
    )


def actual_vs_expected_illness(spark: SparkSession, source_dir: str,
                               end_date: str = "2025-06-30") -> DataFrame:
    """Observed critical-illness claims against expected illness exits.

    Exposure: each eligible policy is observed in policy year t from anniversary t-1 to the earliest of anniversary t, its
    termination date and ``end_date``, as a fraction of the year.  Its first critical-illness claim while observed ends the
    healthy life, so the policy is exposed for the whole of that year and not after it.  Expected = sum of exposure x
    qx_ci(model point, t); actual = policies whose first such claim falls in policy year t.  ratio = actual / expected, null
    where nothing was expected.
    """
    land = Landing(spark, source_dir)
    end = F.lit(end_date).cast("date")
    pmap = P.eligible_policies(policy_model_point_map(spark, source_dir))
    bought = P.distinct_policies(land.policy_benefit).select(
        "pol_no", D.purchase_date().alias("purchase"))
    ends = P.termination_dates(P.policy_status(land.policy_benefit, land.policy_surrender))
    stop = F.least(end, F.coalesce(F.col("termination_date"), end))
    pols = (pmap.join(bought, "pol_no").join(ends, "pol_no", "left").withColumn("stop", stop)
            .where(F.col("stop") > F.col("purchase")))
    claims = land.claim_info.where(F.col("pol_no").isNotNull()).select(
        "pol_no", D.claim_date().alias("claim_date"), text.item_prefix("claim_item").alias("__p"))
    items = claims.select("__p").distinct().withColumn("__key", text.fold_key(text.nfkc(F.col("__p"))))
    ci = claims.join(items, "__p").where(F.col("__key").isin(*CRITICAL_ILLNESS_KEYS)).select("pol_no", "claim_date").distinct()
    first = ci.join(pols.select("pol_no", "purchase", "stop"), "pol_no").where(
        F.col("claim_date").between(F.col("purchase"), F.col("stop"))).groupBy("pol_no").agg(F.min("claim_date").alias("ill"))
    last = D.policy_year_on(F.col("purchase"), F.coalesce("ill", "stop"))
    years = pols.join(first, "pol_no", "left").select("*", last.alias("last"), F.explode(F.sequence(F.lit(1), last)).alias("policy_year"))
    falls_ill = F.col("ill").isNotNull() & (F.col("policy_year") == F.col("last"))
    start = D.anniversary(F.col("purchase"), F.col("policy_year") - 1)
    finish = D.anniversary(F.col("purchase"), F.col("policy_year"))
    observed = F.datediff(F.least(finish, F.col("stop")), start) / F.datediff(finish, start)
    by_point = years.groupBy("insur_code", *MP, "policy_year").agg(
        F.count(F.lit(1)).alias("policies_exposed"), F.sum(F.when(falls_ill, 1.0).otherwise(observed)).alias("exposure"),
        F.count_if(falls_ill).alias("actual"))
    rates = FT.stages_from_landing(spark, source_dir).net_rate.select(*MP, "policy_year", F.col("qx_ci").cast("double"))
    return by_point.join(F.broadcast(rates), [*MP, "policy_year"]).groupBy("insur_code", F.col("policy_year").cast("int").alias("policy_year")).agg(
        F.sum("policies_exposed").alias("policies_exposed"), F.sum("exposure").alias("exposure"),
        F.sum(F.col("exposure") * F.col("qx_ci")).alias("expected"), F.sum("actual").alias("actual"),
    ).withColumn("ae_ratio", F.try_divide(F.col("actual").cast("double"), F.col("expected")))


def in_force_reserve_by_product(spark: SparkSession, source_dir: str,
                                valuation_date: str = "2025-06-30",
                                assumptions: Assumptions = DEFAULT_ASSUMPTIONS) -> DataFrame:
    """Total prospective reserve held for the in-force book at a valuation date.

    Each eligible policy in force at the valuation date (pol_flag 1 after the
    surrender merge, purchased on or before the date, within its cover) is in
    policy year t = 1 + anniversaries passed; it holds the model point's
    policy value V(t) for the sum assured, as a healthy life.  Policies are counted
    per (product, model point, t) first, so the book is never joined row by row
    to the reserve table.
    """
    land = Landing(spark, source_dir)
    val = F.lit(valuation_date).cast("date")
    pmap = P.eligible_policies(policy_model_point_map(spark, source_dir))
    bought = P.distinct_policies(land.policy_benefit).select(
        "pol_no", D.purchase_date().alias("purchase"))
    status = P.policy_status(land.policy_benefit, land.policy_surrender).select("pol_no", "pol_flag")
    pols = pmap.join(bought, "pol_no").join(status, "pol_no").where(
        (F.col("pol_flag") == 1) & (F.col("purchase") <= val))
    pols = pols.withColumn("policy_year", D.policy_year_on(F.col("purchase"), val))
    counts = pols.groupBy("insur_code", *MP, "policy_year").agg(F.count(F.lit(1)).alias("n"))
    reserves = policy_value_reserve(spark, source_dir, assumptions).select(*MP, "policy_year", "reserve")
    j = counts.join(F.broadcast(reserves), [*MP, "policy_year"], "inner")
    return j.groupBy("insur_code").agg(
        F.sum("n").cast("bigint").alias("policies"),
        F.sum(F.col("n") * F.col("reserve")).alias("reserve"))
