"""Sampling and surrender scoring over the policy book."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    Imputer, OneHotEncoder, QuantileDiscretizer, StandardScaler, StringIndexer, VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifebook.functions import dates as D
from lifebook.operators import cleaning
from lifebook.operators import policies as P
from lifebook.plans.book import policy_model_point_map
from lifebook.sources.landing import Landing
from lifebook.sources.warehouse import shared_dir

# Buckets of the random key used to find each stratum's cut-off exactly.
SAMPLE_BUCKETS = 4096


def uniform_key(col: str, seed: int) -> Column:
    """A reproducible uniform number in [0, 1) from a row key and a seed."""
    h = F.xxhash64(F.col(col), F.lit(seed))
    return (F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52))


def stratified_sample(df: DataFrame, stratum: str, key: str, fraction: float, seed: int,
                      buckets: int = SAMPLE_BUCKETS) -> DataFrame:
    """Exactly round(n x fraction) rows (halves up) from each stratum of n rows.

    Rows are ranked by a seeded hash of ``key``.  Instead of ranking a whole
    stratum in one window, rows are counted per (stratum, hash bucket); only
    the bucket holding each stratum's cut-off is ranked row by row.
    """
    keyed = df.withColumn("__u", uniform_key(key, seed)).withColumn(
        "__b", F.floor(F.col("__u") * buckets).cast("int"))
    hist = keyed.groupBy(stratum, "__b").agg(F.count(F.lit(1)).alias("__cnt"))
    w = Window.partitionBy(stratum).orderBy("__b")
    hist = hist.withColumns({
        "__before": F.coalesce(F.sum("__cnt").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                               F.lit(0)),
        "__total": F.sum("__cnt").over(Window.partitionBy(stratum)),
    }).withColumn("__want", F.floor(F.col("__total") * F.lit(fraction) + F.lit(0.5)))
    hist = hist.withColumn("__take", F.least(F.col("__cnt"),
                                             F.greatest(F.col("__want") - F.col("__before"), F.lit(0))))
    hist = hist.where(F.col("__take") > 0).select(stratum, "__b", "__cnt", "__take")
    j = keyed.join(hist, [stratum, "__b"], "inner")
    whole = j.where(F.col("__take") == F.col("__cnt"))
    part = j.where(F.col("__take") < F.col("__cnt"))
    rank = F.row_number().over(Window.partitionBy(stratum, "__b").orderBy("__u", key))
    part = part.withColumn("__r", rank).where(F.col("__r") <= F.col("__take")).drop("__r")
    return whole.unionByName(part).drop("__u", "__b", "__cnt", "__take")


def stratified_policy_sample(spark: SparkSession, source_dir: str, fraction: float = 0.01,
                             seed: int = 42) -> DataFrame:
    """A reproducible sample of eligible policies, stratified by payment term."""
    pmap = P.eligible_policies(policy_model_point_map(spark, source_dir))
    return stratified_sample(pmap, "ppp", "pol_no", fraction, seed).select(*P.MAP_COLUMNS)


def surrender_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eligible policies with label (terminated) and the allowed features."""
    land = Landing(spark, source_dir)
    pmap = P.eligible_policies(policy_model_point_map(spark, source_dir))
    status = P.policy_status(land.policy_benefit, land.policy_surrender).select("pol_no", "pol_flag")
    bought = P.distinct_policies(land.policy_benefit).select(
        "pol_no", F.year(D.purchase_date()).cast("double").alias("purchase_year"))
    income = cleaning.client_dimension(land.policy_client).select("user_id", "income")
    df = pmap.join(status, "pol_no", "left").join(bought, "pol_no", "left").join(income, "user_id", "left")
    return df.select(
        "pol_no", "sex", "insur_code", F.col("ppp").cast("string").alias("ppp_level"),
        F.col("age_buy").cast("double").alias("age_buy"),
        "purchase_year",
        F.log1p(F.col("income").cast("double")).alias("log_income"),
        F.col("income").isNull().cast("double").alias("income_missing"),
        (F.col("pol_flag") == 0).cast("double").alias("label"),
        F.col("pol_no").endswith("0").alias("holdout"),
    )


def surrender_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surrender score in [0, 1] per eligible policy (logistic regression).

    Trained on policies whose number does not end in 0; those ending in 0 are
    held out for evaluation.  Features: issue age, sex, payment term, product,
    purchase year and log income (imputed, with a missing flag), each numeric
    feature also as deciles so the linear model can follow bends.  The feature
    table is checkpointed once, since fitting passes over it several times.
    """
    shared_dir(spark)
    df = surrender_features(spark, source_dir).checkpoint()
    cats = ["sex", "insur_code", "ppp_level"]
    binned = ["log_income_f", "age_buy", "purchase_year_f"]
    stages = [
        StringIndexer(inputCols=cats, outputCols=[c + "_i" for c in cats], handleInvalid="keep"),
        Imputer(inputCols=["log_income", "purchase_year"], outputCols=["log_income_f", "purchase_year_f"],
                strategy="median"),
        QuantileDiscretizer(inputCols=binned, outputCols=[c + "_q" for c in binned], numBuckets=10,
                            relativeError=0.001, handleInvalid="keep"),
        OneHotEncoder(inputCols=[c + "_i" for c in cats] + [c + "_q" for c in binned],
                      outputCols=[c + "_v" for c in cats] + [c + "_qv" for c in binned],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["age_buy", "purchase_year_f", "log_income_f", "income_missing"]
                        + [c + "_v" for c in cats] + [c + "_qv" for c in binned],
                        outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=20, regParam=0.001),
    ]
    model = Pipeline(stages=stages).fit(df.where(~F.col("holdout")))
    scored = model.transform(df)
    return scored.select("pol_no", vector_to_array("probability")[1].alias("score"))
