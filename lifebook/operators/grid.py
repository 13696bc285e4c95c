"""The premium factor grid: dimensions, model points and policy-year expansion.

The grid is generated, not read: its size follows from the product rules
alone (274 model points and 19,338 rows for the default product), which is
what lets later steps broadcast per-model-point tables with a proven bound.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lifebook.assumptions import DEFAULT_PRODUCT, INTEREST, Product

MODEL_POINT = ("age_buy", "sex", "ppp")
GRID_COLUMNS = (
    "age_buy", "nursing_age", "sex", "t_age", "ppp", "bpp",
    "interest_rate", "sa", "policy_year", "age",
)


def range_dimension(spark: SparkSession, name: str, lo: int, hi: int) -> DataFrame:
    """One int row per value in ``lo .. hi`` (inclusive)."""
    return spark.range(lo, hi + 1, numPartitions=1).select(F.col("id").cast("int").alias(name))


def enum_dimension(spark: SparkSession, name: str, values: Iterable, dtype: str) -> DataFrame:
    """One row per listed value."""
    lits = [F.lit(v).cast(dtype) for v in values]
    return spark.range(1, numPartitions=1).select(F.explode(F.array(*lits)).alias(name))


def dimension_cross_join(*dims: DataFrame) -> DataFrame:
    """Cartesian product of small generated dimensions."""
    out = dims[0]
    for d in dims[1:]:
        out = out.crossJoin(F.broadcast(d))
    return out


def eligibility_range_join(terms: DataFrame, ages: DataFrame, product: Product) -> DataFrame:
    """Issue ages whose payments end by the pay-end age, per term (theta join)."""
    cond = (ages["age_buy"] >= F.lit(product.min_issue_age)) & (
        ages["age_buy"] <= F.lit(product.pay_end_age) - terms["ppp"]
    )
    return terms.join(F.broadcast(ages), cond, "inner")


def model_points(spark: SparkSession, product: Product = DEFAULT_PRODUCT) -> DataFrame:
    """Every sellable (age_buy, sex, ppp)."""
    sex = enum_dimension(spark, "sex", product.sexes, "string")
    ppp = enum_dimension(spark, "ppp", product.terms, "int")
    hi = product.pay_end_age - min(product.terms)
    ages = range_dimension(spark, "age_buy", product.min_issue_age, hi)
    return eligibility_range_join(dimension_cross_join(sex, ppp), ages, product).select(*MODEL_POINT)


def cover_term(product: Product, age_buy: Column | None = None) -> Column:
    """Years of cover: maturity age minus issue age."""
    a = F.col("age_buy") if age_buy is None else age_buy
    return (F.lit(product.maturity_age) - a).cast("int")


def policy_year_expansion(df: DataFrame, product: Product = DEFAULT_PRODUCT) -> DataFrame:
    """One copy of each row per policy year ``1 .. maturity_age - age_buy``.

    Rows with no year of cover are dropped first (``sequence(1, 0)`` would
    count down).  Also adds the attained age.
    """
    term = cover_term(product)
    return (
        df.where(term >= 1)
        .withColumn("policy_year", F.explode(F.sequence(F.lit(1), term)))
        .withColumn("age", (F.col("age_buy") + F.col("policy_year") - 1).cast("int"))
    )


def attach_assumptions(df: DataFrame, product: Product = DEFAULT_PRODUCT) -> DataFrame:
    """Put the grid constants on every row as typed literals."""
    return df.withColumns(
        {
            "nursing_age": F.lit(product.nursing_age).cast("int"),
            "t_age": F.lit(product.maturity_age).cast("int"),
            "bpp": cover_term(product),
            "interest_rate": F.lit(product.interest_rate).cast(INTEREST),
            "sa": F.lit(product.sum_assured).cast("int"),
        }
    )


def derive_term_and_age(df: DataFrame, product: Product = DEFAULT_PRODUCT) -> DataFrame:
    """Cover term and attained age from issue age and policy year."""
    return df.withColumns(
        {
            "bpp": cover_term(product),
            "age": (F.col("age_buy") + F.col("policy_year") - 1).cast("int"),
        }
    )


def projection_grid(spark: SparkSession, product: Product = DEFAULT_PRODUCT) -> DataFrame:
    """The ten-dimension grid, one row per model point and policy year."""
    grid = policy_year_expansion(model_points(spark, product), product)
    return attach_assumptions(grid, product).select(*GRID_COLUMNS)
