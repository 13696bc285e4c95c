"""Decrement rates on grid rows: flags, rate-table lookups and the four rates.

Rates are exact decimals.  Input rates have 8 places and the multiplier 4, so
``qx`` is exact at 12 places; ``qx_d`` is the only rounded rate.  Flags gate a
value with ``when`` instead of multiplying by an int column, which would widen
the decimal type by 11 digits per multiply.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifebook.assumptions import DEFAULT_PRODUCT, MULTIPLIER, Product
from lifebook.functions.decimals import RATE, gate
from lifebook.sources.landing import ILLNESS_RATE_COLUMNS, MORTALITY_RATE_COLUMNS

RATE_COLUMNS = ("qx", "kx", "qx_ci", "qx_d")


def period_flags(df: DataFrame) -> DataFrame:
    """Adds ppp_ (year within the payment term) and bpp_ (year within cover)."""
    return df.withColumns(
        {
            "ppp_": F.when(F.col("policy_year") <= F.col("ppp"), 1).otherwise(0),
            "bpp_": F.when(F.col("policy_year") <= F.col("bpp"), 1).otherwise(0),
        }
    )


def bounded_rate_tables(
    mortality: DataFrame, illness: DataFrame, product: Product = DEFAULT_PRODUCT
) -> tuple[DataFrame, DataFrame]:
    """The rate rows a grid can reference: ages min_issue_age .. maturity_age - 1.

    Once the tables pass validation (each age at most once) this is at most
    ``maturity_age - min_issue_age`` rows each, independent of the book size,
    which is the bound that justifies broadcasting them.
    """
    lo, hi = product.min_issue_age, product.maturity_age - 1
    mort = mortality.select("age", "cl1", "cl2").where(F.col("age").between(lo, hi))
    ill = illness.select("age", *ILLNESS_RATE_COLUMNS).where(F.col("age").between(lo, hi))
    return mort, ill


def rate_table_lookup(
    df: DataFrame, mortality: DataFrame, illness: DataFrame, product: Product = DEFAULT_PRODUCT
) -> DataFrame:
    """Inner equi-joins on attained age to the life and illness tables.

    A missing age drops the row; a repeated age repeats it (the fold that
    follows rejects both).
    """
    mort, ill = bounded_rate_tables(mortality, illness, product)
    return df.join(F.broadcast(mort), "age", "inner").join(F.broadcast(ill), "age", "inner")


def _male() -> Column:
    return F.coalesce(F.col("sex") == F.lit("M"), F.lit(False))


def mortality_rate(df: DataFrame, multiplier: Decimal | Column | None = None,
                   product: Product = DEFAULT_PRODUCT) -> DataFrame:
    """qx: sex-specific death rate, 0 beyond the last rate age, times multiplier."""
    if multiplier is None:
        multiplier = product.mortality_multiplier
    m = multiplier if isinstance(multiplier, Column) else F.lit(Decimal(str(multiplier)))
    base = F.when(
        F.col("age") <= product.last_rate_age,
        F.when(_male(), F.col("cl1")).otherwise(F.col("cl2")),
    ).otherwise(F.lit(0).cast("decimal(10,8)"))
    return df.withColumn("qx", gate(F.col("bpp_"), base * m.cast(MULTIPLIER)))


def illness_death_share(df: DataFrame, product: Product = DEFAULT_PRODUCT) -> DataFrame:
    """kx: share of deaths caused by illness, 0 beyond the last rate age."""
    base = F.when(
        F.col("age") <= product.last_rate_age,
        F.when(_male(), F.col("k_male")).otherwise(F.col("k_female")),
    ).otherwise(F.lit(0).cast("decimal(10,8)"))
    return df.withColumn("kx", gate(F.col("bpp_"), base))


def illness_rate(df: DataFrame) -> DataFrame:
    """qx_ci: sex-specific critical-illness incidence while covered, no age cut-off."""
    base = F.when(_male(), F.col("male")).otherwise(F.col("female"))
    return df.withColumn("qx_ci", gate(F.col("bpp_"), base))


def net_mortality_rate(df: DataFrame, product: Product = DEFAULT_PRODUCT) -> DataFrame:
    """qx_d: death rate net of illness, rounded half up to 12 places.

    At the last rate age every remaining life exits, so the net rate is
    ``qx - qx_ci`` there (not clamped; it may be negative); elsewhere it is
    ``qx * (1 - kx)``.
    """
    last = (F.col("qx") - F.col("qx_ci")).cast(RATE)
    other = (F.col("qx") * (F.lit(1) - F.col("kx"))).cast(RATE)
    value = F.when(F.col("age") == product.last_rate_age, last).otherwise(other)
    return df.withColumn("qx_d", gate(F.col("bpp_"), value))


def decrement_rates(df: DataFrame, multiplier: Decimal | Column | None = None,
                    product: Product = DEFAULT_PRODUCT) -> DataFrame:
    """All four rates on rows that already carry the rate-table columns and flags."""
    out = mortality_rate(df, multiplier, product)
    out = illness_death_share(out, product)
    out = illness_rate(out)
    return net_mortality_rate(out, product)


def rate_table_problems(mortality: DataFrame, illness: DataFrame,
                        product: Product = DEFAULT_PRODUCT) -> DataFrame:
    """One row per (table_name, age, problem) found in the two rate tables.

    Problems: 'missing' (no row for an age in 0 .. last rate age), 'repeated',
    'null_rate' and 'out_of_range' (outside [0, 1]).  Other ages are ignored.
    """
    spark = mortality.sparkSession
    hi = product.last_rate_age
    ages = spark.range(0, hi + 1, numPartitions=1).select(F.col("id").cast("int").alias("age"))

    def problems(name: str, df: DataFrame, rate_cols: tuple[str, ...]) -> DataFrame:
        df = df.where(F.col("age").between(0, hi))
        any_null = F.greatest(*[F.col(c).isNull().cast("int") for c in rate_cols]) == 1
        any_out = F.greatest(
            *[F.coalesce(((F.col(c) < 0) | (F.col(c) > 1)).cast("int"), F.lit(0)) for c in rate_cols]
        ) == 1
        per_age = df.groupBy("age").agg(
            F.count(F.lit(1)).alias("n"),
            F.max(any_null.cast("int")).alias("has_null"),
            F.max(any_out.cast("int")).alias("has_out"),
        )
        joined = F.broadcast(ages).join(per_age, "age", "left")
        flagged = joined.select(
            "age",
            F.explode(
                F.array_compact(
                    F.array(
                        F.when(F.col("n").isNull(), F.lit("missing")),
                        F.when(F.col("n") > 1, F.lit("repeated")),
                        F.when(F.col("has_null") == 1, F.lit("null_rate")),
                        F.when(F.col("has_out") == 1, F.lit("out_of_range")),
                    )
                )
            ).alias("problem"),
        )
        return flagged.select(F.lit(name).alias("table_name"), F.col("age").cast("int"), "problem")

    return problems("mort_10_13", mortality, MORTALITY_RATE_COLUMNS).unionByName(
        problems("dd_table", illness, ILLNESS_RATE_COLUMNS)
    )


class RateTableError(ValueError):
    """The rate tables are incomplete or unsound; factor jobs must not run."""


def require_sound_rate_tables(mortality: DataFrame, illness: DataFrame,
                              product: Product = DEFAULT_PRODUCT) -> None:
    """Fail fast when any rate-table problem exists (reads a handful of rows)."""
    found = rate_table_problems(mortality, illness, product).take(5)
    if found:
        listed = ", ".join(f"{r.table_name} age {r.age}: {r.problem}" for r in found)
        raise RateTableError(f"rate tables are not sound: {listed}")
