"""Product rules and pricing assumptions.

``Product`` holds what decides the shape of the factor grid (sexes, payment
terms, issue-age limits, maturity age) and the constants carried on every grid
row.  ``Assumptions`` is the full one-row table of named pricing constants.
Every derived limit (last rate age, longest series, grid size) comes from these
fields, so no age or term is hard-coded elsewhere.
"""

from __future__ import annotations

from dataclasses import dataclass, fields
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Decimal types of the warehouse.
RATE = T.DecimalType(17, 12)
INTEREST = T.DecimalType(6, 4)
MULTIPLIER = T.DecimalType(6, 4)


@dataclass(frozen=True)
class Product:
    """Sellable combinations and grid constants of one product.

    A model point is (age_buy, sex, ppp) with
    ``min_issue_age <= age_buy <= pay_end_age - ppp``; it is projected for
    policy years ``1 .. maturity_age - age_buy``.
    """

    sexes: tuple[str, ...] = ("M", "F")
    terms: tuple[int, ...] = (10, 15, 20, 30)
    min_issue_age: int = 18
    pay_end_age: int = 70
    maturity_age: int = 106
    nursing_age: int = 75
    interest_rate: Decimal = Decimal("0.0350")
    sum_assured: int = 10000
    mortality_multiplier: Decimal = Decimal("1")

    @property
    def last_rate_age(self) -> int:
        """Highest attained age that carries a death rate (maturity age - 1)."""
        return self.maturity_age - 1

    def max_issue_age(self, term: int) -> int:
        return self.pay_end_age - term

    @property
    def max_series_length(self) -> int:
        return self.maturity_age - self.min_issue_age

    def model_point_count(self) -> int:
        return sum(
            max(0, self.max_issue_age(n) - self.min_issue_age + 1) for n in self.terms
        ) * len(self.sexes)

    def grid_row_count(self) -> int:
        """Exact number of grid rows, computed from the rules alone.

        This is the proven size bound used before broadcasting any
        per-model-point table: it does not depend on the data.
        """
        per_sex = 0
        for n in self.terms:
            for age in range(self.min_issue_age, self.max_issue_age(n) + 1):
                per_sex += max(0, self.maturity_age - age)
        return per_sex * len(self.sexes)

    def eligible(self, ppp: Column, age_buy: Column) -> Column:
        """True when a policy's term and issue age are sellable; false on nulls."""
        ok = (
            ppp.isin(*self.terms)
            & age_buy.isNotNull()
            & (age_buy >= F.lit(self.min_issue_age))
            & (age_buy <= F.lit(self.pay_end_age) - ppp)
        )
        return F.coalesce(ok, F.lit(False))


@dataclass(frozen=True)
class Assumptions:
    """The named pricing constants of the warehouse, with their default values.

    Only interest_rate, sa, mort_ratio_prem, b_time2_t (maturity age) and
    nursing_age feed the premium factor table; the others are published for the
    benefit, reserve and policy-value calculations.
    """

    interest_rate: Decimal = Decimal("0.035")
    interest_rate_cv: Decimal = Decimal("0.055")
    acci_qx: Decimal = Decimal("0.0004")
    rdr: Decimal = Decimal("0.115")
    sa: int = 10000
    average_size: int = 0
    mort_ratio_prem: Decimal = Decimal("1")
    mort_ratio_rsv: Decimal = Decimal("1")
    mort_ratio_cv: Decimal = Decimal("1")
    ci_ratio: Decimal = Decimal("1")
    b_time1_b: int = 6
    b_time1_t: int = 59
    b_ratio_1: Decimal = Decimal("0.1")
    b_time2_b: int = 60
    b_time2_t: int = 106
    b_ratio_2: Decimal = Decimal("0.1")
    mb_time: int = 70
    mb_ratio: Decimal = Decimal("0.2")
    rb_per: Decimal = Decimal("0.7")
    tb_per: Decimal = Decimal("0.7")
    disability_ratio: Decimal = Decimal("1")
    nursing_ratio: Decimal = Decimal("0.1")
    nursing_age: int = 75

    def product(self, **overrides) -> Product:
        """The grid rules implied by these assumptions."""
        base = dict(
            maturity_age=self.b_time2_t,
            nursing_age=self.nursing_age,
            interest_rate=self.interest_rate,
            sum_assured=self.sa,
            mortality_multiplier=self.mort_ratio_prem,
        )
        base.update(overrides)
        return Product(**base)

    def as_columns(self) -> list[Column]:
        cols = []
        for f in fields(self):
            value = getattr(self, f.name)
            if isinstance(value, Decimal):
                cols.append(F.lit(value).cast(T.DecimalType(10, 4)).alias(f.name))
            else:
                cols.append(F.lit(value).cast(T.IntegerType()).alias(f.name))
        return cols


def assumption_table(spark: SparkSession, assumptions: Assumptions | None = None) -> DataFrame:
    """One row holding every named assumption as a typed column."""
    assumptions = assumptions or Assumptions()
    return spark.range(1).select(*assumptions.as_columns())


def decimal_literal(value: Decimal | str | int, dtype: T.DecimalType) -> Column:
    """A typed decimal literal built from text, never from a binary float."""
    return F.lit(Decimal(str(value))).cast(dtype)


DEFAULT_PRODUCT = Product()
DEFAULT_ASSUMPTIONS = Assumptions()

__all__ = [
    "Assumptions",
    "DEFAULT_ASSUMPTIONS",
    "DEFAULT_PRODUCT",
    "INTEREST",
    "MULTIPLIER",
    "Product",
    "RATE",
    "assumption_table",
    "decimal_literal",
]
