"""Fixed-point rules for actuarial factors.

Spark silently drops fraction digits when a decimal product would exceed 38
digits, and a conditional over two decimal types takes the narrower scale.  The
helpers here narrow every operand to a declared type first, so each product has
a known, sufficient width whatever ``spark.sql.decimalOperations.*`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Published rate or factor: 12 places (rounded half up by cast).
RATE = T.DecimalType(17, 12)
# A rate or survival factor inside a fold: |value| < 10.
FACTOR = T.DecimalType(14, 12)
# Running state of a fold: 20 places, so rounding per step stays ~1e-20.
STATE = T.DecimalType(22, 20)
# Exact sums of published 12-place values over many rows.
TOTAL = T.DecimalType(38, 12)
# Sums of money amounts.
MONEY_TOTAL = T.DecimalType(26, 4)


def as_rate(col: Column) -> Column:
    """Round half up to the published 12 places."""
    return col.cast(RATE)


def gate(flag: Column, value: Column, dtype: T.DecimalType = RATE) -> Column:
    """``value`` where ``flag`` is 1, else 0, typed ``dtype`` (no widening multiply)."""
    return F.when(flag == 1, value.cast(dtype)).otherwise(F.lit(0).cast(dtype))


def step(state: Column, factor: Column) -> Column:
    """One fold step: state x factor, rounded back to the state type."""
    return (state.cast(STATE) * factor.cast(FACTOR)).cast(STATE)
