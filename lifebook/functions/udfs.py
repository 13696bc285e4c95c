"""Extension points for callers' own Python logic.

Jobs in this package use built-in expressions only.  These helpers let a
caller plug in a Python function when no built-in can express it:

* :func:`register_scalar` - a row-wise function, Arrow-batched, callable from
  SQL and the DataFrame API; null in gives null out unless the function
  handles nulls itself.
* :func:`register_window_aggregate` - a pandas Series -> scalar aggregate that
  can be evaluated over an ordered window frame.  Over a growing frame it
  re-reads the whole prefix for every row, so it suits short series only; the
  folds in :mod:`lifebook.operators.recurrence` are the scalable form.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def register_scalar(spark: SparkSession, name: str, fn: Callable, return_type: T.DataType):
    """Register ``fn`` (one value per argument) as SQL function ``name``."""

    def null_safe(*args):
        return None if any(a is None for a in args) else fn(*args)

    udf = F.udf(null_safe, return_type, useArrow=True)
    spark.udf.register(name, udf)
    return udf


def register_window_aggregate(spark: SparkSession, name: str,
                              fn: Callable[..., object], return_type: T.DataType):
    """Register a Series -> scalar aggregate usable with ``OVER (...)``.

    ``fn`` must carry type hints: one ``pd.Series`` per argument and a scalar
    return, which is how Spark recognises an aggregate.
    """
    aggregate = F.pandas_udf(fn, return_type)
    spark.udf.register(name, aggregate)
    return aggregate


def halving_of_frame(values: pd.Series, seeds: pd.Series) -> float:
    """Smoothing of one frame: the first seed, then (s + v) / 2 for later values."""
    s = float(seeds.iloc[0])
    for v in values.iloc[1:]:
        s = (s + float(v)) / 2
    return s


def median_slope(months: pd.Series, values: pd.Series) -> float:
    """The median change per month over all pairs of months; no number for a single one."""
    earlier, later = np.triu_indices(len(months), 1)
    x, y = months.to_numpy(float), values.to_numpy(float)
    return float(np.median((y[later] - y[earlier]) / (x[later] - x[earlier]))) if len(earlier) else float("nan")
