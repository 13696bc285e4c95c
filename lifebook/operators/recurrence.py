"""Ordered recurrences per series: survivorship, healthy lives, smoothing.

Spark has no decimal running product, so each series is folded with the
higher-order ``aggregate`` function over its rows sorted by period.  That is
one hash exchange on the series keys and no Python.  The fold is meant for
series whose length is bounded by the product rules (a model point has at most
``maturity_age - min_issue_age`` years); per-policy projections join policies to
the folded model-point table instead of folding every policy.

A series whose periods are not exactly 1..n fails the job via ``raise_error``:
a missing or repeated rate age would otherwise shift every later state.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lifebook.functions.decimals import FACTOR, RATE, STATE, step

_ROWS = "__rows"


def _series(df: DataFrame, keys: Sequence[str], order: str) -> tuple[DataFrame, list[str]]:
    """Group rows into one array per series, sorted by the order column."""
    others = [c for c in df.columns if c not in keys and c != order]
    packed = F.struct(F.col(order).alias(order), *[F.col(c) for c in others])
    grouped = df.groupBy(*keys).agg(F.array_sort(F.collect_list(packed)).alias(_ROWS))
    return grouped, others


def _require_periods(rows: Column, order: str, what: str) -> Column:
    """The rows unchanged when their periods are exactly 1..n, else an error."""
    periods = F.transform(rows, lambda r: r[order].cast("int"))
    expected = F.sequence(F.lit(1), F.size(rows))
    return F.when(periods == expected, rows).otherwise(
        F.raise_error(F.lit(f"{what}: a series does not run through periods 1..n exactly once"))
    )


def seed_first_period(df: DataFrame, period: str, seeds: dict[str, Column]) -> DataFrame:
    """Initial-state columns on the first period, null elsewhere."""
    return df.withColumns({k: F.when(F.col(period) == 1, v) for k, v in seeds.items()})


def survival_fold(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    factor: Callable[[Column], Column],
    outputs: dict[str, Callable[[Column, Column], Column]],
    seed: Column | None = None,
    what: str = "survival fold",
    strict: bool = True,
) -> DataFrame:
    """Running product of per-period survival factors, lagged by one period.

    ``state(1) = seed`` (default 1) and ``state(t) = state(t-1) * factor(row t-1)``
    where ``factor`` maps a row struct to its survival factor.  The state keeps
    20 decimal places per step.  ``outputs`` maps new column names to
    ``f(state, row)``; each is rounded half up to 12 places.  With ``strict``
    (the default) a series whose periods are not exactly 1..n fails the job;
    otherwise rows are folded by position, as a diagnostic count needs.
    """
    grouped, _ = _series(df, keys, order)
    rows = _require_periods(F.col(_ROWS), order, what) if strict else F.col(_ROWS)
    start = F.array((F.lit(1) if seed is None else seed).cast(STATE))
    states = F.aggregate(
        rows,
        start,
        lambda acc, r: F.concat(acc, F.array(step(F.element_at(acc, -1), factor(r).cast(FACTOR)))),
    )
    staged = grouped.select(*keys, rows.alias(_ROWS), states.alias("__states"))
    zipped = F.transform(
        F.col(_ROWS),
        lambda r, i: r.withField("__state", F.element_at(F.col("__states"), i + 1)),
    )
    exploded = staged.select(*keys, F.inline(zipped))
    state = F.col("__state")
    row = F.struct(*[F.col(c) for c in exploded.columns if c != "__state"])
    result = exploded.withColumns({name: fn(state, row).cast(RATE) for name, fn in outputs.items()})
    return result.drop("__state")


def in_force_survivorship(
    df: DataFrame, keys: Sequence[str], order: str = "policy_year", rate: str = "qx",
    out: str = "lx", strict: bool = True,
) -> DataFrame:
    """lx(1) = 1; lx(t) = lx(t-1) * (1 - qx(t-1)), rounded once to 12 places."""
    return survival_fold(
        df, keys, order,
        factor=lambda r: F.lit(1) - r[rate],
        outputs={out: lambda s, r: s},
        what="in-force survivorship",
        strict=strict,
    )


def healthy_lives_projection(
    df: DataFrame, keys: Sequence[str], order: str = "policy_year",
    death: str = "qx_d", illness: str = "qx_ci",
) -> DataFrame:
    """Two-decrement table: healthy lives and exits by death and by illness.

    lx_d(1) = 1; lx_d(t) = lx_d(t-1) - dx_d(t-1) - dx_ci(t-1), with
    dx_d(t) = lx_d(t) * qx_d(t) and dx_ci(t) = lx_d(t) * qx_ci(t).  Substituting
    gives lx_d(t) = lx_d(t-1) * (1 - qx_d(t-1) - qx_ci(t-1)), the same kernel as
    survivorship.
    """
    return survival_fold(
        df, keys, order,
        factor=lambda r: F.lit(1) - r[death] - r[illness],
        outputs={
            "lx_d": lambda s, r: s,
            "dx_d": lambda s, r: s * r[death].cast(FACTOR),
            "dx_ci": lambda s, r: s * r[illness].cast(FACTOR),
        },
        what="healthy lives",
    )


def seeded_smoothing(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] | str, value: str, seed: str,
    out: str = "smoothed",
) -> DataFrame:
    """Exponential smoothing with weight 1/2, started from a seed.

    Per series in order: s(1) = seed of the first row; s(i) = (s(i-1) + v(i)) / 2.
    The first row's value is not used.  Computed in doubles by one fold per
    series; meant for bounded series (see ``lifebook.operators.scan`` for
    per-policy claim series of any length).
    """
    order = [order] if isinstance(order, str) else list(order)
    others = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others])
    grouped = df.groupBy(*keys).agg(F.array_sort(F.collect_list(packed)).alias(_ROWS))
    rows = F.col(_ROWS)
    first = F.element_at(rows, 1)[seed].cast(T.DoubleType())
    tail = F.slice(rows, 2, F.greatest(F.size(rows) - 1, F.lit(0)))
    states = F.aggregate(
        tail, F.array(first),
        lambda acc, r: F.concat(
            acc, F.array((F.element_at(acc, -1) + r[value].cast(T.DoubleType())) / F.lit(2.0))
        ),
    )
    staged = grouped.select(*keys, rows.alias(_ROWS), states.alias("__states"))
    zipped = F.transform(F.col(_ROWS), lambda r, i: r.withField(out, F.element_at(F.col("__states"), i + 1)))
    return staged.select(*keys, F.inline(zipped))


__all__ = [
    "healthy_lives_projection",
    "in_force_survivorship",
    "seed_first_period",
    "seeded_smoothing",
    "survival_fold",
]
