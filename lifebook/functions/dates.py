"""Date parsing and calendar arithmetic as JVM-side column expressions.

Source systems deliver dates as text in several layouts.  A value parses only
when it matches one accepted layout exactly (checked by a regular expression)
and names a real calendar date and time; anything else becomes null, never an
error, so one bad row cannot stop a job.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts, as Spark datetime patterns.
CLAIM_DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "yyyyMMdd")
PURCHASE_TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy/MM/dd HH:mm", "yyyyMMdd")
BIRTHDAY_FORMATS = ("yyyy-MM-dd", "yyyyMMdd", "yyyy/MM/dd")
ISO_DATE_FORMATS = ("yyyy-MM-dd",)
REGISTER_DATE_FORMATS = ("yyyy-MM-dd", "yyyyMMdd")

_FIELD = re.compile(r"yyyy|MM|dd|HH|mm|ss")


def _layout_regex(pattern: str) -> str:
    """Anchored regex accepting exactly the digit layout of a datetime pattern."""
    out, pos = [], 0
    for m in _FIELD.finditer(pattern):
        out.append(re.escape(pattern[pos : m.start()]))
        out.append(r"\d{4}" if m.group() == "yyyy" else r"\d{2}")
        pos = m.end()
    out.append(re.escape(pattern[pos:]))
    return "^" + "".join(out) + "$"


def parse_timestamp(col: Column | str, formats: tuple[str, ...]) -> Column:
    """First layout that matches and parses, as a timestamp; null otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    attempts = [
        F.when(c.rlike(_layout_regex(fmt)), F.try_to_timestamp(c, F.lit(fmt)))
        for fmt in formats
    ]
    return F.coalesce(*attempts) if len(attempts) > 1 else attempts[0]


def parse_date(col: Column | str, formats: tuple[str, ...]) -> Column:
    """Like :func:`parse_timestamp`, truncated to the calendar date."""
    return F.to_date(parse_timestamp(col, formats))


def claim_date(col: Column | str = "claim_date") -> Column:
    return parse_date(col, CLAIM_DATE_FORMATS)


def purchase_date(col: Column | str = "buy_datetime") -> Column:
    return parse_date(col, PURCHASE_TIME_FORMATS)


def iso_date(col: Column | str) -> Column:
    return parse_date(col, ISO_DATE_FORMATS)


def register_date(col: Column | str) -> Column:
    """A date of the death register or the claims register."""
    return parse_date(col, REGISTER_DATE_FORMATS)


def leading_date(col: Column | str) -> Column:
    """Date part (first ten characters) of a ``YYYY-MM-DD ...`` text, or null."""
    c = F.col(col) if isinstance(col, str) else col
    return iso_date(F.substring(c, 1, 10))


def anniversary(start: Column, years: Column | int) -> Column:
    """``start`` plus whole calendar years; 29 February falls on 28 February."""
    n = F.lit(years) if isinstance(years, int) else years
    return F.add_months(start, n * 12)


def anniversaries_passed(start: Column, on: Column) -> Column:
    """Number of anniversaries k >= 1 of ``start`` that fall on or before ``on``.

    Also the completed years of age at ``on`` of someone born on ``start``.
    Null when either date is null; meaningful for ``on >= start``.
    """
    k = F.year(on) - F.year(start)
    return k - F.when(anniversary(start, k) > on, 1).otherwise(0)


def policy_year_on(purchase: Column, event: Column) -> Column:
    """Policy year (from 1) in which ``event`` falls, counted from ``purchase``."""
    return anniversaries_passed(purchase, event) + 1


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")
