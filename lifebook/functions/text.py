"""Text cleaning expressions.

Everything here is a built-in Spark expression except :func:`nfkc`, which needs
Python's Unicode tables; callers apply it after aggregation, to distinct values
only, so Python never sees the raw row stream.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Unicode-aware white space at either end of a text.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_ANY_SPACE = r"(?U)\s+"

# Full-width colon that separates a claim type from a free-text note.
NOTE_SEPARATOR = "："


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip(col: Column | str) -> Column:
    """Remove surrounding white space (any Unicode space, tab or newline)."""
    return F.regexp_replace(_c(col), _EDGE_SPACE, "")


def strip_to_null(col: Column | str) -> Column:
    """Strip surrounding white space; empty text becomes null."""
    s = strip(col)
    return F.when(s != "", s)


def normalise_sex(col: Column | str) -> Column:
    """'M' or 'F' after stripping and upper-casing, else null."""
    s = F.upper(strip(col))
    return F.when(s.isin("M", "F"), s)


def digits_only(col: Column | str) -> Column:
    return F.regexp_replace(_c(col), r"[^0-9]", "")


def add_suffix(col: Column | str, suffix: str) -> Column:
    """Text followed directly by ``suffix``; null stays null."""
    return F.concat(_c(col), F.lit(suffix))


def item_prefix(col: Column | str) -> Column:
    """Text before the first full-width colon, or the whole text."""
    return F.substring_index(_c(col), NOTE_SEPARATOR, 1)


@F.pandas_udf(T.StringType())
def nfkc(s: pd.Series) -> pd.Series:
    """Unicode NFKC normal form (full-width letters to ASCII and so on)."""
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFKC", v))


def fold_key(col: Column | str) -> Column:
    """Lower-case and drop all white space; apply to NFKC-normalised text."""
    return F.regexp_replace(F.lower(_c(col)), _ANY_SPACE, "")
