"""What an import delivered: how full, how varied and how wide-ranging each column is."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lifebook.sources.landing import LANDING_DDL, REGISTER_DDL, Landing


def _plain(value: Column, kind: T.DataType) -> Column:
    """The value as text; decimals with all their places and never with an exponent."""
    if isinstance(kind, T.DecimalType):
        return F.replace(F.format_number(value, kind.scale), F.lit(","), F.lit(""))
    return value.cast("string")


def _mark(value: Column, kind: T.DataType) -> Column:
    """Bytes that differ exactly where values do.  Long texts travel as digests, which no shorter text can equal."""
    text = value.cast("string")
    if not isinstance(kind, T.StringType):
        return text.cast("binary")
    return F.when(F.octet_length(text) >= 32, F.unhex(F.sha2(text, 256))).otherwise(text.cast("binary"))


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column of ``df``: row_count, nulls, blanks, distinct_values, smallest and largest.

    Blanks are texts of nothing but spaces.  Texts are compared as stored, by code point.  The range comes from one
    aggregate over all rows.  Different values are counted from (column, value) pairs, which combine before the
    shuffle, so a value that fills most of a column costs no more than a rare one.  An empty table has its rows too.
    """
    fields = [(i, f.name, f.dataType, F.col(f"`{f.name}`")) for i, f in enumerate(df.schema.fields)]
    totals = [F.count("*").alias("row_count")]
    for i, _, kind, value in fields:
        blank = F.count_if(F.trim(value) == "") if isinstance(kind, T.StringType) else F.lit(0).cast("long")
        totals += [F.count(value).alias(f"filled{i}"), blank.alias(f"blanks{i}"),
                   F.min(value).alias(f"smallest{i}"), F.max(value).alias(f"largest{i}")]
    ranges = df.agg(*totals).select("row_count", F.inline(F.array(*(F.struct(
        F.lit(i).alias("at"), F.lit(name.lower()).alias("column_name"), (F.col("row_count") - F.col(f"filled{i}")).alias("nulls"),
        F.col(f"blanks{i}").alias("blanks"), _plain(F.col(f"smallest{i}"), kind).alias("smallest"),
        _plain(F.col(f"largest{i}"), kind).alias("largest")) for i, name, kind, _ in fields))))
    values = df.select(F.inline(F.array(*(F.struct(F.lit(i).alias("at"), _mark(value, kind).alias("mark"))
                                          for i, _, kind, value in fields))))
    varied = values.where("mark IS NOT NULL").distinct().groupBy("at").agg(F.count("*").alias("distinct_values"))
    return ranges.join(varied, "at", "left").select(
        "column_name", "row_count", "nulls", "blanks", F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"),
        "smallest", "largest")


def landing_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """The profile of every column of every landing table and register, to compare one night's import with the last."""
    land = Landing(spark, source_dir)
    return reduce(DataFrame.unionByName, (
        column_profile(land.table(name)).select(F.lit(name).alias("table_name"), "*") for name in sorted(LANDING_DDL | REGISTER_DDL)))
