"""Reading the corpus tables and cutting lineage, shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lifebook.sources.warehouse import Warehouse, shared_dir

# Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    Unlike a checkpoint, the planner then knows the table's size and can prune columns.
    """
    path = Warehouse(df.sparkSession).run_path(name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(text: Column) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(text, F.lit(""))


def row_name(id_col: str, text_col: str) -> Column:
    """Names a row by id and text, since ids may be null or repeated.  Never null; ordered by id, null ones last."""
    return F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.xxhash64(whole_text(F.col(text_col))).alias("print"))


def keep_rows(named: DataFrame, found: DataFrame) -> DataFrame:
    """``named`` without the rows whose name ``__row`` is not ``kept`` in ``found`` (__row, kept), and without the names.

    ``found`` has a row for each row of ``named`` that may go.  Of rows that share a name one stays, whichever comes first.
    """
    marked = stored(found.groupBy("__row", "kept").agg(F.count("*").alias("n")).where("NOT kept OR n > 1").select("__row", "kept"), "marked-rows")
    left, repeated = named.join(marked, "__row", "left_anti"), marked.where("kept")
    if repeated.take(1):
        left = left.unionByName(named.join(repeated, "__row", "left_semi").dropDuplicates(["__row"]))
    return left.drop("__row")


def unit_hash(*columns: Column | str, seed: int = 0) -> Column:
    """A number in [0, 1) that depends only on the columns' values and the seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))
