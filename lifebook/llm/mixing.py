"""Mixing sources to target weights by repeating or thinning their documents.

Word counts per source are aggregated and turned into targets.  A source's
repetition rate is its target over its size.  Each document is then emitted
floor(rate) times, plus once more with a probability equal to the fraction,
drawn from a hash of its id, so reruns agree.

Only built-in DataFrame functions run on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifebook.llm.tables import WORD, checkpointed, read_table, unit_hash, whole_text

WEIGHTS = (5.0, 2.0, 1.0)
BUDGET = 1.5
MOST_REPEATS = 2.0
# The table of rates is broadcast up to this many sources and joined by shuffle beyond.
BROADCAST_SOURCES = 50_000


def word_count(text: Column) -> Column:
    return F.regexp_count(whole_text(text), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET,
                   most_repeats: float = MOST_REPEATS) -> DataFrame:
    """(source, source_size, target) from one row (source, source_size) per source.

    The sources, ordered by name with null last, take the weights in turn.  They
    share ``budget`` times the words of all sources by weight.  No target exceeds
    ``most_repeats`` times its source; what a source cannot take is shared out
    again.  That is a common level per unit of weight: in order of capacity per
    weight, the sources below the level are full and the others reach it.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    capped = sizes.withColumn("weight", weight).withColumn("capacity", F.col("source_size") * F.lit(most_repeats))
    by_need = Window.orderBy(F.col("capacity") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    after = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * F.lit(budget) - F.coalesce(F.sum("capacity").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    levels = capped.withColumn("level", level)
    reached = F.max(F.when(F.col("level") <= F.col("capacity") / F.col("weight"), F.col("level"))).over(everything)
    return levels.select("source", "source_size", F.least(
        F.col("capacity"), F.coalesce(reached * F.col("weight"), F.col("capacity"))).alias("target"))


def _copies(rate: Column, id_col: str, seed: int) -> Column:
    whole = F.floor(rate)
    return (whole + (unit_hash(F.col(id_col), seed=seed) < rate - whole).cast("long")).cast("long")


def _with_targets(docs: DataFrame, sizes: DataFrame, source_col: str, weights: Sequence[float], budget: float,
                  most_repeats: float) -> DataFrame:
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = checkpointed(source_targets(totals, weights, budget, most_repeats).select(
        F.struct("source", "source_size", "target").alias("__mix")))
    if targets.count() <= BROADCAST_SOURCES:
        targets = F.broadcast(targets)
    return docs.join(targets, docs[source_col].eqNullSafe(F.col("__mix.source")))


def mixture_plan(docs: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET,
                 most_repeats: float = MOST_REPEATS, seed: int = 17, id_col: str = "doc_id", text_col: str = "text",
                 source_col: str = "source") -> DataFrame:
    """One row per input row: id, size, source_size, target, copies, taken.

    ``taken`` is size times copies.  Null texts have size 0; null is a source of
    its own; a source without words has target 0 and keeps none of its documents.  Rows that
    share an id share its draw.  An empty table gives an empty result.
    """
    sizes = checkpointed(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                     word_count(F.col(text_col)).alias("size")))
    found = _with_targets(sizes, sizes, "source", weights, budget, most_repeats)
    rate = F.coalesce(F.try_divide(F.col("__mix.target"), F.col("__mix.source_size")), F.lit(0.0))
    return found.withColumn("copies", _copies(rate, "id", seed)).select(
        F.col("id").alias(id_col), "size", "__mix.source_size", "__mix.target", "copies",
        (F.col("size") * F.col("copies")).alias("taken"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET,
                most_repeats: float = MOST_REPEATS, seed: int = 17, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """The mixture itself: ``docs`` with every row repeated as often as its source's rate asks."""
    sizes = docs.select(F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
    found = _with_targets(docs, sizes, source_col, weights, budget, most_repeats)
    rate = F.coalesce(F.try_divide(F.col("__mix.target"), F.col("__mix.source_size")), F.lit(0.0))
    repeated = found.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), _copies(rate, id_col, seed).cast("int"))))
    return repeated.select(*[F.col(f"`{c}`") for c in docs.columns])


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """What the mixture takes of every document."""
    return mixture_plan(read_table(spark, folder, "documents"))
