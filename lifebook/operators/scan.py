"""Per-key ordered scans that stay parallel when one key holds most rows.

A window partitioned by the series key alone sends a hot key's rows to one
task.  These scans order rows by (day, amount) within a key and work in three
levels, none of which needs the whole series in one place:

1. tie groups: identical (key, day, amount) rows are counted with a map-side
   combined aggregation;
2. within a (key, day): window over the day's tie groups;
3. across days: window over one summary row per (key, day).  A key has at
   most one such row per calendar day, so this level is bounded by the
   calendar, not by the number of rows.

Level 2 results are joined back to level 3 offsets on (key, day), and tie
groups are expanded to rows again with :func:`replicate`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tie groups larger than this are expanded in blocks spread over tasks.
REPLICATE_BLOCK = 1 << 16
# After this many halvings any amount below 2^64 is under the smallest double, 2^-1074, and so exactly 0.
HALVINGS_TO_ZERO = 1074 + 64
# A row looks back over its block only; blocks look back over blocks.
SCAN_BLOCK = 32


def replicate(df: DataFrame, count: str, index: str, block: int = REPLICATE_BLOCK,
              spread_by: list[str] | None = None) -> DataFrame:
    """One output row per unit of ``count``, numbered 1..count in ``index``.

    Each row first becomes ceil(count / block) block rows (one for almost every
    row), which are hash-partitioned on ``spread_by`` plus the block number, so
    the copies of a very large group are generated by many tasks; each block
    then expands to at most ``block`` rows.  Without ``spread_by`` the blocks
    stay where they are.
    """
    c = F.col(count).cast("long")
    blocks = df.withColumn("__blk", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((c - 1) / F.lit(block)).cast("long"))))
    if spread_by:
        blocks = blocks.repartition(*[F.col(k) for k in spread_by], F.col("__blk"))
    lo = F.col("__blk") * block + 1
    hi = F.least(c, (F.col("__blk") + 1) * block)
    return blocks.withColumn(index, F.explode(F.sequence(lo, hi))).drop("__blk")


def _prefix(w: Window, col: Column) -> Column:
    return F.coalesce(F.sum(col).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def running_sum(rows: DataFrame, key: str, day: str, amount: str,
                out: str = "running_amount", seq: str = "seq",
                total_type: T.DecimalType = T.DecimalType(26, 4)) -> DataFrame:
    """Per key, in (day, amount) order: position ``seq`` from 1 and running sum.

    Rows equal in (key, day, amount) are interchangeable, so their order among
    themselves does not change any output row.
    """
    ties = rows.groupBy(key, day, amount).agg(F.count(F.lit(1)).alias("__c"))
    in_day = Window.partitionBy(key, day).orderBy(amount)
    weighted = F.col("__c").cast(T.DecimalType(20, 0)) * F.col(amount)
    ties = ties.withColumns({
        "__before_c": _prefix(in_day, F.col("__c")),
        "__before_s": _prefix(in_day, weighted),
    })
    days = rows.groupBy(key, day).agg(
        F.count(F.lit(1)).alias("__dc"), F.sum(amount).alias("__ds"))
    across = Window.partitionBy(key).orderBy(day)
    days = days.select(key, day, _prefix(across, F.col("__dc")).alias("__off_c"),
                       _prefix(across, F.col("__ds")).alias("__off_s"))
    j = ties.join(days, [key, day], "inner")
    j = replicate(j, "__c", "__k", spread_by=[key, day])
    return j.select(
        key, day, amount,
        (F.col("__off_c") + F.col("__before_c") + F.col("__k")).cast("int").alias(seq),
        (F.col("__off_s") + F.col("__before_s") + F.col("__k").cast(T.DecimalType(20, 0))
         * F.col(amount)).cast(total_type).alias(out),
    )


def _halving_fold(items: Column, count: str, value: str) -> Column:
    """Fold ``acc -> acc * 2^-n + b`` over an array of (n, b) structs from 0."""
    return F.aggregate(
        items, F.lit(0.0).cast("double"),
        lambda acc, e: acc * F.pow(F.lit(2.0), -e[count].cast("double")) + e[value],
    )


def _scanned(rows: DataFrame, keys: list[str], order: str, count: str, offset: str) -> DataFrame:
    """``rows`` with the fold over all rows before each in ``__before``, and their summed ``count`` in ``__before_c``.

    A row stands for ``acc -> acc * 2^-count + offset``; such steps compose to one of the same form.  So rows are folded
    within blocks of SCAN_BLOCK, full blocks become one step each, and a block starts from the blocks before it, as far
    back as their share is not yet 0 in doubles.  Keys with a single block take no part in the join.
    """
    in_order = Window.partitionBy(*keys).orderBy(order)
    step = F.struct(F.col(count).alias("n"), F.col(offset).alias("b"))
    placed = rows.withColumns({"__before_c": _prefix(in_order, F.col(count)), "__at": F.row_number().over(in_order) - 1})
    placed = placed.withColumn("__block", F.floor(F.col("__at") / SCAN_BLOCK))
    in_block = Window.partitionBy(*keys, "__block").orderBy("__at").rowsBetween(Window.unboundedPreceding, -1)
    folded = placed.withColumns({"__in": _halving_fold(F.collect_list(step).over(in_block), "n", "b"),
                                 "__in_c": F.coalesce(F.sum(count).over(in_block), F.lit(0)).cast("double")})
    full = folded.where(F.col("__at") % SCAN_BLOCK == SCAN_BLOCK - 1).select(
        *keys, F.col("__block"), (F.col("__in_c") + F.col(count)).alias("n"),
        (F.col("__in") * F.pow(F.lit(2.0), -F.col(count).cast("double")) + F.col(offset)).alias("b"))
    so_far = Window.partitionBy(*keys).orderBy("__block").rowsBetween(-(HALVINGS_TO_ZERO // SCAN_BLOCK + 1), 0)
    carried = full.select(*keys, (F.col("__block") + 1).alias("__block"),
                          _halving_fold(F.collect_list(F.struct("n", "b")).over(so_far), "n", "b").alias("__carried"))
    before = F.coalesce("__carried", F.lit(0.0)) * F.pow(F.lit(2.0), -F.col("__in_c")) + F.col("__in")
    return (folded.join(carried, [*keys, "__block"], "left").withColumn("__before", before)
            .drop("__at", "__block", "__in", "__in_c", "__carried"))


def halving_smoothing(rows: DataFrame, key: str, day: str, amount: str,
                      seed: Column | None = None, out: str = "smoothed",
                      seq: str = "seq") -> DataFrame:
    """Per key in (day, amount) order: s(1) = seed, s(i) = (s(i-1) + v(i)) / 2.

    ``seed`` defaults to the first row's own amount.  In doubles.  Each state
    is an affine function of the state entering its day and of the rows before
    it that day.  Every earlier row counts until its share has become 0 in
    doubles, so small values after a large one are exact too.  The state
    entering the first row is x = 2*seed - v(1), which makes s(1) = seed exactly
    when the seed is the first amount.
    """
    ties = rows.groupBy(key, day, amount).agg(F.count(F.lit(1)).alias("__c"))
    ties = ties.withColumn("__v", F.col(amount).cast("double")).withColumn(
        "__b", F.col("__v") * (F.lit(1.0) - F.pow(F.lit(2.0), -F.col("__c").cast("double"))))
    ties = _scanned(ties, [key, day], amount, "__c", "__b").withColumnRenamed("__before", "__l")
    # Day summary: count, affine offset of the whole day, first amount.
    end = F.col("__l") * F.pow(F.lit(2.0), -F.col("__c").cast("double")) + F.col("__b")
    days = ties.groupBy(key, day).agg(
        F.sum("__c").alias("__n"),
        F.max_by(end, F.col("__before_c")).alias("__b"),
        F.min_by(F.col("__v"), F.col("__before_c")).alias("__first_v"),
    )
    days = _scanned(days, [key], day, "__n", "__b")
    first_v = F.first("__first_v").over(Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, 0))
    seed_col = first_v if seed is None else seed.cast("double")
    days = days.select(key, day, F.col("__before_c").alias("__off_c"), (
        (F.lit(2.0) * seed_col - first_v) * F.pow(F.lit(2.0), -F.col("__before_c").cast("double")) + F.col("__before")).alias("__s_in"))
    j = ties.join(days, [key, day], "inner")
    j = j.withColumn("__s_before", F.col("__s_in") * F.pow(F.lit(2.0), -F.col("__before_c")
                                                           .cast("double")) + F.col("__l"))
    j = replicate(j, "__c", "__k", spread_by=[key, day])
    half_k = F.pow(F.lit(2.0), -F.col("__k").cast("double"))
    return j.select(
        key, day, amount,
        (F.col("__off_c") + F.col("__before_c") + F.col("__k")).cast("int").alias(seq),
        (F.col("__s_before") * half_k + F.col("__v") * (F.lit(1.0) - half_k)).alias(out),
    )
