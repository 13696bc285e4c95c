"""Policy-book jobs: model points of sold policies and their projections.

Every eligible policy follows the factor series of its model point
(age_buy, sex, ppp) exactly, so the book is never folded policy by policy:

* row-level projections join each policy to the folded model-point table,
  which holds at most ``Product.grid_row_count()`` rows (19,338 by default, a
  bound that follows from the product rules and not from the data), so it is
  broadcast.  Policies are dealt evenly over the tasks and sorted by model point
  before they expand some 70-fold, so stored series repeat and compress well;
* book totals first count policies per model point (a map-side combined
  aggregation, safe under any skew), then multiply those few hundred counts by
  the factors.  ``sum over policies of lx`` equals ``sum over model points of
  count x lx`` exactly in decimal arithmetic.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lifebook.assumptions import DEFAULT_PRODUCT, Product
from lifebook.functions.decimals import TOTAL
from lifebook.operators import grid as G
from lifebook.operators import policies as P
from lifebook.plans import factor_table as FT
from lifebook.sources.landing import Landing
from lifebook.sources.warehouse import Warehouse, append_log, read_log

MP = list(G.MODEL_POINT)
PROJECTION_COLUMNS = (
    "pol_no", "policy_year", "age", "ppp_", "bpp_", "qx", "kx", "qx_ci", "qx_d", "lx",
)
HEALTHY_BOOK_COLUMNS = ("pol_no", "policy_year", "lx_d", "dx_d", "dx_ci")
# Largest per-model-point table that is broadcast; beyond it a shuffle join is used.
BROADCAST_ROW_LIMIT = 2_000_000
# Tasks per core over which a whole book's projection is written.
TASKS_PER_CORE = 16


def join_model_point_table(policies: DataFrame, table: DataFrame,
                           product: Product = DEFAULT_PRODUCT) -> DataFrame:
    """Policies x their model point's rows, broadcasting the model-point side
    when the product rules bound it below ``BROADCAST_ROW_LIMIT``."""
    if product.grid_row_count() <= BROADCAST_ROW_LIMIT:
        table = F.broadcast(table)
    return policies.join(table, MP, "inner")


def expand_policies(policies: DataFrame, table: DataFrame, share: int = 1) -> DataFrame:
    """Each policy's rows of ``table``, in equal tasks that keep the policies of a model point together.

    ``policies`` (pol_no and model point) is one of ``share`` parts of the book.  A policy is small and its series long,
    so the policies are dealt anew: the few tasks that suit their own size would leave cores idle.
    """
    tasks = policies.sparkSession.sparkContext.defaultParallelism * max(1, TASKS_PER_CORE // share)
    dealt = policies.repartition(tasks, "pol_no").sortWithinPartitions(*MP)
    # Spark drops a sort directly below a join; below an explode it stays.
    ordered = dealt.select(F.explode(F.array("pol_no")).alias("pol_no"), *MP)
    return join_model_point_table(ordered, table)


def policy_model_point_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sold policy mapped to its model point, with the eligibility flag."""
    land = Landing(spark, source_dir)
    return P.model_point_map(land.policy_benefit, land.policy_client).select(*P.MAP_COLUMNS)


def _eligible(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.eligible_policies(policy_model_point_map(spark, source_dir))


def _policy_counts(eligible: DataFrame, extra: list[str] | None = None) -> DataFrame:
    keys = (extra or []) + MP
    return eligible.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def model_point_policy_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eligible policies per model point, all model points included (0 if none)."""
    counts = _policy_counts(_eligible(spark, source_dir))
    points = G.model_points(spark)
    return points.join(counts, MP, "left").select(
        *MP, F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("policies")
    )


def book_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unstored projection of every eligible policy year by year."""
    stages = FT.stages_from_landing(spark, source_dir)
    factors = stages.survivorship.select(*MP, *PROJECTION_COLUMNS[1:])
    pols = _eligible(spark, source_dir).select("pol_no", *MP)
    return expand_policies(pols, factors).select(*PROJECTION_COLUMNS)


def policy_book_projection(spark: SparkSession, source_dir: str,
                           warehouse: str | None = None) -> DataFrame:
    """Project and store every eligible policy: flags, rates and lx per year."""
    return Warehouse(spark, warehouse).overwrite(book_projection(spark, source_dir), "book_projection")


def book_healthy_lives(spark: SparkSession, source_dir: str) -> DataFrame:
    stages = FT.stages_from_landing(spark, source_dir)
    healthy = FT.healthy_lives(stages).select(*MP, *HEALTHY_BOOK_COLUMNS[1:])
    pols = _eligible(spark, source_dir).select("pol_no", *MP)
    return expand_policies(pols, healthy).select(*HEALTHY_BOOK_COLUMNS)


def policy_book_healthy_lives(spark: SparkSession, source_dir: str,
                              warehouse: str | None = None) -> DataFrame:
    """Healthy lives and expected exits for every eligible policy (stored)."""
    return Warehouse(spark, warehouse).overwrite(
        book_healthy_lives(spark, source_dir), "book_healthy_lives")


def _times(n: str, value: str) -> F.Column:
    """count x 12-place value, exact in decimal(38,12)."""
    return (F.col(n).cast(T.DecimalType(20, 0)) * F.col(value)).cast(TOTAL)


def in_force_by_sex_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected policies in force per sex and policy year over the whole book."""
    stages = FT.stages_from_landing(spark, source_dir)
    counts = _policy_counts(_eligible(spark, source_dir))
    factors = stages.survivorship.select(*MP, "policy_year", "lx")
    j = counts.join(factors, MP, "inner")
    return j.groupBy("sex", "policy_year").agg(
        F.sum("n").cast("bigint").alias("policies"),
        F.sum(_times("n", "lx")).cast(TOTAL).alias("expected_in_force"),
    )


def expected_exits_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected healthy lives, deaths and illness claims per product and year."""
    stages = FT.stages_from_landing(spark, source_dir)
    counts = _policy_counts(_eligible(spark, source_dir), ["insur_code"])
    healthy = FT.healthy_lives(stages).select(*MP, "policy_year", "lx_d", "dx_d", "dx_ci")
    j = counts.join(healthy, MP, "inner")
    return j.groupBy("insur_code", "policy_year").agg(
        F.sum("n").cast("bigint").alias("policies"),
        F.sum(_times("n", "lx_d")).cast(TOTAL).alias("healthy"),
        F.sum(_times("n", "dx_d")).cast(TOTAL).alias("deaths"),
        F.sum(_times("n", "dx_ci")).cast(TOTAL).alias("illnesses"),
    )


# ---------------------------------------------------------------------------
# Restartable projection write


def _part_column(parts: int) -> F.Column:
    return F.pmod(F.xxhash64("pol_no"), F.lit(parts)).cast("int")


PART_LOG = "part int, parts int, folder string"


def write_projection_in_parts(spark: SparkSession, source_dir: str, root: str,
                              parts: int = 8, max_parts: int | None = None) -> DataFrame:
    """Write the book projection in ``parts`` commits that survive a stop.

    Layout under ``root``: ``inputs`` (the eligible policies with their part
    numbers, and the model-point factor table, staged once so every part reads
    the same inputs), ``data`` (projection rows, a folder per attempt at a part)
    and ``commits`` (an append-only log of finished folders).  A folder is logged
    only after its write finished; a rerun skips logged parts.  Readers see only
    logged folders, so the table never shows a partial or doubled part.
    A restart keeps the number of parts that the first run staged, whatever
    ``parts`` says.  ``max_parts`` bounds how many parts one run commits (None: all).
    Returns the committed rows.
    """
    commits = f"{root}/commits"
    log = read_log(spark, commits, PART_LOG).collect()
    staged = next((r for r in log if r.part < 0), None)
    if staged is None:
        folder = f"inputs/{uuid.uuid4().hex[:12]}"
        pols = _eligible(spark, source_dir).select("pol_no", *MP).withColumn("part", _part_column(parts))
        pols.write.partitionBy("part").parquet(f"{root}/{folder}/policies")
        stages = FT.stages_from_landing(spark, source_dir)
        stages.survivorship.select(*MP, *PROJECTION_COLUMNS[1:]).write.parquet(f"{root}/{folder}/factors")
        append_log(commits, spark.createDataFrame([(-1, parts, folder)], PART_LOG))
    else:
        parts, folder = staged.parts, staged.folder
    factors = spark.read.parquet(f"{root}/{folder}/factors")
    done = {r.part for r in log}
    todo = [k for k in range(parts) if k not in done]
    for k in todo[:max_parts]:
        pols = spark.read.parquet(f"{root}/{folder}/policies").where(F.col("part") == k).select("pol_no", *MP)
        rows = expand_policies(pols, factors, share=parts).select(*PROJECTION_COLUMNS)
        written = f"data/{k}-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(f"{root}/{written}")
        append_log(commits, spark.createDataFrame([(k, parts, written)], PART_LOG))
    return committed_projection(spark, root)


def committed_projection(spark: SparkSession, root: str) -> DataFrame:
    """The rows of logged parts only."""
    log = read_log(spark, f"{root}/commits", PART_LOG).where("part >= 0").collect()
    if not log:
        return spark.createDataFrame([], book_schema())
    return spark.read.parquet(*[f"{root}/{r.folder}" for r in log]).select(*PROJECTION_COLUMNS)


def book_schema() -> T.StructType:
    rate = T.DecimalType(17, 12)
    return T.StructType(
        [T.StructField("pol_no", T.StringType()), T.StructField("policy_year", T.IntegerType()),
         T.StructField("age", T.IntegerType()), T.StructField("ppp_", T.IntegerType()),
         T.StructField("bpp_", T.IntegerType())]
        + [T.StructField(c, rate) for c in ("qx", "kx", "qx_ci", "qx_d", "lx")]
    )


def book_projection_restart(spark: SparkSession, source_dir: str,
                            warehouse: str | None = None, parts: int = 8) -> DataFrame:
    """A projection run that stops after half of its commits and is restarted.

    The second run redoes only the unfinished parts; the result equals one
    uninterrupted run.
    """
    root = Warehouse(spark, warehouse).run_path("book_projection_restart")
    write_projection_in_parts(spark, source_dir, root, parts=parts, max_parts=parts // 2)
    return write_projection_in_parts(spark, source_dir, root, parts=parts)
