"""Policy status kept current from streams of new policies and surrenders.

Both streams are unioned and aggregated per pol_no in the state store, which
holds early surrenders until their policy arrives and absorbs repeats.  Each
batch emits only the policies whose state changed (update mode) and appends
them, tagged with the batch id, to a change log; a replayed batch overwrites
its own slice.  The current table is the latest change per policy
(merge-on-read), so a batch writes work proportional to what changed, not to
the size of the book; periodic snapshots keep reads from scanning the whole
history.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifebook.functions import dates as D
from lifebook.streaming.claims import _run, read_arrivals


def _events(spark: SparkSession, policy_inbox: str, surrender_inbox: str,
            max_files_per_trigger: int | None) -> DataFrame:
    pol = read_arrivals(spark, policy_inbox, "policy_benefit", max_files_per_trigger).select(
        "pol_no",
        F.lit(True).alias("is_policy"), F.col("user_id"), F.col("pol_flag"),
        F.col("elapse_date").alias("policy_elapse"),
        F.lit(False).alias("is_surrender"), F.lit(None).cast("string").alias("surrender_elapse"),
    )
    sur = read_arrivals(spark, surrender_inbox, "policy_surrender", max_files_per_trigger).select(
        "pol_no",
        F.lit(False).alias("is_policy"), F.lit(None).cast("string").alias("user_id"),
        F.lit(None).cast("smallint").alias("pol_flag"),
        F.lit(None).cast("string").alias("policy_elapse"),
        F.lit(True).alias("is_surrender"), F.col("elapse_date").alias("surrender_elapse"),
    )
    return pol.unionByName(sur)


def policy_status_stream(spark: SparkSession, policy_inbox: str, surrender_inbox: str,
                         changes: str, checkpoint: str,
                         max_files_per_trigger: int | None = 1,
                         compact_after: int | None = 20) -> DataFrame:
    """Process arrived policy and surrender files; return the current status table.

    After ``compact_after`` change batches since the last snapshot, the current
    table is compacted into a new snapshot (None: never).
    """
    ev = _events(spark, policy_inbox, surrender_inbox, max_files_per_trigger)
    state = ev.groupBy("pol_no").agg(
        F.max(F.col("is_policy").cast("int")).alias("has_policy"),
        F.max("user_id").alias("user_id"),
        F.max("pol_flag").alias("own_flag"),
        F.max("policy_elapse").alias("policy_elapse"),
        F.max(F.col("is_surrender").cast("int")).alias("has_surrender"),
        F.max("surrender_elapse").alias("surrender_elapse"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        current = batch.where(F.col("has_policy") == 1).select(
            "pol_no", "user_id",
            F.when(F.col("has_surrender") == 1, F.lit(0)).otherwise(F.col("own_flag"))
            .cast("smallint").alias("pol_flag"),
            F.when((F.col("has_surrender") == 1) & F.col("surrender_elapse").isNotNull(),
                   D.iso_date("surrender_elapse")).otherwise(D.iso_date("policy_elapse"))
            .alias("elapse_date"),
        )
        current.write.mode("overwrite").parquet(f"{changes}/batch={batch_id}")

    q = (state.writeStream.outputMode("update").foreachBatch(publish)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(q)
    if compact_after is not None:
        newest = spark.read.parquet(changes).agg(F.max("batch")).first()[0]
        upto, _ = _latest_snapshot(spark, changes)
        if newest is not None and newest - (upto if upto is not None else -1) >= compact_after:
            compact_status(spark, changes)
    return current_status(spark, changes)


def _snapshots(changes: str) -> str:
    return f"{changes}_snapshots"


def _latest_snapshot(spark: SparkSession, changes: str):
    """(batch id, rows) of the newest finished snapshot, or (None, None)."""
    try:
        snaps = spark.read.parquet(_snapshots(changes))
    except AnalysisException:
        return None, None
    upto = snaps.agg(F.max("upto")).first()[0]
    if upto is None:
        return None, None
    return upto, snaps.where(F.col("upto") == upto).drop("upto")


def current_status(spark: SparkSession, changes: str) -> DataFrame:
    """Latest state per policy: the newest snapshot plus the changes after it."""
    upto, snap = _latest_snapshot(spark, changes)
    log = spark.read.parquet(changes)
    if upto is not None:
        log = log.where(F.col("batch") > upto).unionByName(snap.withColumn("batch", F.lit(upto)))
    latest = log.groupBy("pol_no").agg(
        F.max_by(F.struct("user_id", "pol_flag", "elapse_date"), F.col("batch")).alias("s"))
    return latest.select("pol_no", "s.user_id", "s.pol_flag", "s.elapse_date")


def compact_status(spark: SparkSession, changes: str) -> None:
    """Store the current table as a snapshot up to the newest change batch.

    Later reads start from the snapshot and only look at newer change batches,
    so reading cost stops growing with the length of the history.  A snapshot
    whose write failed leaves no visible files and is ignored.
    """
    newest = spark.read.parquet(changes).agg(F.max("batch")).first()[0]
    if newest is None:
        return
    upto, _ = _latest_snapshot(spark, changes)
    if upto is not None and upto >= newest:
        return
    current_status(spark, changes).write.mode("overwrite").parquet(
        f"{_snapshots(changes)}/upto={newest}")
