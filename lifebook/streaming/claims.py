"""Structured Streaming jobs over arriving claims and surrenders.

Sources are folders of Parquet files that upstream systems drop in arrival
order (the file source reads them in batches; ``max_files_per_trigger`` sets
the batch size).  Every job runs with ``trigger(availableNow=True)``: it
processes whatever has arrived, stops, and resumes from its checkpoint on the
next call, which is also how it restarts after a failure.  Checkpoints live in
the caller's shared folder.

Repeat detection keys each claim by a SHA-256 digest of all seven columns
(nulls included), so the deduplication state holds 32-byte keys rather than
whole rows; for large books configure the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lifebook.functions import dates as D
from lifebook.functions.decimals import MONEY_TOTAL
from lifebook.sources.landing import landing_schema
from lifebook.sources.warehouse import current_version, publish_version

CLAIM_COLUMNS = tuple(f.name for f in landing_schema("claim_info").fields)


def row_key(cols: tuple[str, ...]) -> Column:
    """Digest equal for rows equal in every column, a null matching a null."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)


def read_arrivals(spark: SparkSession, inbox: str, table: str,
                  max_files_per_trigger: int | None = 1) -> DataFrame:
    reader = spark.readStream.schema(landing_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(inbox)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _versioned_writer(table: str):
    """foreachBatch writer storing each batch's complete result as a new version.

    A replayed batch stores its version again, with the same rows; a version
    whose write failed is never read.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_version(batch, table, version=batch_id)

    return publish


def land_claims(spark: SparkSession, inbox: str, table: str, checkpoint: str,
                max_files_per_trigger: int | None = 1) -> DataFrame:
    """Append newly arrived claims to ``table``, dropping repeats however late.

    The file sink commits each batch atomically in its metadata log together
    with the checkpoint, so a stop at any point (even mid-batch) followed by a
    restart lands every row exactly once.
    """
    src = read_arrivals(spark, inbox, "claim_info", max_files_per_trigger)
    keyed = src.withColumn("__key", row_key(CLAIM_COLUMNS)).dropDuplicates(["__key"])
    q = (keyed.select(*CLAIM_COLUMNS).writeStream.format("parquet")
         .option("path", table).option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start())
    _run(q)
    return spark.read.parquet(table)


def daily_claim_totals(spark: SparkSession, inbox: str, table: str, checkpoint: str,
                       max_files_per_trigger: int | None = 1) -> DataFrame:
    """Daily claim counts and net amounts, kept current as claims arrive.

    Repeats are dropped by row digest before aggregating, so late repeats change
    nothing; late new rows update their day.  The totals table has one row per
    calendar day, so each batch stores it whole as a new version (complete
    output mode).
    """
    src = read_arrivals(spark, inbox, "claim_info", max_files_per_trigger)
    dedup = src.withColumn("__key", row_key(CLAIM_COLUMNS)).dropDuplicates(["__key"])
    days = dedup.withColumn("claim_day", D.claim_date()).where(F.col("claim_day").isNotNull())
    agg = days.groupBy("claim_day").agg(F.count(F.lit(1)).alias("claims"),
                                        F.sum("claim_mnt").cast(MONEY_TOTAL).alias("net_amount"))

    q = (agg.writeStream.outputMode("complete").foreachBatch(_versioned_writer(table))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(q)
    return current_version(spark, table)


def monthly_surrender_counts(spark: SparkSession, inbox: str, table: str, checkpoint: str,
                             max_files_per_trigger: int | None = 1) -> DataFrame:
    """Distinct surrendered policies per month of surrender, kept current."""
    src = read_arrivals(spark, inbox, "policy_surrender", max_files_per_trigger)
    months = src.select("pol_no", D.month_start(D.iso_date("elapse_date")).alias("month")).where(
        F.col("month").isNotNull())
    agg = months.dropDuplicates(["pol_no", "month"]).groupBy("month").agg(
        F.count(F.lit(1)).alias("surrenders"))

    q = (agg.writeStream.outputMode("complete").foreachBatch(_versioned_writer(table))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(q)
    return current_version(spark, table)
