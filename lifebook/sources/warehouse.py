"""Warehouse storage: where jobs write, and the sink patterns they use.

Jobs never write to a machine-local folder.  The default root is a folder under
the shared ``spark.checkpoint.dir`` that the cluster names for the session;
callers can pass any shared path instead.  Tables are Parquet folders addressed
by path, or catalog tables in a database whose location is under the root.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

VERSION_LOG = "version long, folder string"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``.

    Also makes it the SparkContext checkpoint directory, so that
    ``DataFrame.checkpoint()`` writes there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


class Warehouse:
    """A root folder for the job's tables, stream checkpoints and commit logs."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        if root is None:
            app = spark.sparkContext.applicationId
            root = f"{shared_dir(spark)}/lifebook-warehouse/{app}"
        else:
            shared_dir(spark)
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def run_path(self, name: str) -> str:
        """A fresh folder for one run (streams and restartable writes)."""
        return f"{self.root}/runs/{name}-{uuid.uuid4().hex[:12]}"

    def overwrite(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replace the table's contents and return it read back from storage."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def database(self, name: str) -> str:
        """Create, if absent, a catalog database stored under this root."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{self.path('db/' + name)}'"
        )
        return name


def create_if_absent(df: DataFrame, table: str) -> DataFrame:
    """Materialise ``df`` as catalog ``table`` only if no such table exists.

    An existing table is left exactly as it is, even when the inputs changed.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        df.write.mode("ignore").format("parquet").saveAsTable(table)
    return spark.table(table)


def refill(df: DataFrame, table: str, warehouse: Warehouse) -> DataFrame:
    """Replace all rows of the declared catalog ``table`` with ``df``, column by column in order.

    The rows are computed and stored aside first, so a job that fails while computing leaves the old ones.
    """
    aside = warehouse.run_path("refill")
    df.write.parquet(aside)
    spark = df.sparkSession
    spark.read.schema(df.schema).parquet(aside).write.insertInto(table, overwrite=True)
    return spark.table(table)


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table or view, qualified or from the current database."""
    return spark.table(name)


def temp_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL for this session."""
    df.createOrReplaceTempView(name)
    return df


def persistent_view(spark: SparkSession, name: str, select_sql: str) -> DataFrame:
    """Publish or replace a named stage defined by SQL over catalog tables."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {select_sql}")
    return spark.table(name)


def append_log(path: str, df: DataFrame) -> None:
    """Append a few rows to a small log table (a new file per call)."""
    df.write.mode("append").parquet(path)


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A small append-only log table, empty when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def publish_version(df: DataFrame, table: str, version: int | None = None) -> DataFrame:
    """Store ``df`` as the newest version of ``table`` and return it read back.

    Every version has a folder of its own and is logged once its write has
    finished.  So a write that fails leaves the version before it in place.
    Versions are numbered on from the last one unless ``version`` is given.
    """
    spark = df.sparkSession
    if version is None:
        last = read_log(spark, f"{table}/versions", VERSION_LOG).agg({"version": "max"}).first()[0]
        version = 0 if last is None else last + 1
    folder = f"data/{version}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(f"{table}/{folder}")
    append_log(f"{table}/versions", spark.createDataFrame([(version, folder)], VERSION_LOG))
    return spark.read.schema(df.schema).parquet(f"{table}/{folder}")


def current_version(spark: SparkSession, table: str) -> DataFrame:
    """The newest finished version of ``table``; older ones are not read."""
    newest = read_log(spark, f"{table}/versions", VERSION_LOG).orderBy("version", "folder", ascending=False).first()
    if newest is None:
        raise LookupError(f"{table} has no finished version")
    return spark.read.parquet(f"{table}/{newest['folder']}")
