"""The landing job: full snapshots of the ten source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lifebook.sources.snapshot import import_snapshots
from lifebook.sources.warehouse import Warehouse


def landing_snapshot_import(spark: SparkSession, source_dir: str, database: str = "lifebook_landing",
                            warehouse: str | None = None) -> DataFrame:
    """Create the landing namespace if absent and replace each table's rows."""
    db = Warehouse(spark, warehouse).database(database)
    return import_snapshots(spark, source_dir, db)
