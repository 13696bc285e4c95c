"""The whole factor warehouse in one run, left in the catalog for later sessions.

``prem_src4`` is the stored factor table.  The four stages before it are views on its columns, in the order in which the
stages add them, so they hold nothing of their own and always agree with it.  ``prem_src`` is the declared table of all 33
measures.  A session that only knows the database's name finds all six.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifebook.assumptions import DEFAULT_ASSUMPTIONS, Assumptions
from lifebook.plans import factor_table as FT
from lifebook.plans.pricing import full_factor_table
from lifebook.sources.snapshot import declare_factor_table
from lifebook.sources.warehouse import Warehouse, persistent_view, refill, table_scan

# Stages that are views, with the number of factor-table columns that each has reached.
STAGE_WIDTHS = {"prem_src0": 10, "prem_src1": 12, "prem_src2": 15, "prem_src3": 16}
OBJECTS = (*STAGE_WIDTHS, "prem_src4", "prem_src")


def build_warehouse(spark: SparkSession, source_dir: str, database: str = "lifebook_dw", warehouse: str | None = None,
                    assumptions: Assumptions = DEFAULT_ASSUMPTIONS) -> None:
    """Validates the rate tables, then stores or replaces all six objects in ``database``.

    Both stored tables are computed before their contents are replaced, and a rerun replaces rather than adds.
    """
    wh = Warehouse(spark, warehouse)
    db = wh.database(database)
    stages = FT.stages_from_landing(spark, source_dir, assumptions.product())
    stored = f"`{db}`.`prem_src4`"
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in stages.survivorship.schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {stored} ({columns}) USING parquet LOCATION '{wh.path('tables/prem_src4')}'")
    refill(stages.survivorship, stored, wh)
    for name, width in STAGE_WIDTHS.items():
        persistent_view(spark, f"`{db}`.`{name}`", f"SELECT {', '.join(FT.FACTOR_COLUMNS[:width])} FROM {stored}")
    refill(full_factor_table(spark, source_dir, assumptions), declare_factor_table(spark, db, location=wh.path("tables/prem_src")), wh)


def catalog_profile(spark: SparkSession, database: str, objects: tuple[str, ...] = OBJECTS) -> DataFrame:
    """(object_name, column_count, row_count, empty_columns) of named tables and views; empty columns hold only nulls."""
    found = []
    for name in objects:
        df = table_scan(spark, f"`{database}`.`{name}`")
        empty = sum((F.when(F.count(c) == 0, 1).otherwise(0) for c in df.columns), F.lit(0))
        found.append(df.agg(F.lit(name).alias("object_name"), F.lit(len(df.columns)).alias("column_count"),
                            F.count("*").alias("row_count"), empty.alias("empty_columns")))
    result = found[0]
    for df in found[1:]:
        result = result.unionByName(df)
    return result


def warehouse_build(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Builds the warehouse and reports its objects as a new session finds them."""
    build_warehouse(spark, source_dir, "lifebook_dw", warehouse)
    return catalog_profile(spark.newSession(), "lifebook_dw")
