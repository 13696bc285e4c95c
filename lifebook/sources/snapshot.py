"""Full-snapshot imports into the landing namespace.

A snapshot replaces a landing table's contents with every row of its source,
typed as declared.  Sources are Parquet extracts or a JDBC database; JDBC reads
split on a numeric column so that a large table is pulled by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifebook.sources.landing import LANDING_DDL, LANDING_TABLES, conform, landing_schema, read_landing


def jdbc_snapshot(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                  split_column: str | None = None, lower: int | None = None,
                  upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """Read a whole database table, in parallel slices of ``split_column`` when given.

    Credentials come from ``properties`` (the caller's secret store), never
    from code.
    """
    if split_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=split_column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties)


def declare_landing_tables(spark: SparkSession, database: str) -> None:
    """Create the landing tables with their declared schemas, if absent."""
    for table in LANDING_TABLES:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({LANDING_DDL[table]}) USING parquet")


# Declared columns of the premium factor table: ten dimensions, then 23 measures.
FACTOR_TABLE_DDL = (
    "age_buy smallint, nursing_age smallint, sex string, t_age smallint, ppp smallint, "
    "bpp smallint, interest_rate decimal(6,4), sa int, policy_year smallint, age smallint, "
    "qx decimal(17,12), kx decimal(17,12), qx_d decimal(17,12), qx_ci decimal(17,12), "
    "dx_d decimal(17,12), dx_ci decimal(17,12), lx decimal(17,12), lx_d decimal(17,12), "
    "cx decimal(17,12), cx_ decimal(17,12), ci_cx decimal(17,12), ci_cx_ decimal(17,12), "
    "dx decimal(17,12), dx_d_ decimal(17,12), ppp_ decimal(17,12), bpp_ decimal(17,12), "
    "expense decimal(17,12), db1 decimal(17,12), db2_factor decimal(17,12), db2 decimal(17,12), "
    "db3 decimal(17,12), db4 decimal(17,12), db5 decimal(17,12)"
)


def declare_factor_table(spark: SparkSession, database: str, table: str = "prem_src", location: str | None = None) -> str:
    """Create the (empty) premium factor table with its declared columns, if absent; in the database's folder by default."""
    name = f"`{database}`.`{table}`"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({FACTOR_TABLE_DDL}) USING parquet "
              f"{'' if location is None else f"LOCATION '{location}' "}"
              "COMMENT 'premium factor table: model point x policy year'")
    return name


def land_snapshot(df: DataFrame, database: str, table: str) -> None:
    """Replace a landing table's rows with ``df``, cast to the declared types."""
    conform(df, landing_schema(table)).write.insertInto(f"`{database}`.`{table}`", overwrite=True)


def landed_row_counts(spark: SparkSession, database: str,
                      tables: tuple[str, ...] = LANDING_TABLES) -> DataFrame:
    counts = [
        spark.table(f"`{database}`.`{t}`").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(t).alias("table_name"), "row_count")
        for t in tables
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def import_snapshots(spark: SparkSession, source_dir: str, database: str) -> DataFrame:
    """Land every source table of ``source_dir`` into ``database``.

    All sources are opened (Parquet footers are read eagerly) before any table
    is replaced, so a missing source fails the run without touching the landing
    layer.  Returns (table_name, row_count) per landed table.
    """
    sources = {t: read_landing(spark, source_dir, t) for t in LANDING_TABLES}
    declare_landing_tables(spark, database)
    for t, df in sources.items():
        land_snapshot(df, database, t)
    return landed_row_counts(spark, database)
