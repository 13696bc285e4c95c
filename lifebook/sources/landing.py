"""Landing tables: declared schemas and typed readers.

The ten source tables arrive as one Parquet file (or folder) per table, named
after the table.  Readers cast every column to its declared type, which is a
no-op projection when the files already carry those types, so Parquet column
pruning and filter pushdown still reach the scan.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared column names and types of the landing layer, in column order.
LANDING_DDL = {
    "area": "id int, province string, city string, direction string",
    "claim_info": (
        "pol_no string, user_id string, buy_datetime string, insur_code string, "
        "claim_date string, claim_item string, claim_mnt decimal(16,4)"
    ),
    "mort_10_13": (
        "age int, cl1 decimal(10,8), cl2 decimal(10,8), cl3 decimal(10,8), "
        "cl4 decimal(10,8), cl5 decimal(10,8), cl6 decimal(10,8)"
    ),
    "dd_table": (
        "age int, male decimal(10,8), female decimal(10,8), k_male decimal(10,8), "
        "k_female decimal(10,8)"
    ),
    "pre_add_exp_ratio": (
        "ppp int, r1 decimal(10,8), r2 decimal(10,8), r3 decimal(10,8), r4 decimal(10,8), "
        "r5 decimal(10,8), r6_ decimal(10,8), r_avg decimal(10,8), r_max decimal(10,8)"
    ),
    "prem_std_real": "age_buy int, sex string, ppp int, bpp string, prem decimal(14,6)",
    "prem_cv_real": "age_buy int, sex string, ppp int, prem_cv decimal(15,7)",
    "policy_client": (
        "user_id string, name string, id_card string, phone string, sex string, "
        "birthday string, province string, city string, direction string, income int"
    ),
    "policy_benefit": (
        "pol_no string, user_id string, ppp int, age_buy int, buy_datetime string, "
        "insur_name string, insur_code string, pol_flag smallint, elapse_date string"
    ),
    "policy_surrender": (
        "pol_no string, user_id string, buy_datetime string, keep_days smallint, "
        "elapse_date string"
    ),
}

LANDING_TABLES = tuple(LANDING_DDL)

# Registers that arrive beside the ten source tables and are not part of their snapshot import.
REGISTER_DDL = {
    "policy_cover": "pol_no string, sum_assured decimal(14,2)",
    "death_register": "pol_no string, death_date string",
    "claim_notice": (
        "claim_id bigint, notice_no int, pol_no string, accident_date string, "
        "report_date string, claim_mnt decimal(16,4)"
    ),
}

# Rate columns of the two decrement tables.
MORTALITY_RATE_COLUMNS = ("cl1", "cl2", "cl3", "cl4", "cl5", "cl6")
ILLNESS_RATE_COLUMNS = ("male", "female", "k_male", "k_female")


_TYPES = {
    "int": T.IntegerType(), "smallint": T.ShortType(), "bigint": T.LongType(),
    "string": T.StringType(), "date": T.DateType(), "double": T.DoubleType(),
}
_FIELD = re.compile(r"(\w+) (decimal\((\d+),(\d+)\)|\w+)")


def schema_of(ddl: str) -> T.StructType:
    """StructType of a ``name type, ...`` column list (no session needed)."""
    fields = []
    for name, typ, p, s in _FIELD.findall(ddl):
        dtype = T.DecimalType(int(p), int(s)) if p else _TYPES[typ]
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


def landing_schema(table: str) -> T.StructType:
    return schema_of((LANDING_DDL | REGISTER_DDL)[table])


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns, in order, cast to their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_landing(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """A landing table from ``source_dir`` with its declared schema."""
    df = spark.read.parquet(table_path(source_dir, table))
    return conform(df, landing_schema(table))


class Landing:
    """Typed access to the landing tables of one snapshot folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, table: str) -> DataFrame:
        if table in LANDING_DDL or table in REGISTER_DDL:
            return read_landing(self.spark, self.source_dir, table)
        raise AttributeError(table)

    def table(self, name: str) -> DataFrame:
        return read_landing(self.spark, self.source_dir, name)
