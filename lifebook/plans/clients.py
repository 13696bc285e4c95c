"""Client and region jobs: clean dimensions, identity clusters, text interchange."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifebook.functions import text
from lifebook.operators import cleaning
from lifebook.operators.graph import min_label_components
from lifebook.sources import delimited
from lifebook.sources.landing import Landing, landing_schema
from lifebook.sources.warehouse import Warehouse


def client_dimension_clean(spark: SparkSession, source_dir: str,
                           warehouse: str | None = None) -> DataFrame:
    """One clean row per client (replaces the stored client dimension)."""
    dim = cleaning.client_dimension(Landing(spark, source_dir).policy_client)
    return Warehouse(spark, warehouse).overwrite(dim, "client_dim")


def area_dimension_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """The region dimension with trimmed names."""
    return cleaning.area_dimension(Landing(spark, source_dir).area)


def client_name_suffix(spark: SparkSession, source_dir: str, suffix: str = "_x") -> DataFrame:
    """Each client name followed directly by ``suffix`` (null names stay null)."""
    c = Landing(spark, source_dir).policy_client
    return c.select("user_id", "name", text.add_suffix("name", suffix).alias("tagged_name"))


def identity_edges(client: DataFrame) -> DataFrame:
    """(user_id, identity value) pairs: normalised id card and phone digits."""
    card = F.upper(text.strip("id_card"))
    phone = text.digits_only("phone")
    edges = client.select(
        "user_id",
        F.explode(F.array_compact(F.array(
            F.when(card != "", F.concat(F.lit("id:"), card)),
            F.when(phone != "", F.concat(F.lit("ph:"), phone)),
        ))).alias("value"),
    )
    return edges


def client_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Client ids grouped by shared identity numbers or phone numbers."""
    client = Landing(spark, source_dir).policy_client
    nodes = client.select(F.col("user_id").alias("node")).where(F.col("node").isNotNull())
    edges = identity_edges(client).withColumnRenamed("user_id", "node")
    labels = min_label_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("user_id"), F.col("label").alias("cluster_id"),
        F.col("cluster_size").cast("bigint"))


def tsv_roundtrip(df: DataFrame, path: str, schema) -> DataFrame:
    delimited.write_tsv(df, path)
    return delimited.read_tsv(df.sparkSession, path, schema)


def tab_delimited_roundtrip(spark: SparkSession, source_dir: str,
                            warehouse: str | None = None) -> DataFrame:
    """The client table stored as headerless tab-delimited text and read back."""
    schema = landing_schema("policy_client")
    path = Warehouse(spark, warehouse).path("policy_client_tsv")
    return tsv_roundtrip(Landing(spark, source_dir).policy_client, path, schema)


def read_client_extract(spark: SparkSession, path: str) -> DataFrame:
    """A comma-separated client extract with a header, types inferred."""
    return delimited.read_csv_inferred(spark, path)
