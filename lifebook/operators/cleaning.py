"""Cleaning of the client and region landing tables.

Repeated client rows differ only in case and surrounding white space, so after
cleaning every row of a user_id agrees and the dimension keeps any one of them
(``max`` per column: independent of row order and partitioning).  Grouping by
user_id aggregates map-side first, so a client with very many repeated rows
does not land whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifebook.functions import text
from lifebook.functions.dates import BIRTHDAY_FORMATS, parse_date

CLIENT_COLUMNS = (
    "user_id", "name", "id_card", "phone", "sex", "birthday", "province", "city",
    "direction", "income",
)


def clean_client_rows(client: DataFrame) -> DataFrame:
    """Row-wise cleaning: trimmed text (empty to null), sex and birthday normalised."""
    return client.select(
        F.col("user_id"),
        text.strip_to_null("name").alias("name"),
        F.upper(text.strip_to_null("id_card")).alias("id_card"),
        text.strip_to_null("phone").alias("phone"),
        text.normalise_sex("sex").alias("sex"),
        parse_date(text.strip("birthday"), BIRTHDAY_FORMATS).alias("birthday"),
        text.strip_to_null("province").alias("province"),
        text.strip_to_null("city").alias("city"),
        text.strip_to_null("direction").alias("direction"),
        F.col("income"),
    )


def client_dimension(client: DataFrame) -> DataFrame:
    """One clean row per distinct user_id."""
    cleaned = clean_client_rows(client)
    aggs = [F.max(c).alias(c) for c in CLIENT_COLUMNS if c != "user_id"]
    return cleaned.groupBy("user_id").agg(*aggs).select(*CLIENT_COLUMNS)


def area_dimension(area: DataFrame) -> DataFrame:
    """Regions with surrounding white space removed from the names."""
    return area.select(
        F.col("id"),
        text.strip("province").alias("province"),
        text.strip("city").alias("city"),
        F.col("direction"),
    )


def owner_sex(client: DataFrame) -> DataFrame:
    """Per user_id: 'M' when every client row says M (after cleaning), else 'F'."""
    is_m = F.when(F.upper(text.strip("sex")) == "M", 1).otherwise(0)
    return client.groupBy("user_id").agg(F.min(is_m).alias("__all_m")).select(
        "user_id", F.when(F.col("__all_m") == 1, "M").otherwise("F").alias("owner_sex")
    )
