"""Prepares a document table for language-model training, stage by stage.

``STAGES`` lists the stages in order.  Each takes (spark, docs, folder), where ``docs`` is what the stage before it
kept and ``folder`` holds the stored tables, and returns a DataFrame.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifebook.llm.byte_bpe import encode_documents, rank_file
from lifebook.llm.exact_dedup import drop_exact_copies
from lifebook.llm.mixing import mix_sources
from lifebook.llm.near_dedup import drop_near_duplicates
from lifebook.llm.tables import read_table, stored
from lifebook.llm.toxicity import drop_toxic, held_out


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the texts that the toxicity grammar, learned from the stored labels, scores 0.5 or more."""
    return drop_toxic(docs, read_table(spark, folder, "labels").where(~held_out(F.col("doc_id"))))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one of all texts that are equal but for white space."""
    return drop_exact_copies(docs)


def keep_one_variant(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each class of near-duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or thins the documents of each source to its target weight."""
    return mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, ids): the token ids to train on."""
    return encode_documents(docs, rank_file())


STAGES = [
    ("toxicity", reject_toxic),
    ("exact copies", keep_one_copy),
    ("near-duplicates", keep_one_variant),
    ("source mixture", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the stored documents; each stage's result is written as Parquet and read by the next."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
