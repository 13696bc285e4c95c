"""Token counts of a corpus for every context limit, from an exact histogram of lengths.

Documents are aggregated by encoded length.  With suffix sums over the lengths,
the histogram answers totals, quantiles and what is left after truncation at any
limit, without reading the corpus again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifebook.llm.byte_bpe import for_one_task, rank_file
from lifebook.llm.tables import checkpointed, read_table

# Neighbouring lengths are summed in blocks, then the blocks, so no task sees all lengths.
BLOCK = 256


def token_lengths(docs: DataFrame, ranks: bytes, text_col: str = "text") -> DataFrame:
    """One row ``n_tokens`` per input row; null and empty texts have none."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(ranks)

    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        with for_one_task(vocabulary.value) as encoder:
            for batch in texts:
                yield pd.Series([len(encoder.encode(t or "")) // 4 for t in batch], dtype="int64")

    return docs.select(F.pandas_udf(count, "long")(F.col(text_col)).alias("n_tokens"))


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per distinct ``n_tokens``, with what a context limit of that many tokens does to the corpus.

    documents, tokens: of exactly this length.  longer: documents beyond it.  total_tokens: of the whole corpus.
    truncated_tokens: what is left when every document is cut at this length.  share_within: documents that fit whole.
    Repeated rows count each time.  An empty table gives an empty histogram.
    """
    exact = checkpointed(lengths.groupBy("n_tokens").agg(F.count("*").alias("documents"))
                         .withColumn("tokens", F.col("n_tokens") * F.col("documents"))
                         .withColumn("block", F.floor(F.col("n_tokens") / BLOCK)))
    beyond = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = (exact.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
              .select("block", F.coalesce(F.sum("d").over(beyond), F.lit(0)).alias("later_documents"),
                      F.coalesce(F.sum("t").over(beyond), F.lit(0)).alias("later_tokens"),
                      F.sum("d").over(everything).alias("total_documents"), F.sum("t").over(everything).alias("total_tokens")))
    within = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    longer = F.col("later_documents") + F.coalesce(F.sum("documents").over(within), F.lit(0))
    longer_tokens = F.col("later_tokens") + F.coalesce(F.sum("tokens").over(within), F.lit(0))
    return exact.join(blocks, "block").select(
        "n_tokens", "documents", "tokens", longer.alias("longer"), "total_documents", "total_tokens",
        (F.col("total_tokens") - longer_tokens + longer * F.col("n_tokens")).alias("truncated_tokens"),
        ((F.col("total_documents") - longer) / F.col("total_documents")).alias("share_within"))


def truncated_total(histogram: DataFrame, limit: int) -> int:
    """Tokens left when every document is cut at ``limit``: the next shorter length's answer, plus what its longer documents gain."""
    row = histogram.where(F.col("n_tokens") <= limit).agg(F.max_by(F.struct("n_tokens", "longer", "truncated_tokens"), "n_tokens").alias("r")).first()["r"]
    if row is None:
        documents = histogram.agg(F.max("total_documents").alias("n")).first()["n"] or 0
        return documents * limit
    return row["truncated_tokens"] + row["longer"] * (limit - row["n_tokens"])


def length_quantile(histogram: DataFrame, share: float) -> int | None:
    """The smallest length that at least ``share`` of the documents do not exceed."""
    return histogram.where(F.col("share_within") >= share).agg(F.min("n_tokens").alias("n")).first()["n"]


def document_token_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Length histogram of all documents."""
    return length_histogram(token_lengths(read_table(spark, folder, "documents"), rank_file()))
