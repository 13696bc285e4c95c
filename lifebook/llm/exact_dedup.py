"""Exact duplicates, found by merging sorted digest runs along a tree.

Every document becomes a digest of its text without white space.  Documents are
dealt over the leaves of a tree.  Each leaf sorts its digests into a run with one
entry per digest: the document that would stay and the number of copies.  In
every round ``fan_in`` neighbouring nodes send their runs to one parent, which
merges them and again keeps one entry per digest, until one run is left, spread
over tasks by digest.  A group of copies shrinks to one entry per node before it
moves, so its size never decides how much one task receives.

Only built-in DataFrame functions run on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lifebook.llm.tables import WHITE_SPACE, checkpointed, keep_rows, read_table, row_name, whole_text

LEAVES = 64
FAN_IN = 8


def without_white_space(text: Column) -> Column:
    for char in WHITE_SPACE:
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, digest, length, chars): SHA-256 and length of the text without white space, length of the original."""
    text = whole_text(F.col(text_col))
    return (docs.select(F.col(id_col).alias("id"), text.alias("text"), without_white_space(text).alias("bare"))
            .select("id", F.unhex(F.sha2("bare", 256)).alias("digest"), F.octet_length("bare").alias("length"),
                    F.char_length("text").alias("chars")))


def merge_digest_runs(digests: DataFrame, leaves: int = LEAVES, fan_in: int = FAN_IN) -> DataFrame:
    """One row (digest, length, keep_id, group_size) per distinct text.

    The entry that stays has the most characters, then the smallest id; a null id
    loses ties.  Digest and length must both agree, so a text is only ever merged
    with one of its own length.
    """
    runs = digests.select(
        "digest", "length", F.pmod(F.xxhash64("id"), F.lit(leaves)).alias("node"),
        F.struct((-F.col("chars")).alias("less"), F.col("id").isNull().alias("no_id"), "id").alias("first"),
        F.lit(1).cast("long").alias("copies"))
    while True:
        runs = (runs.groupBy("digest", "length", "node")
                .agg(F.min("first").alias("first"), F.sum("copies").alias("copies")))
        if leaves == 1:
            return runs.select("digest", "length", F.col("first.id").alias("keep_id"),
                               F.col("copies").alias("group_size"))
        leaves = -(-leaves // fan_in)
        runs = runs.withColumn("node", F.floor(F.col("node") / fan_in))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept, text_sha256.

    Null texts count as empty, and all texts of white space are copies of each
    other.  Rows that repeat both id and text are counted as copies and stand or
    fall together, since nothing tells them apart.  Other columns are not read.
    An empty table gives an empty result.
    """
    digests = checkpointed(text_digests(docs, id_col, text_col))
    groups = merge_digest_runs(digests).where("group_size > 1")
    found = digests.join(groups, ["digest", "length"], "left")
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return found.select(F.col("id").alias(id_col), keep.alias("keep_id"),
                        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                        F.col("id").eqNullSafe(keep).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each text, white space aside; all columns stay.

    Rows are told apart by id and text, so a null or repeated id only goes with the text that is a copy.
    One of the rows that repeat both stays.
    """
    named = docs.withColumn("__row", row_name(id_col, text_col))
    return keep_rows(named, exact_duplicates(named, "__row", text_col).where("group_size > 1"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays for it."""
    return exact_duplicates(read_table(spark, folder, "documents"))
