"""A Merkle manifest of a dataset: one digest for all rows, and for each row the proof that it belongs to them.

Every row becomes a leaf.  The leaves of a group, in order of id, are the lowest
nodes of its tree; runs of eight nodes become their parent until one is left.
The groups' last nodes, in order of group, are joined into the root likewise.

A node's place in its tree, written in base eight, names its ancestors digit by
digit.  Within blocks of 8 ** 4 leaves the digits are grouped away one after the
other, last digit first, and each parent keeps its children as nested structs.
One shuffle serves all levels of a block, and the finished block is unfolded into
its leaves with their siblings at every level, without a join.  The blocks' own
nodes go through the same steps, thousands of times fewer, until the root is
found; what they find is joined back to the blocks, never to the leaves.

Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lifebook.llm.tables import stored

FANOUT = 8
# Levels that are rolled up inside one block of FANOUT ** LEVELS nodes.
LEVELS = 4
BLOCK = FANOUT ** LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def hashed(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*fields: Column) -> Column:
    """The digest of a row: each field as its length in bytes, a colon and its value, or as a dash if null."""
    values = [f.cast("string") for f in fields]
    return hashed(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and the siblings in its proof."""
    return F.aggregate(proof, leaf, lambda node, step: hashed(step["before"], node, step["after"]))


def proof_digest(proof: Column) -> Column:
    """One digest for all siblings of a proof, level by level from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def placed(nodes: DataFrame, order: Sequence[str], name: str) -> tuple[DataFrame, int]:
    """``nodes`` with their ``place`` in the tree named by column ``tree``, from 0, and its ``size``; and the largest size.

    The rows are sorted over the whole cluster and numbered within tasks; only one row per task and tree is counted on.
    """
    run = F.shiftright("number", 33)
    numbered = stored(nodes.orderBy("tree", *order).withColumn("number", F.monotonically_increasing_id()), name)
    runs = numbered.groupBy("tree", run.alias("run")).agg(F.min("number").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("tree").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(runs.select("tree", "run", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"),
                                F.sum("n").over(Window.partitionBy("tree")).alias("size")), f"{name}-starts")
    found = (numbered.withColumn("run", run).join(starts, ["tree", "run"])
             .withColumn("place", F.col("start") + F.col("number") - F.col("first")).drop("run", "first", "start", "number"))
    return found, starts.agg(F.max("size")).first()[0] or 0


def _parent(children: Column, level: int) -> Column:
    """The digest over ``children``; a tree's last remaining node stays as it is."""
    return F.when(F.col("size") > FANOUT ** level, hashed(F.array_join(children["digest"], ""))).otherwise(children[0]["digest"])


def _blocks(nodes: DataFrame) -> DataFrame:
    """(tree, block, size, digest, children): ``nodes`` (tree, place, size, digest, item) rolled up block by block."""
    digits = [F.floor(F.col("place") / FANOUT ** level) % FANOUT for level in range(LEVELS)]
    names = [f"digit{level}" for level in range(LEVELS)]
    level_rows = (nodes.select("tree", F.floor(F.col("place") / BLOCK).alias("block"), "size", "digest",
                               F.col("item").alias("children"), *(d.alias(n) for d, n in zip(digits, names)))
                  .repartition("tree", "block"))
    for level in range(LEVELS):
        child = F.struct(F.col(names[level]).alias("digit"), "digest", "children")
        level_rows = (level_rows.groupBy("tree", "block", "size", *names[level + 1:])
                      .agg(F.array_sort(F.collect_list(child)).alias("children"))
                      .withColumn("digest", _parent(F.col("children"), level)))
    return level_rows


def _unfolded(children: Column, above: Column, level: int) -> Column:
    """All nodes below ``children`` as an array of (item, digest, proof), where ``above`` is the proof of their parent."""
    def one(child: Column, at: Column) -> Column:
        step = F.struct(F.array_join(F.slice(children["digest"], 1, at), "").alias("before"),
                        F.array_join(F.slice(children["digest"], at + 2, FANOUT), "").alias("after"))
        proof = F.concat(F.when(F.col("size") > FANOUT ** level, F.array(step)).otherwise(F.slice(F.array(step), 1, 0)), above)
        if level:
            return _unfolded(child["children"], proof, level - 1)
        return F.struct(child["children"].alias("item"), child["digest"].alias("digest"), proof.alias("proof"))

    found = F.transform(children, one)
    return F.flatten(found) if level else found


def _proofs(nodes: DataFrame, largest: int, name: str) -> DataFrame:
    """(item, digest, top, root, proof) of ``nodes``, whose largest tree has ``largest`` of them; ``top`` is the last node of the tree."""
    blocks = stored(_blocks(nodes), name)
    heads = blocks.select("tree", "block", "size", "digest", F.struct("tree", "block").alias("item"))
    if largest > BLOCK:
        upper = heads.withColumn("size", F.ceil(F.col("size") / BLOCK)).withColumnRenamed("block", "place")
        above = _proofs(upper, -(-largest // BLOCK), f"{name}-up")
    else:  # one node is left of each tree; together they make the last tree
        trees, count = placed(heads.select(F.lit("").alias("tree"), "digest", "item"), ["item"], f"{name}-trees")
        if count > 1:
            above = _proofs(trees, count, f"{name}-root").withColumn("top", F.col("digest"))
        else:
            above = trees.select("item", "digest", F.col("digest").alias("top"), F.col("digest").alias("root"),
                                 F.expr("array_remove(array(named_struct('before', '', 'after', '')), named_struct('before', '', 'after', ''))").alias("proof"))
    above = stored(above.select("item.*", "top", "root", F.col("proof").alias("above")), f"{name}-above")
    return (blocks.join(above, ["tree", "block"])
            .select("top", "root", F.inline(_unfolded(F.col("children"), F.col("above"), LEVELS - 1))))


def manifest(docs: DataFrame, fields: Sequence[str] = FIELDS, id_col: str = "doc_id", group_col: str = "lang",
             carried: Sequence[str] = ()) -> DataFrame:
    """One row per input row: id, the columns ``carried``, leaf, subroot (of its group), root, and proof.

    A proof lists for every level from the leaf to the root the digests of the siblings ``before`` and ``after``, each
    joined to one string; ``folded`` turns a leaf and its proof into the root.  Null fields differ from empty ones.  Rows
    with a null group form the first group, rows with a null id come first in theirs, and rows that repeat an id follow
    each other in order of their digests.  Other columns are not read.  An empty table gives an empty manifest.
    """
    group = F.col(group_col).cast("string")
    leaves = docs.select(F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree"), F.struct(id_col, *carried).alias("item"),
                         leaf_digest(*map(F.col, fields)).alias("digest"))
    nodes, largest = placed(stored(leaves, "leaves"), [f"item.{id_col}", "digest"], "ordered-leaves")
    return (_proofs(nodes, largest, "tree-blocks")
            .select("item.*", F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root", "proof"))


def verified_rows(proofs: DataFrame, leaf: Column) -> DataFrame:
    """``proofs`` with the root that ``leaf`` leads to as ``folded_root``, and whether that is the manifest's as ``verified``."""
    return (proofs.withColumn("folded_root", folded(leaf, F.col("proof")))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
