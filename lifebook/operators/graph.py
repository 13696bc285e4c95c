"""Connected components on DataFrames, in a logarithmic number of rounds.

Every round points each node's larger neighbours at its smallest neighbour, then
each node's smaller neighbours at the smallest of them.  Paths halve, so a chain
of a thousand links needs about a dozen rounds, and the loop ends when nothing
changes.  The smallest neighbour is combined map-side and joined back, so a node
with very many links is not gathered on one task.  Each round is checkpointed to
the session's shared checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifebook.sources.warehouse import shared_dir


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
    smallest = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    return both.where(F.col("other") > F.col("node")).join(smallest, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(smallest, "high").where(F.col("low") > F.col("least")).select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(smallest.select("high", F.col("least").alias("low"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, label) for every node that has a link; the label is the component's smallest node.

    ``links`` has two columns of node ids, in any direction.  Rows with a null end link nothing.
    """
    shared_dir(links.sparkSession)
    a, b = links.columns
    links = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint())
    state = None
    while True:
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        links = _small_star(_large_star(links)).checkpoint()
    return links.select(F.col("high").alias("node"), F.col("low").alias("label")).union(
        links.select(F.col("low").alias("node"), F.col("low").alias("label")).distinct())


def min_label_components(nodes: DataFrame, edges: DataFrame, node: str = "node",
                         value: str = "value") -> DataFrame:
    """Component label (smallest node id) per node, where nodes link when they share a value.

    ``nodes`` has one column ``node``; ``edges`` has (node, value) pairs.  Each node is linked to the smallest node
    with the same value, so a value shared by n nodes makes n links.
    """
    smallest = edges.groupBy(value).agg(F.min(node).alias("__least"))
    links = edges.join(smallest, value).select(node, "__least")
    found = connected_components(links).withColumnRenamed("node", node)
    return nodes.select(node).distinct().join(found, node, "left").select(node, F.coalesce("label", F.col(node)).alias("label"))
