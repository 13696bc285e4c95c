"""Approximate nearest neighbours by robust-pruned directed graphs.

Equal vectors are indexed once.  The distinct vectors are dealt over shards of a
fixed size, and each shard becomes a graph.  A greedy search for a new vector
proposes neighbours.  Pruning keeps the closest and drops every other candidate
that lies much nearer to a kept one, so the edges that stay point in different
directions.  A query runs a beam search on each shard, and the shards' finds are
merged by their exact distances.

Queries travel in blocks; a task holds one shard and one block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifebook.llm.tables import read_table, stored

SHARD_ROWS = 4096
QUERY_BLOCK = 2048
DEGREE = 32
BEAM = 64
SEARCH_BEAM = 96
RELAXED = 1.2
BATCH = 256
# Nodes that a search opens at a time.
OPENED = 4
QUERY_EVERY = 100


class Graph:
    """A directed graph over vectors, for searches by Euclidean distance.

    Distances come from differences in double precision.  A power of two, which loses no digits, first brings the
    components to 1 at most, so that no square overflows.
    """

    def __init__(self, vectors: np.ndarray, links: np.ndarray | None = None):
        self.exponent = -int(np.frexp(np.abs(vectors).max())[1])
        self.vectors = np.ldexp(vectors.astype(np.float64), self.exponent)
        self.entry = int(np.argmin(((self.vectors - self.vectors.mean(axis=0)) ** 2).sum(axis=1)))
        self.links = links if links is not None else self._build()

    def _distances(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Squared distance of each query to the nodes in its row; infinite for the empty node -1."""
        near = np.full(nodes.shape, np.inf)
        rows, columns = np.nonzero(nodes >= 0)
        apart = self.vectors[nodes[rows, columns]]
        apart -= queries[rows]
        near[rows, columns] = np.einsum("nd,nd->n", apart, apart)
        return near

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """The nodes nearest to each query that a beam search finds, nearest first, filled up with -1."""
        count = len(queries)
        rows = np.arange(count)[:, None]
        nodes = np.full((count, beam), -1)
        nodes[:, 0] = self.entry
        near = self._distances(queries, nodes)
        closed = np.zeros((count, beam), bool)
        seen = np.zeros((count, len(self.vectors) + 1), bool)  # the last column takes the empty node
        seen[:, self.entry] = seen[:, -1] = True
        while True:
            waiting = np.where(closed | (nodes < 0), np.inf, near)
            chosen = np.argsort(waiting, axis=1)[:, :OPENED]
            opened = np.where(np.isfinite(waiting[rows, chosen]), nodes[rows, chosen], -1)
            if (opened < 0).all():
                return nodes
            closed[rows, chosen] = True
            found = np.where(opened[:, :, None] < 0, -1, self.links[opened]).reshape(count, -1)
            found = np.sort(found, axis=1)
            found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
            found[seen[rows, found]] = -1
            seen[rows, found] = True
            nodes = np.hstack([nodes, found])
            near = np.hstack([near, self._distances(queries, found)])
            closed = np.hstack([closed, np.zeros(found.shape, bool)])
            order = np.argsort(near, axis=1, kind="stable")[:, :beam]
            nodes, near, closed = nodes[rows, order], near[rows, order], closed[rows, order]

    def _prune(self, nodes: np.ndarray, candidates: np.ndarray, relaxed: float) -> np.ndarray:
        """For each node up to DEGREE of its candidates, none of them much nearer to a kept one than to the node."""
        rows = np.arange(len(nodes))
        candidates = np.sort(np.where(candidates == nodes[:, None], -1, candidates), axis=1)
        candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
        own = self._distances(self.vectors[nodes], candidates)
        order = np.argsort(own, axis=1)
        candidates, own = candidates[rows[:, None], order], own[rows[:, None], order]
        # Seen from the node, so that the products keep their digits wherever the vectors lie.
        there = self.vectors[candidates] - self.vectors[nodes][:, None]
        norms = np.einsum("nkd,nkd->nk", there, there)
        between = norms[:, :, None] + norms[:, None, :] - 2 * there @ there.transpose(0, 2, 1)
        alive = candidates >= 0
        kept = np.full((len(nodes), DEGREE), -1)
        for i in range(DEGREE):
            first = alive.argmax(axis=1)
            some = alive[rows, first]
            if not some.any():
                break
            kept[some, i] = candidates[rows, first][some]
            alive &= (relaxed ** 2 * between[rows, first] > own) | ~some[:, None]
            alive[rows, first] = False
        return kept

    def _build(self) -> np.ndarray:
        count = len(self.vectors)
        random = np.random.default_rng(count)
        # Twice the degree leaves room for links back before a node is pruned again.
        self.links = links = np.full((count, 2 * DEGREE), -1)
        links[:, :DEGREE // 2] = random.integers(0, count, (count, DEGREE // 2))
        for relaxed in (1.0, RELAXED):
            order = random.permutation(count)
            for at in range(0, count, BATCH):
                nodes = order[at:at + BATCH]
                found = self.search(self.vectors[nodes], BEAM)
                kept = self._prune(nodes, np.hstack([found, links[nodes]]), relaxed)
                links[nodes] = -1
                links[nodes, :DEGREE] = kept
                self._link_back(np.repeat(nodes, DEGREE), kept.ravel(), relaxed)
        return links

    def _link_back(self, sources: np.ndarray, targets: np.ndarray, relaxed: float) -> None:
        sources, targets = sources[targets >= 0], targets[targets >= 0]
        order = np.argsort(targets, kind="stable")
        sources, (targets, begin, count) = sources[order], np.unique(targets[order], return_index=True, return_counts=True)
        added = np.full((len(targets), count.max(initial=0)), -1)
        added[np.repeat(np.arange(len(targets)), count), np.arange(len(sources)) - np.repeat(begin, count)] = sources
        for at in range(0, len(targets), BATCH):
            some, more = targets[at:at + BATCH], added[at:at + BATCH]
            merged = -np.sort(-np.hstack([self.links[some], more]), axis=1)
            merged[:, 1:][merged[:, 1:] == merged[:, :-1]] = -1
            merged = -np.sort(-merged, axis=1)
            full = (merged >= 0).sum(axis=1) > self.links.shape[1]
            self.links[some] = merged[:, :self.links.shape[1]]
            if full.any():
                self.links[some[full]] = -1
                self.links[some[full], :DEGREE] = self._prune(some[full], merged[full], relaxed)


def usable(vector: Column) -> Column:
    """Neither null nor zero, and without null or non-finite components."""
    plain = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(plain & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_index(vectors: DataFrame, neighbours: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per shard of ``vectors`` (id, vector): its distinct vectors, their ids and the graph.

    Of equal vectors the ``neighbours`` + 1 smallest ids are kept; no query can return more.
    """
    equal = Window.partitionBy("vector").orderBy("id")
    first = vectors.withColumn("n", F.row_number().over(equal)).where(F.col("n") <= neighbours + 1)
    distinct = stored(first.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")), "distinct-vectors")
    shards = max(1, -(-distinct.count() // shard_rows))

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        graph = Graph(vectors := np.stack(shard["vector"]).astype(np.float64))
        return pd.DataFrame({
            "shard": shard["shard"].iloc[:1], "size": len(vectors[0]), "vectors": vectors.tobytes(),
            "links": graph.links.astype(np.int32).tobytes(), "ids": np.concatenate(shard["ids"].to_numpy()).astype(np.int64).tobytes(),
            "counts": shard["ids"].map(len).to_numpy(np.int32).tobytes()})

    dealt = distinct.withColumn("shard", F.concat_ws("-", F.size("vector"), F.pmod(F.xxhash64("vector"), F.lit(shards))))
    return stored(dealt.repartition(shards, "shard").groupBy("shard").applyInPandas(
        build, "shard string, size int, vectors binary, links binary, ids binary, counts binary"), "vector-graphs")


def search_index(index: DataFrame, queries: DataFrame, neighbours: int, beam: int = SEARCH_BEAM,
                 query_block: int = QUERY_BLOCK) -> DataFrame:
    """(query_id, rank, id, score): for each row (id, vector) of ``queries`` its nearest others, by exact distance, then id."""
    blocks = max(1, -(-queries.count() // query_block))

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"size": block["size"].iloc[:1], "query_ids": block["id"].to_numpy(np.int64).tobytes(),
                             "queries": np.stack(block["vector"]).astype(np.float64).tobytes()})

    packed = (queries.withColumn("size", F.size("vector")).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
              .groupBy("size", "block").applyInPandas(pack, "size int, query_ids binary, queries binary"))
    # Every block visits every shard of its dimension: list the shards per dimension, then fetch them by name.
    names = index.groupBy("size").agg(F.collect_list("shard").alias("shards"))
    visits = packed.join(names, "size").withColumn("shard", F.explode("shards")).drop("shards", "size").join(index, "shard")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                vectors = np.frombuffer(row.vectors, np.float64).reshape(-1, row.size)
                graph = Graph(vectors, np.frombuffer(row.links, np.int32).reshape(len(vectors), -1))
                ids, ends = np.frombuffer(row.ids, np.int64), np.cumsum(np.frombuffer(row.counts, np.int32))
                query_ids = np.frombuffer(row.query_ids, np.int64)
                queries = np.frombuffer(row.queries, np.float64).reshape(-1, row.size)
                for at in range(0, len(queries), BATCH):
                    yield nearest(graph, ids, ends, query_ids[at:at + BATCH], queries[at:at + BATCH])

    def nearest(graph: Graph, ids: np.ndarray, ends: np.ndarray, query_ids: np.ndarray, queries: np.ndarray) -> pd.DataFrame:
        queries = np.ldexp(queries, graph.exponent)
        nodes = graph.search(queries, beam)
        rows, columns = np.nonzero(nodes >= 0)
        nodes = nodes[rows, columns]
        exact = np.ldexp(np.sqrt(((graph.vectors[nodes] - queries[rows]) ** 2).sum(axis=1)), -graph.exponent)
        counts = np.diff(ends, prepend=0)[nodes]
        member = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(ends[nodes] - counts, counts)
        found = pd.DataFrame({"query_id": np.repeat(query_ids[rows], counts), "id": ids[member], "score": np.repeat(exact, counts)})
        found = found[found["query_id"] != found["id"]].sort_values(["query_id", "score", "id"])
        return found.groupby("query_id").head(neighbours)

    found = visits.repartition("shard").mapInPandas(search, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours).select("query_id", "rank", "id", "score")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, neighbours: int = 10, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score) of the nearest rows of ``vectors`` to each row of ``queries``, itself left out.

    Ids are integers.  Vectors that are null, zero or hold null or non-finite components take no part, nor do rows
    with a null id; vectors are only compared with others of their length.  With fewer rows than ``neighbours`` all
    are returned.  An empty table gives an empty result.
    """
    def plain(df: DataFrame) -> DataFrame:
        return (df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
                .where(F.col("id").isNotNull() & usable(F.col("vector"))))

    return search_index(build_index(plain(vectors), neighbours), plain(queries), neighbours)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = read_table(spark, folder, "embeddings")
    found = nearest_vectors(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
