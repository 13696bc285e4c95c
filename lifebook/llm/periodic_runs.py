"""Passages that repeat themselves word by word: all runs of a text, found with suffix trees.

A run is a longest stretch of words with some smallest period.  Here it counts if
it holds its period at least ``REPEATS`` times and has ``SHORTEST`` words or more.

Every run contains a Lyndon word of the period's length: the longest one that
starts at its place, for the order of words or for the reverse order.  So one
candidate per place and order is enough.  A suffix tree of the words, built by
Ukkonen's method, gives the order of all suffixes, and with it the Lyndon words.
Its Euler tour gives the common prefix of any two suffixes in constant time, as
the least depth passed between their leaves.  That extends a candidate to the
right; the tree of the reversed words extends it to the left.

A word that occurs less often than a run repeats is in no run, so it ends every
stretch that could hold one.  Texts are cut at such words until none is left, and
only what remains gets trees; most of a natural text doesn't.  Spark spreads the
documents over tasks, and no step looks at two documents together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPEATS = 4
SHORTEST = 6
# Bytes of text whose words are numbered and cut together; a longer text is a block of its own.
BLOCK = 1 << 21


class SuffixTree:
    """Common prefixes and the order of all suffixes of a list of whole numbers from 0."""

    def __init__(self, symbols: list[int]):
        self.size = len(symbols)
        order, depths = self._tour(*self._build([*symbols, -1]))
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        # least[k][r]: the least depth passed on the way over 2 ** k leaves from rank r - 1 on
        self.least = [np.array(depths, np.int32)]
        while 1 << len(self.least) <= len(order):
            half = 1 << (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    @staticmethod
    def _build(text: list[int]) -> tuple[list[int], list[int], list[dict[int, int] | None], list[int]]:
        """Ukkonen's method: per node the text span of its edge, its children by first symbol, and a leaf's suffix."""
        size = len(text)
        begin, end, children, link, suffix = [0], [0], [{}], [0], [-1]
        node = edge = length = waiting = 0
        for at, symbol in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    edge = at
                below = children[node]
                child = below.get(text[edge])
                if child is None:
                    below[symbol] = len(begin)
                    if unlinked:
                        link[unlinked] = node
                        unlinked = 0
                else:
                    start = begin[child]
                    span = min(end[child], at + 1) - start
                    if length >= span:
                        node, edge, length = child, edge + span, length - span
                        continue
                    if text[start + length] == symbol:
                        if unlinked:
                            link[unlinked] = node
                        length += 1
                        break
                    middle = len(begin)
                    begin.append(start)
                    end.append(start + length)
                    children.append({text[start + length]: child, symbol: middle + 1})
                    link.append(0)
                    suffix.append(-1)
                    below[text[start]] = middle
                    begin[child] = start + length
                    if unlinked:
                        link[unlinked] = middle
                    unlinked = middle
                begin.append(at)
                end.append(size)
                children.append(None)
                link.append(0)
                suffix.append(at - waiting + 1)
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = at - waiting + 1
        return begin, end, children, suffix

    @staticmethod
    def _tour(begin: list[int], end: list[int], children: list[dict[int, int] | None], suffix: list[int]) -> tuple[list[int], list[int]]:
        """The suffixes in order, and for each the least depth passed since the one before."""
        order, depths, least = [], [], 0
        todo = [(0, 0, 0)]  # node, its parent's depth, least depth passed when the tour gets there (or -1: as it was)
        while todo:
            node, above, passed = todo.pop()
            if passed >= 0:
                least = passed
            below = children[node]
            if below is None:
                order.append(suffix[node])
                depths.append(least)
                continue
            depth = above + end[node] - begin[node]
            first, *others = sorted(below)
            todo.extend((below[s], depth, depth) for s in reversed(others))
            todo.append((below[first], depth, -1))
        return order, depths

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes at ``a`` and ``b`` have in common, for arrays of different places."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(a), np.int64)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << k)])
        return found

    def lyndon_ends(self) -> tuple[np.ndarray, np.ndarray]:
        """Where the longest Lyndon word from each place ends, for the order of symbols and for the reverse order.

        It ends where the next smaller suffix starts, or the next greater one.
        """
        ends, rank = [], self.rank.tolist()
        for ranks in (rank, [-r for r in rank]):
            found, open_places = [self.size] * self.size, []
            for at, r in enumerate(ranks[:-1]):
                while open_places and ranks[open_places[-1]] > r:
                    found[open_places.pop()] = at
                open_places.append(at)
            ends.append(np.array(found, np.int64))
        return ends[0], ends[1]


def runs(symbols: np.ndarray, repeats: int = REPEATS, shortest: int = SHORTEST) -> np.ndarray:
    """All runs of an array of whole numbers from 0, as rows (start, length, period) in order; ``repeats`` is at least 3."""
    size = len(symbols)
    none = np.zeros((0, 3), np.int64)
    if size < max(repeats, shortest):
        return none
    tree = SuffixTree(symbols.tolist())
    places = np.tile(np.arange(size), 2)
    periods = np.concatenate(tree.lyndon_ends()) - places
    # One of the Lyndon words starts within the run's first two periods, so at least this much follows after it.
    able = places + (repeats - 1) * periods <= size
    places, periods = places[able], periods[able]
    right = tree.common(places, places + periods)
    able = right >= (repeats - 2) * periods
    if not able.any():
        return none
    places, periods, right = places[able], periods[able], right[able]
    left = SuffixTree(symbols[::-1].tolist()).common(size - places, size - places - periods)
    found = np.stack((places - left, left + periods + right, periods), axis=1)
    return np.unique(found[found[:, 1] >= np.maximum(shortest, repeats * periods)], axis=0).reshape(-1, 3)


def stretches(symbols: np.ndarray, texts: np.ndarray, repeats: int = REPEATS, shortest: int = SHORTEST) -> list[tuple[int, int]]:
    """The spans that can hold runs, after cutting at rare symbols; ``texts`` numbers each symbol's text, in ascending order."""
    places, part = np.arange(len(symbols)), texts
    width = int(symbols.max(initial=0)) + 1
    while len(places):
        _, which, count = np.unique(part * width + symbols[places], return_inverse=True, return_counts=True)
        often = count[which] >= repeats
        if often.all():
            break
        places, part = places[often], part[often]
        part = np.cumsum((np.diff(places, prepend=-2) != 1) | (np.diff(part, prepend=-1) != 0))
        long_enough = np.bincount(part)[part] >= shortest
        places, part = places[long_enough], part[long_enough]
    if not len(places):
        return []
    cuts = np.flatnonzero(np.diff(part)) + 1
    return list(zip(places[np.append(0, cuts)].tolist(), (places[np.append(cuts - 1, len(places) - 1)] + 1).tolist()))


def text_runs(texts: list[str | None]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """The words of each text and its runs."""
    at = 0
    while at < len(texts):
        split, size = [], 0
        while at < len(texts) and (not split or size < BLOCK):
            text = (texts[at] or "").encode()
            split.append(text.split())  # bytes are only split at ASCII white space
            size += len(text)
            at += 1
        sizes = np.array([len(words) for words in split])
        first = np.cumsum(sizes) - sizes
        flat = np.empty(sizes.sum(), object)
        flat[:] = [word for words in split for word in words]
        symbols = pd.factorize(flat)[0].astype(np.int64)
        owner = np.repeat(np.arange(len(split)), sizes)
        found: list[list[np.ndarray]] = [[np.zeros((0, 3), np.int64)] for _ in split]
        for begin, end in stretches(symbols, owner):
            found[owner[begin]].append(runs(symbols[begin:end]) + [begin - first[owner[begin]], 0, 0])
        yield from ((words, np.concatenate(parts)) for words, parts in zip(split, found))


def collapsed(words: list[bytes], found: np.ndarray) -> str:
    """The words joined by one space, without those that only repeat: each run keeps its first period."""
    if len(found):
        kept = np.ones(len(words), bool)
        for start, length, period in found.tolist():
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words).decode()


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``runs`` (start, length, period; counted in words from 0, in that order) and ``collapsed``.

    ``collapsed`` is the text without the words that a run repeats, joined by one space.  Words end at ASCII white space
    only.  Null and empty texts have no runs and collapse to an empty text.  Other columns are not read, and repeated
    rows stay.  An empty table gives an empty result.  The trees of a stretch of n repeated words take some 1.5 KB n.
    """

    def collapse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = [([dict(zip(("start", "length", "period"), run)) for run in found.tolist()], collapsed(words, found))
                    for words, found in text_runs(batch["text"].tolist())]
            yield pd.DataFrame({"id": batch["id"], "runs": [d[0] for d in done], "collapsed": [d[1] for d in done]})

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return (texts.mapInPandas(collapse, f"id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
            .withColumnRenamed("id", id_col))


def run_digests(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """A summary of ``collapse_runs``: the number of runs, the run with the most repeats, and digests of runs and text."""
    # Of equal quotients the smallest start, then the smallest period.
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("repeats"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), "best.length",
        (-F.col("best.period")).alias("period"), F.expr("best.length * 1000 div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
