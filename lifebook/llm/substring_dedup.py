"""Repeated passages, found by a distributed merge sort of suffixes.

A byte is repeated if it lies in a string of ``LENGTH`` bytes that also starts
somewhere else in the corpus.  Sorting every suffix would multiply the corpus, so
only suffixes that can matter travel:

1. Every window of ``LENGTH`` bytes is assigned to an anchor inside it, chosen by
   content alone, so equal windows have equal anchors at equal places.  There is
   about one anchor per 80 bytes.  Anchors seen once are done: none of their
   windows repeats.
2. An anchor's context is the stretch that its windows cover.  Anchors whose whole
   context occurs again are done too: all their windows repeat.  Both are
   decided by counting fingerprints, combined before they are exchanged.
3. For the anchors left, at the edges of repeated passages, each task sorts the
   suffixes that start there into runs.  Runs are exchanged front-coded: a suffix
   without the prefix it shares with the one before.  A loser tree merges
   them and never compares a known common prefix again.  The common prefixes of
   neighbours, with the bytes left of the anchors, tell which windows repeat.
4. An anchor with more contexts than one task should merge, as in a passage that
   very many documents share, is left out of 3.  The windows of its contexts are
   counted by fingerprints instead, combined before they are exchanged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lifebook.llm.near_dedup import BLOCK, GOLDEN, _powers, mix
from lifebook.llm.tables import read_table, stored, whole_text

LENGTH = 200
ANCHOR = 40
# Suffixes that one merge task takes on average.
MERGED_SUFFIXES = 40_000
# Contexts of one anchor that are merged by one task, at most; the windows of a more frequent anchor are counted.
MERGED_CONTEXTS = 10_000
# Lists of positions are broadcast up to this total length (some 200 MB), and joined by shuffle beyond.
BROADCAST_POSITIONS = 8_000_000
# Bits of a hash that give way to the position, so that the first of equal anchors wins.
PLACE = np.uint64((1 << 21) - 1)


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each anchor: fingerprints of its first bytes and of its context, and its place.

    The place packs the start of its first window, how many more windows follow, and how far the anchor lies behind
    that start.
    """
    table, up, down = _powers()
    found = [(np.zeros(0, np.uint64),) * 3]
    width = LENGTH - ANCHOR + 1
    for at in range(0, max(len(data) - LENGTH + 1, 0), BLOCK):
        block = data[at:at + BLOCK + LENGTH - 1]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(table[block] * up[:len(block)])))
        heads = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * down[:len(block) - ANCHOR + 1])
        ranked = (heads & ~PLACE) | np.arange(len(heads), dtype=np.uint64)
        chosen = (_sliding_least(ranked, width) & PLACE).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], chosen[1:] != chosen[:-1])))
        last = np.concatenate((first[1:], [len(chosen)])) - 1
        anchor = chosen[first]
        shape = ((last - first) << 8 | anchor - first).astype(np.uint64)
        context = mix(mix((sums[last + LENGTH] - sums[first]) * down[first]) + shape * GOLDEN)
        found.append((heads[anchor], context, (first + at).astype(np.uint64) << np.uint64(16) | shape))
    return tuple(map(np.concatenate, zip(*found)))


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours, from running minima within blocks of that width."""
    blocks = np.full(-(-len(values) // width) * width, np.uint64((1 << 64) - 1))
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:len(values) - width + 1], forward[width - 1:len(values)])


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix, of which ``known`` bytes need no look."""
    end = min(len(a), len(b))
    x, y = a[known:end], b[known:end]
    if x == y:
        return end
    return end - ((int.from_bytes(x) ^ int.from_bytes(y)).bit_length() + 7) // 8


def front_coded(suffixes: list[bytes]) -> tuple[list[int], list[bytes]]:
    """For sorted suffixes, what each shares with the one before, and the rest of it."""
    shared = [0, *(common_prefix(a, b) for a, b in zip(suffixes, suffixes[1:]))]
    return shared, [s[n:] for s, n in zip(suffixes, shared)]


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> tuple[list[tuple[int, int]], list[int]]:
    """Merges front-coded runs: the order as (run, place in it), and what each suffix shares with the one before."""
    size = 1 << max(len(runs) - 1, 0).bit_length()
    heads: list[bytes | None] = [None] * size
    shared, places = [0] * size, [-1] * size

    def advance(run: int) -> None:
        places[run] += 1
        lengths, rests = runs[run]
        if places[run] < len(rests):
            shared[run] = lengths[places[run]]
            heads[run] = (heads[run] or b"")[:shared[run]] + rests[places[run]]
        else:
            heads[run] = None

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser of two heads whose ``shared`` refers to the same suffix; the loser's then refers to the winner."""
        if heads[a] is None or heads[b] is None:
            return (b, a) if heads[a] is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        both = common_prefix(heads[a], heads[b], shared[a])
        winner, loser = (a, b) if heads[a][both:both + 1] <= heads[b][both:both + 1] else (b, a)
        shared[loser] = both
        return winner, loser

    for run in range(len(runs)):
        advance(run)
    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best, order, prefixes = winners[1] if size > 1 else 0, [], []
    while heads[best] is not None:
        order.append((best, places[best]))
        prefixes.append(shared[best])
        advance(best)
        node = (best + size) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2
    return order, prefixes


def repeated_offsets(prefixes: np.ndarray, lefts: list[bytes], first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor, in the order of its suffix, the nearest and farthest repeated window start before it, or -1.

    ``prefixes`` count what neighbours share from the anchor on, -1 between different anchors.  ``lefts`` are the bytes
    before the anchor, backwards.  Windows start between ``first`` and ``last`` bytes before it.  A window repeats if
    another anchor agrees in enough bytes on both sides.
    """
    count = len(prefixes)
    near, far = np.full(count, -1), np.full(count, -1)
    before = np.zeros((count, max(map(len, lefts), default=0)), np.int64)
    for row, left in zip(before, lefts):
        row[:len(left)] = np.frombuffer(left, np.uint8)
    left_class = np.zeros(count, np.int64)
    for offset in range(before.shape[1] + 1):
        if offset:
            left_class = np.unique(left_class << 8 | before[:, offset - 1], return_inverse=True)[1]
        able = np.flatnonzero((first <= offset) & (offset <= last))
        right_class = np.cumsum(prefixes < LENGTH - offset)[able]
        both = left_class[able] * (count + 1) + right_class
        order = np.argsort(both, kind="stable")
        equal = both[order][1:] == both[order][:-1]
        some = able[order[np.concatenate(([False], equal)) | np.concatenate((equal, [False]))]] if len(able) else able
        near[some] = np.where(near[some] < 0, offset, near[some])
        far[some] = offset
    return near, far


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(k1, k2, id, text): the two hashes name a row by text and id.  Rows that repeat both have the same passages."""
    text = whole_text(F.col(text_col))
    return docs.select(F.xxhash64(text).alias("k1"), F.xxhash64(F.lit(1), F.col(id_col)).alias("k2"), F.col(id_col).alias("id"), text.alias("text"))


def _with_lists(texts: DataFrame, lists: DataFrame, how: str) -> DataFrame:
    lists = stored(lists, "positions")
    positions = lists.agg(F.sum(F.size(lists.columns[-1])).alias("n")).first()["n"] or 0
    return texts.join(F.broadcast(lists) if positions <= BROADCAST_POSITIONS else lists, ["k1", "k2"], how)


def _edge_spans(texts: DataFrame, edges: DataFrame) -> DataFrame:
    """(k1, k2, begin, end) of the repeated stretch at each anchor of ``edges`` (k1, k2, head, place, alone)."""
    parts = max(1, -(-edges.count() // MERGED_SUFFIXES))
    listed = edges.groupBy("k1", "k2").agg(F.collect_list(F.struct("head", "place", "alone")).alias("wanted"))

    def sort_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: dict[int, list[tuple]] = {}
            for k1, k2, text, wanted in zip(batch["k1"], batch["k2"], batch["text"], batch["wanted"]):
                data = text.encode()
                for item in wanted:
                    begin, more, behind = item["place"] >> 16, item["place"] >> 8 & 255, item["place"] & 255
                    anchor = begin + behind
                    suffix = item["head"].to_bytes(8, signed=True) + data[anchor:begin + more + LENGTH]
                    found.setdefault(item["head"] % parts, []).append(
                        (suffix, data[begin:anchor][::-1], k1, k2, anchor, behind - more, behind, item["alone"]))
            for part, run in found.items():
                run.sort(key=lambda x: x[0])
                suffixes, lefts, *numbers = zip(*run)
                shared, rests = front_coded(suffixes)
                yield pd.DataFrame({"part": [part], "shared": [shared], "rests": [rests], "lefts": [list(lefts)], "numbers": [np.array(numbers, np.int64).T.ravel()]})

    def merge(part: pd.DataFrame) -> pd.DataFrame:
        order, prefixes = merge_runs([(list(s), list(r)) for s, r in zip(part["shared"], part["rests"])])
        numbers = [n.reshape(-1, 6) for n in part["numbers"]]
        k1, k2, anchor, first, last, alone = np.array([numbers[run][at] for run, at in order]).T
        near, far = repeated_offsets(np.array(prefixes) - 8, [part["lefts"].iat[run][at] for run, at in order], first, last)
        hit = (near >= 0) & (alone > 0)
        return pd.DataFrame({"k1": k1[hit], "k2": k2[hit], "begin": (anchor - far)[hit], "end": (anchor - near)[hit] + LENGTH})

    runs = _with_lists(texts.select("k1", "k2", "text"), listed, "inner").mapInPandas(
        sort_runs, "part long, shared array<int>, rests array<binary>, lefts array<binary>, numbers array<long>")
    return runs.repartition(parts, "part").groupBy("part").applyInPandas(merge, "k1 long, k2 long, begin long, end long")


def window_prints(data: np.ndarray) -> np.ndarray:
    """A fingerprint of every window of ``LENGTH`` bytes of a context."""
    table, up, down = _powers()
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(table[data] * up[:len(data)])))
    return mix((sums[LENGTH:] - sums[:-LENGTH]) * down[:len(data) - LENGTH + 1])


def _window_spans(texts: DataFrame, edges: DataFrame) -> DataFrame:
    """The same as ``_edge_spans``, with no task that holds all contexts of an anchor."""
    listed = edges.groupBy("k1", "k2").agg(F.collect_list(F.struct("head", "place", "alone")).alias("wanted"))
    columns = ["k1", "k2", "head", "begin", "alone", "windows"]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[tuple] = []
        with np.errstate(over="ignore"):
            for batch in batches:
                for k1, k2, text, wanted in zip(batch["k1"], batch["k2"], batch["text"], batch["wanted"]):
                    data = np.frombuffer(text.encode(), np.uint8)
                    for item in wanted:
                        begin, more = item["place"] >> 16, item["place"] >> 8 & 255
                        prints = window_prints(data[begin:begin + more + LENGTH]).view(np.int64)
                        found.append((k1, k2, item["head"], begin, item["alone"], prints))
                        if len(found) == MERGED_CONTEXTS:
                            yield pd.DataFrame(found, columns=columns)
                            found = []
        yield pd.DataFrame(found, columns=columns)

    contexts = stored(_with_lists(texts.select("k1", "k2", "text"), listed, "inner").mapInPandas(
        cut, "k1 long, k2 long, head long, begin long, alone int, windows array<long>"), "context-windows")
    windows = contexts.select("k1", "k2", "head", "begin", "alone", F.posexplode("windows").alias("at", "window"))
    # Equal windows have their anchor at the same place, so no context holds a window twice.
    again = stored(windows.groupBy("head", "window").agg(F.count("*").alias("n")).where("n > 1").select("head", "window"), "repeated-windows")
    return (windows.where("alone > 0").join(again, ["head", "window"], "left_semi")
            .groupBy("k1", "k2", "begin").agg(F.min("at").alias("first"), F.max("at").alias("last"))
            .select("k1", "k2", (F.col("begin") + F.col("first")).alias("begin"), (F.col("begin") + F.col("last") + LENGTH).alias("end")))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text, spans) per input row; ``spans`` lists (begin, end) stretches of UTF-8 bytes that hold every repeated one.

    Spans may overlap.  Null texts are empty; texts shorter than ``LENGTH`` bytes have no spans and match nothing.  Rows
    that repeat id and text repeat each other's passages.  An empty table gives an empty result.
    """
    texts = _keyed(docs, id_col, text_col)

    def fingerprint(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with np.errstate(over="ignore"):
            for batch in batches:
                heads, contexts, places = zip(*(anchors(np.frombuffer(t.encode(), np.uint8)) for t in batch["text"]))
                yield pd.DataFrame({"k1": batch["k1"], "k2": batch["k2"], "heads": [h.view(np.int64) for h in heads],
                                    "contexts": [c.view(np.int64) for c in contexts], "places": [p.view(np.int64) for p in places]})

    prints = stored(texts.where(F.octet_length("text") >= LENGTH).select("k1", "k2", "text").mapInPandas(
        fingerprint, "k1 long, k2 long, heads array<long>, contexts array<long>, places array<long>"), "anchors")
    rows = prints.select("k1", "k2", F.explode(F.arrays_zip("heads", "contexts", "places")).alias("a")).select(
        "k1", "k2", F.col("a.heads").alias("head"), F.col("a.contexts").alias("context"), F.col("a.places").alias("place"))
    again = stored(rows.groupBy("head").agg(F.count("*").alias("n"), (F.min("context") != F.max("context")).alias("mixed"))
                   .where("n > 1").select("head", "mixed"), "repeated-heads")  # stored, so that the join can split a frequent anchor
    seen = stored(rows.join(again, "head"), "repeated-anchors")
    contexts = stored(seen.groupBy("head", "context").agg(F.count("*").alias("n"), F.first("mixed").alias("mixed"),
                                                          F.min(F.struct("k1", "k2", "place")).alias("at")), "contexts")
    whole = seen.join(contexts.where("n > 1").select("head", "context"), ["head", "context"], "left_semi").select(
        "k1", "k2", F.shiftright("place", 16).alias("begin"),
        (F.shiftright("place", 16) + F.shiftright("place", 8).bitwiseAND(F.lit(255)) + LENGTH).alias("end"))
    edges = contexts.where("mixed").select("at.k1", "at.k2", "head", "at.place", (F.col("n") == 1).cast("int").alias("alone"))
    crowded = stored(edges.groupBy("head").agg(F.count("*").alias("n")).where(F.col("n") > MERGED_CONTEXTS).select("head"), "crowded-anchors")
    found = whole.union(_edge_spans(texts, edges.join(F.broadcast(crowded), "head", "left_anti")))
    if crowded.take(1):
        found = found.union(_window_spans(texts, edges.join(F.broadcast(crowded), "head", "left_semi")))
    spans = found.groupBy("k1", "k2").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    return _with_lists(texts, spans, "left").select("id", "text", "spans")


def merged(spans: list) -> list[tuple[int, int]]:
    """Sorted stretches without overlap or contact."""
    found: list[tuple[int, int]] = []
    for begin, end in sorted((s["begin"], s["end"]) for s in spans):
        if found and begin <= found[-1][1]:
            found[-1] = (found[-1][0], max(end, found[-1][1]))
        else:
            found.append((begin, end))
    return found


def without_spans(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    edges = [0, *(e for span in spans for e in span), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its repeated passages: sizes, the number of cuts and a digest."""
    found = repeated_passages(read_table(spark, folder, "documents"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = []
            for doc_id, text, spans in zip(batch["id"], batch["text"], batch["spans"]):
                data, cut = text.encode(), merged(spans if spans is not None else [])
                done.append((doc_id, len(data), sum(e - b for b, e in cut), len(cut), hashlib.sha256(without_spans(data, cut)).hexdigest()))
            yield pd.DataFrame(done, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    kind = found.schema["id"].dataType.simpleString()
    return found.mapInPandas(digest, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
