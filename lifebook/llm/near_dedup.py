"""Near-duplicate documents by DartMinHash signatures, banded joining and exact checks.

A document is its set of shingles: runs of five words, without regard to case.
Every shingle throws darts at random times, each at a random coordinate of the
signature, and a coordinate keeps its earliest dart.  A shingle of weight w
throws w times as often.  Large documents only need the darts of the first
moments, so a signature costs little more than its own length.  Two documents
agree in a coordinate with a probability equal to their Jaccard similarity.

Signatures are cut into bands; documents that agree in a whole band share a
bucket.  Every document is compared with one leader of its buckets by their exact
shingle sets, which settles most groups of copies.  Where a bucket still holds
several classes, its documents are dealt anew by their rarest shingles, of which
similar documents must share one; those that merely resemble each other part
here.  Within these smaller buckets a few leaders, at first those with the fewest
shingles of their own, are compared with every member, then leave, until all members belong to one class or all pairs from different
classes are compared.  So no similar pair that shares a bucket is passed over.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifebook.llm.memo import in_arrow_slices, in_slices
from lifebook.llm.tables import keep_rows, read_table, row_name, stored, unit_hash
from lifebook.operators.graph import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Two documents at the similarity share none of the buckets with a probability of (1 - 0.8 ** ROWS) ** BANDS, 0.00015.
BANDS, ROWS = 48, 8
# Leaders that a bucket's members are compared with in the first round, on average; four times as many in each later one.
LEADERS = 8
# Bins that count shingles to tell rare from common ones.  Fewer bins make for more comparisons, never for other results.
COUNTED = 1 << 20
# A list of ids is broadcast up to this length (some 30 MB) and joined by shuffle beyond.
BROADCAST_IDS = 1_000_000
# Bytes hashed at a time; longer texts continue in the next block.
BLOCK = 1 << 17

GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(1)
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number per byte value, and the powers of an odd base and of its inverse."""
    base = 0x5851F42D4C957F2D
    inverse = pow(base, -1, 1 << 64)
    with np.errstate(over="ignore"):
        up = np.cumprod(np.full(2 * BLOCK, base, np.uint64))
        down = np.cumprod(np.full(2 * BLOCK, inverse, np.uint64))
    return mix(np.arange(1, 257, dtype=np.uint64) * GOLDEN), up, down


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of every word of the text, in order; words end at ASCII white space."""
    data = np.frombuffer(text.lower().encode(), np.uint8)
    table, up, down = _powers()
    found, at = [], 0
    while at < len(data):
        block = data[at:at + 2 * BLOCK]
        white = (block == 32) | ((block >= 9) & (block <= 13))
        if at + len(block) < len(data):  # end the block after its last white space, if it has any
            last = np.flatnonzero(white)
            if len(last):
                block, white = block[:last[-1] + 1], white[:last[-1] + 1]
        edges = np.flatnonzero(np.diff(np.concatenate(([True], white, [True]))))
        begin, end = edges[::2], edges[1::2]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(table[block] * up[:len(block)])))
        found.append(mix((sums[end] - sums[begin]) * down[begin] + (end - begin).astype(np.uint64)))
        at += len(block)
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingles(text: str, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one shingle, a text without words none."""
    words = word_hashes(text)
    size = min(size, len(words))
    if not size:
        return words
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total = total * GOLDEN + words[i:i + len(total)]
    return np.unique(mix(total))


def dart_signature(elements: np.ndarray, coordinates: int, weights: np.ndarray | None = None) -> np.ndarray:
    """For each coordinate the time of its earliest dart, as an integer that no two darts share.

    ``weights`` are whole numbers, 1 if absent.  There must be at least one element.
    """
    if weights is not None:  # an element of weight w counts as w elements
        weights = weights.astype(np.int64)
        copy = np.arange(weights.sum()) - np.repeat(np.cumsum(weights) - weights, weights)
        elements = mix(np.repeat(elements, weights) + copy.astype(np.uint64) * GOLDEN)
    width = np.uint64(64 - max(1, int(coordinates - 1).bit_length()))
    until = coordinates * (np.log(coordinates) + 3) / len(elements)
    while True:
        keys, active, clock, thrown = [], elements, np.zeros(len(elements)), 0
        while len(active):
            darts = int(until - clock.min()) + 1
            number = np.arange(thrown + 1, thrown + darts + 1, dtype=np.uint64) * GOLDEN
            random = mix(active[:, None] + number)
            pause = -np.log(((random >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53))
            times = clock[:, None] + np.cumsum(pause, axis=1)
            hit = times <= until
            where = (mix(random[hit]) >> np.uint64(32)) % np.uint64(coordinates)
            keys.append((where << width) | (times[hit].view(np.uint64) >> (np.uint64(64) - width)))
            going = hit[:, -1]
            active, clock, thrown = active[going], times[going, -1], thrown + darts
        darts = np.sort(np.concatenate(keys))
        where = darts >> width
        first = np.concatenate(([True], where[1:] != where[:-1])) if len(darts) else np.zeros(0, bool)
        if first.sum() == coordinates:
            return darts[first]
        until *= 2  # a coordinate is still empty


def bands(signature: np.ndarray, count: int = BANDS) -> np.ndarray:
    """One bucket number per band of the signature."""
    rows = mix(signature).reshape(count, -1)
    total = np.arange(1, count + 1, dtype=np.uint64) * GOLDEN
    for column in rows.T:
        total = mix(total + column)
    return total.view(np.int64)


def sketches(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, content, bands): a 128-bit hash of the shingle set, and its buckets (none for a text without words)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in in_arrow_slices(batches):
                contents, buckets = [], []
                for text in batch["text"].to_pylist():
                    found = shingles(text or "")
                    sums = np.array([found.sum(), mix(found ^ GOLDEN).sum()], np.uint64)
                    contents.append(sums.tobytes())
                    buckets.append(bands(dart_signature(found, BANDS * ROWS)) if len(found) else np.zeros(0, np.int64))
                yield pa.record_batch([batch["id"], pa.array(contents, pa.binary()), pa.array(buckets, pa.list_(pa.int64()))], ["id", "content", "bands"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(sketch, f"id {texts.schema['id'].dataType.simpleString()}, content binary, bands array<long>")


def shingle_sets(docs: DataFrame, ids: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, shingles) of the documents named in ``ids``, packed as sorted 64-bit integers."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in in_arrow_slices(batches):
                packed = [shingles(text or "").tobytes() for text in batch["text"].to_pylist()]
                yield pa.record_batch([batch["id"], pa.array(packed, pa.binary())], ["id", "shingles"])

    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(ids, "id", "left_semi")
    return texts.mapInArrow(collect, f"id {texts.schema['id'].dataType.simpleString()}, shingles binary").dropDuplicates(["id"])


def similar_pairs(pairs: DataFrame, sets: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The pairs (a, b) whose shingle sets have a Jaccard similarity of at least ``similarity``."""

    def jaccard(left: pd.Series, right: pd.Series) -> pd.Series:
        found = []
        for a, b in zip(left, right):
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            both = len(np.intersect1d(a, b, assume_unique=True)) if min(len(a), len(b)) >= similarity * max(len(a), len(b)) else 0
            found.append(both / max(len(a) + len(b) - both, 1))
        return pd.Series(found, dtype="float64")

    with_left = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a")
    with_both = with_left.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b")
    return with_both.where(F.pandas_udf(jaccard, "double")("left", "right") >= similarity).select("a", "b")


def shingle_counts(sets: DataFrame) -> np.ndarray:
    """How many shingles of ``sets`` fall into each of COUNTED bins: an upper bound of every shingle's documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNTED, np.int64)
        for batch in batches:
            for packed in batch["shingles"]:
                np.add.at(total, np.frombuffer(packed, np.uint64) % np.uint64(COUNTED), 1)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bin": used, "n": total[used]})

    found = sets.select("shingles").mapInPandas(count, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTED, np.int64)
    counts[found["bin"].to_numpy()] = found["n"].to_numpy()
    return counts


def rare_shingles(sets: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(id, size, alone, rare, rest): a document's rarest shingles, as many as similar documents may have apart and one more.

    So two similar documents share one of theirs.  That holds for any common order; rare ones first makes for small
    groups.  ``rest`` says how many of the ``size`` shingles do not come before each in that order: if it is the first
    that two documents share, they share no more than that.  Shingles that no other document has are left out;
    ``alone`` is their share of all.
    """
    counts = sets.sparkSession.sparkContext.broadcast(shingle_counts(sets))

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_slices(batches):
            sizes, alone, chosen, rest = [], [], [], []
            for packed in batch["shingles"]:
                found = np.frombuffer(packed, np.uint64)
                often = counts.value[found % np.uint64(COUNTED)]
                first = np.lexsort((found, often))[:len(found) - int(np.ceil(similarity * len(found) - 1e-6)) + 1]
                shared = often[first] > 1
                sizes.append(len(found))
                alone.append((often < 2).mean())
                chosen.append(found[first][shared].view(np.int64))
                rest.append(len(found) - np.flatnonzero(shared))
            yield pd.DataFrame({"id": batch["id"], "size": sizes, "alone": alone, "rare": chosen, "rest": rest})

    return sets.mapInPandas(choose, f"id {sets.schema['id'].dataType.simpleString()}, size long, alone double, rare array<long>, rest array<long>")


def _classed(members: DataFrame, known: DataFrame) -> DataFrame:
    """``members`` with the class each id belongs to so far, by ``known`` (node, label)."""
    labels = known.select(F.col("node").alias("id"), F.col("label").alias("class"))
    return members.join(labels, "id", "left").withColumn("class", F.coalesce("class", "id"))


def _undecided(members: DataFrame, known: DataFrame, sets: DataFrame) -> DataFrame:
    """Documents of buckets with several classes, in smaller buckets by the rare shingles they share: (bucket, id, size, rest, alone)."""
    mixed = _classed(members, known).groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    ids = members.join(mixed, "bucket", "left_semi").select("id").distinct()
    rare = stored(_classed(rare_shingles(stored(sets.join(ids, "id", "left_semi"), "undecided-sets")), known), "rare-shingles")
    spread = (rare.select("id", "class", "size", "alone", F.explode(F.arrays_zip("rare", "rest")).alias("each"))
              .select(F.col("each.rare").alias("bucket"), "id", "class", "size", "alone", "each.rest"))
    # Many shingles are shared by the very same documents; the first of them in the common order is enough.
    groups = (spread.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.count("*").alias("n"),
                                           F.bit_xor(F.xxhash64("id")).alias("x"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y"),
                                           F.min(F.struct("id", "rest")).alias("one"), F.count_if(_sure()).alias("sure"))
              .where("low < high").groupBy("n", "x", "y").agg(F.max(F.struct("one.rest", "sure", "bucket")).alias("first"))
              .where("first.sure > 0").select("first.bucket"))
    return stored(spread.join(groups, "bucket", "left_semi").select("bucket", "id", "size", "rest", "alone"), "undecided")


def _sure(similarity: float = SIMILARITY) -> Column:
    """Whether a document may be the smaller of two similar ones whose first common shingle makes this bucket."""
    return F.col("rest") >= 2 * similarity / (1 + similarity) * F.col("size") - 1e-6


def bucket_classes(members: DataFrame, sets: DataFrame) -> DataFrame:
    """(node, label): classes that hold together all similar pairs within the buckets of ``members`` (bucket, id).

    Documents without a similar one may be missing.
    """
    # First everybody is compared with one leader only, the foremost of all buckets: that settles most groups of copies.
    order = F.struct(F.xxhash64("id").alias("place"), "id")
    foremost = members.groupBy("bucket").agg(F.min(order).alias("leader"))
    pairs = (members.join(foremost, "bucket").groupBy("id").agg(F.min("leader")["id"].alias("b"))
             .where("id != b").select(F.col("id").alias("a"), "b"))
    known = connected_components(stored(similar_pairs(pairs, sets), "near-links"))
    members = _undecided(members, known, sets)
    rounds = 0
    while True:
        rounds += 1
        classed = _classed(members, known)
        by_class = classed.groupBy("bucket", "class").agg(F.count("*").alias("n"), F.count_if(_sure()).alias("sure"))
        mixed = (by_class.groupBy("bucket").agg(F.sum("n").alias("members"), F.sum("sure").alias("all_sure"), F.count("*").alias("classes"),
                                                F.max(F.struct("n", "class")).alias("largest"))
                 .where("classes > 1 AND all_sure > 0"))
        # A bucket is done once all sure members are compared, or all from outside its largest class: whichever are fewer.
        outside = F.col("members") - F.col("largest.n")
        may_lead = F.when(F.col("all_sure") < outside, _sure()).otherwise(F.col("class") != F.col("largest.class"))
        # The draw depends on the document alone, so a large group has the same few leaders in all its buckets.
        chance = unit_hash("id", seed=rounds) * F.least("all_sure", outside) < LEADERS * 4 ** (rounds - 1)
        if rounds == 1:
            # Variants of one text differ least from those that have the fewest shingles of their own: they settle most.
            central = Window.partitionBy("bucket").orderBy("alone", F.xxhash64("id"), "id")
            first = classed.where(_sure()).select("bucket", "id", F.row_number().over(central).alias("place")).where(F.col("place") <= LEADERS)
            leads = classed.join(mixed, "bucket").join(first, ["bucket", "id"], "left").withColumn("leads", F.col("place").isNotNull())
        else:
            leads = classed.join(mixed, "bucket").withColumn("leads", may_lead & chance)
        open_now = stored(leads.select("bucket", "id", "class", "size", "rest", "alone", "leads"), "open-buckets")
        if not open_now.take(1):
            return known
        leaders = open_now.where("leads").select("bucket", F.col("id").alias("b"), F.col("class").alias("other"),
                                                 F.col("size").alias("other_size"), F.col("rest").alias("other_rest"))
        enough = SIMILARITY / (1 + SIMILARITY) * (F.col("size") + F.col("other_size")) - 1e-6
        able = (F.col("class") != F.col("other")) & (F.least("rest", "other_rest") >= enough)
        pairs = (open_now.withColumnRenamed("bucket", "in").join(leaders, (F.col("in") == F.col("bucket")) & able)
                 .select(F.greatest("id", "b").alias("a"), F.least("id", "b").alias("b")).distinct())
        # A class so far needs only one link per document, so little is left to connect in each round.
        links = known.where("node != label").toDF("a", "b").union(similar_pairs(pairs, sets))
        known = connected_components(stored(links, "near-links"))
        members = open_now.where("NOT leads").select("bucket", "id", "size", "rest", "alone")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, class_id (smallest id of its class) and class_size.

    A class holds all documents connected by pairs that share at least 0.8 of their shingles.  Texts with the same
    shingles are one document to the search.  Texts without words, null ones included, form one class.  Rows with a
    null id stay alone, with a null class.  An empty table gives an empty result.
    """
    known = stored(sketches(docs, id_col, text_col), "sketches")
    first = stored(known.where("id IS NOT NULL").groupBy("content").agg(F.min("id").alias("first")), "contents")
    spread = (known.join(first, (known["id"] == first["first"]) & (known["content"] == first["content"]), "left_semi")
              .select("id", F.explode("bands").alias("bucket")))
    shared = spread.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = stored(spread.join(shared, "bucket").select("bucket", "id").distinct(), "buckets")
    sets = stored(shingle_sets(docs, members.select("id").distinct(), id_col, text_col), "shingle-sets")
    labels = bucket_classes(members, sets).select(F.col("node").alias("first"), "label")
    classes = first.join(labels, "first", "left").select("content", F.coalesce("label", "first").alias("class_id"))
    found = stored(known.select("id", "content").join(classes, "content", "left")
                   .select("id", F.when(F.col("id").isNotNull(), F.col("class_id")).alias("class_id")), "near-classes")
    sizes = found.groupBy("class_id").agg(F.count("*").alias("class_size"))
    return (found.join(sizes, "class_id", "left")
            .select(F.col("id").alias(id_col), "class_id", F.coalesce("class_size", F.lit(1)).cast("long").alias("class_size")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each class, the one with the smallest id; all columns stay.

    Where ids are null or repeated, rows are told apart by id and text; one of the rows that repeat both stays.
    """
    unclear = docs.groupBy(id_col).agg(F.count("*").alias("n")).where(F.col(id_col).isNull() | (F.col("n") > 1))
    named = docs.withColumn("__row", row_name(id_col, text_col) if unclear.take(1) else F.col(id_col))
    found = near_duplicates(named, "__row", text_col).where("class_size > 1")
    return keep_rows(named, found.select("__row", (F.col("__row") == F.col("class_id")).alias("kept")))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near-duplicates."""
    return near_duplicates(read_table(spark, folder, "documents"))
