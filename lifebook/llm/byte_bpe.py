"""Byte-level BPE encoding by a finite-state transducer, and streaming decoding.

A text is cut into pieces by the vocabulary's split pattern.  Within a piece the
transducer reads bytes.  After every byte exactly one token can end there in the
BPE encoding of what was read: the one that BPE leaves apart from the token
before it.  So a state only needs the places where a longer token may still be
growing, each with the token before it.  States are built when first reached
and then looked up.  When no token can grow across the current position, all
tokens before it are final and leave the transducer; the lookahead is never
longer than the longest token.

Spark spreads the documents over tasks; each Python worker builds its own
transducer from the rank file, which is small and read once by the caller.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import os
import re
from array import array
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import lru_cache

import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifebook.llm.memo import Recent, in_arrow_slices, in_slices
from lifebook.llm.tables import read_table

# The split pattern that belongs to the rank files.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RANK_FILE = "byte_bpe_50k.tiktoken"
# States (some 250 bytes each) before a task starts afresh, and remembered pieces, to bound a worker's memory.
MOST_STATES = 200_000
MOST_PIECES = 100_000
LONGEST_REMEMBERED = 64
DECODE_CHUNK = 1 << 16
# Above every token id, and the factor that packs a node of the trie and a token into one number.
MANY = 1 << 60
WIDTH = 1 << 32


class Transducer:
    """Encodes pieces of text with the BPE given by ``ranks`` (token bytes to id, lowest merged first)."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: token for token, i in ranks.items()}
        self.growing: dict[int, int] = {}  # node * 256 + byte -> node of the trie of tokens
        self.ends, self.open = array("i", [-1]), bytearray(1)  # by node: its token or -1, and whether longer ones follow
        self.sizes = array("i", bytes(4 * (max(ranks.values()) + 1)))
        for token, i in ranks.items():
            node = 0
            for byte in token:
                self.open[node] = True
                following = self.growing.get(node << 8 | byte)
                if following is None:
                    following = self.growing[node << 8 | byte] = len(self.ends)
                    self.ends.append(-1)
                    self.open.append(False)
                node = following
            self.ends[node] = i
            self.sizes[i] = len(token)
        self.forget()

    def forget(self) -> None:
        """Drops all states and remembered pieces."""
        self.pieces = Recent(self._packed, MOST_PIECES, LONGEST_REMEMBERED)
        self.edges: tuple[dict[int, list[int]], ...] = ({}, {})  # bounded by the vocabulary
        self._start_afresh()

    def _start_afresh(self) -> None:
        """Keeps only the first state, which is 0.

        A state is a number.  ``places`` has its packed places, ``ended`` the token that ends there, and ``final`` says
        that no token can grow across it.
        """
        self.steps: dict[int, int] = {}  # state * 256 + byte -> state
        self.places = [array("Q", [0]).tobytes()]
        self.states = {self.places[0]: 0}
        self.ended, self.final = array("i", [-1]), bytearray([True])

    def _packed(self, piece: str) -> bytes:
        return array("I", self.encode_piece(piece.encode())).tobytes()

    def merge(self, text: bytes, below: int = MANY) -> list[int]:
        """BPE by its definition, for short texts: merge the lowest-ranked neighbours, leftmost first, up to a rank."""
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, MANY), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= below:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def _edge(self, token: int, side: int) -> list[int]:
        """The token, then the part of it that lay at its right (1) or left (0) edge before each merge, down to a byte."""
        edge = self.edges[side].get(token)
        if edge is None:
            text, inner = self.tokens[token], []
            if len(text) > 1:
                parts = self.merge(text, below=token)
                inner = self._edge(parts[-side], side)
            edge = self.edges[side][token] = [token, *inner]
        return edge

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether BPE leaves ``left`` and ``right`` as they are when they stand side by side.

        Both grow by merges in order of rank.  At any time one part of each touches the border.  If those two can
        merge before either is merged inwards, the border is lost.  Equal ranks merge from the left.
        """
        if left < 0:
            return True
        lefts, rights = self._edge(left, 1), self._edge(right, 0)
        i, j, ranks, tokens = len(lefts) - 1, len(rights) - 1, self.ranks, self.tokens
        while True:
            left_ends = lefts[i - 1] if i else MANY
            right_ends = rights[j - 1] if j else MANY
            joined = ranks.get(tokens[lefts[i]] + tokens[rights[j]], MANY)
            if joined < left_ends and joined <= right_ends and joined < MANY:
                return False
            if not i and not j:
                return True
            if left_ends <= right_ends:
                i -= 1
            else:
                j -= 1

    def move(self, step: int) -> int:
        """The state after a state and byte, found once and then looked up.

        A place is a node of the trie and, plus 1, the token before the one that grows there.
        """
        grown, ended = array("Q"), -1
        for place in array("Q", self.places[step >> 8]):
            node, before = divmod(place, WIDTH)
            node = self.growing.get(node << 8 | step & 255, -1)
            if node < 0:
                continue
            token = self.ends[node]
            if ended < 0 <= token and self._stay_apart(before - 1, token):
                ended = token
            if self.open[node]:
                grown.append(node * WIDTH + before)
        grown.append(ended + 1)
        places = grown.tobytes()
        state = self.states.get(places)
        if state is None:
            state = self.states[places] = len(self.places)
            self.places.append(places)
            self.ended.append(ended)
            self.final.append(len(grown) == 1)
        self.steps[step] = state
        return state

    def encode_piece(self, piece: bytes) -> list[int]:
        sizes, steps, ended, final, state = self.sizes, self.steps, self.ended, self.final, 0
        ids: list[int] = []
        waiting: list[int] = []  # for each byte since the last final position, the token that ends there

        def release() -> None:
            """Walks back over the tokens that end the waiting bytes."""
            at, done = len(waiting), []
            while at:
                done.append(waiting[at - 1])
                at -= sizes[done[-1]]
            ids.extend(reversed(done))
            waiting.clear()

        for byte in piece:
            step = state << 8 | byte
            state = steps.get(step) or self.move(step)
            waiting.append(ended[state])
            if final[state]:
                release()
        release()
        return ids

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if len(self.states) > MOST_STATES:
            self._start_afresh()
        return b"".join(map(self.pieces.__getitem__, split(text)))

    def decode(self, ids: Sequence[int]) -> Iterator[str]:
        """Text chunk by chunk.  A character cut by a chunk waits in the decoder's state for its last bytes."""
        reader = codecs.getincrementaldecoder("utf-8")("replace")
        for at in range(0, len(ids), DECODE_CHUNK):
            yield reader.decode(b"".join(map(self.tokens.__getitem__, ids[at:at + DECODE_CHUNK])))
        yield reader.decode(b"", final=True)


# The same pattern for texts in Latin letters, in the syntax of the faster built-in module.  Elsewhere the two differ
# in what they take for letters, digits and white space.
LATIN_SPLIT = re.compile(r" ?[^\W\d_]+|'s|'t|'re|'ve|'m|'ll|'d| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
NOT_LATIN = re.compile("[^\t-\r -~\u00c0-\u017f\u2010-\u2027]")


@lru_cache(1)
def _any_script():
    return regex.compile(SPLIT)


def split(text: str) -> list[str]:
    """The pieces that are encoded one by one."""
    return (_any_script() if NOT_LATIN.search(text) else LATIN_SPLIT).findall(text)


def rank_file(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """The vocabulary's rank file, from ``folder`` or else the folder in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@lru_cache(1)
def transducer(ranks: bytes) -> Transducer:
    """The worker's transducer for a rank file's contents, kept between tasks."""
    return Transducer({base64.b64decode(token): int(i) for token, i in (line.split() for line in ranks.splitlines() if line)})


@contextmanager
def for_one_task(ranks: bytes) -> Iterator[Transducer]:
    """The worker's transducer, which drops at the end what it learned from the task's texts.

    So idle workers take little memory from the stages that follow.
    """
    coder = transducer(ranks)
    try:
        yield coder
    finally:
        coder.forget()


def encode_documents(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id and ``ids``, the text's token ids as packed little-endian 32-bit integers.

    Null and empty texts have no tokens.  Strings that look like special tokens are ordinary text.  Other columns
    are not read, and repeated rows stay.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with for_one_task(vocabulary.value) as encoder:
            for batch in in_arrow_slices(batches):
                ids = pa.array([encoder.encode(text or "") for text in batch["text"].to_pylist()], pa.binary())
                yield pa.record_batch([batch["id"], ids], ["id", "ids"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(encode, f"id {kind}, ids binary").withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, ranks: bytes, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The texts of packed token ids: (id, text).  Null ids give an empty text."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with for_one_task(vocabulary.value) as decoder:
            for batch in in_slices(batches):
                yield pd.DataFrame({"id": batch["id"], "text": ["".join(decoder.decode(array("I", i or b""))) for i in batch["ids"]]})

    rows = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(decode, f"id {kind}, text string").withColumnRenamed("id", id_col)


def round_trip(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, ids_sha256, decoded_sha256): each text encoded, and its ids decoded again by the same worker."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(ranks)

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with for_one_task(vocabulary.value) as coder:
            for batch in in_slices(batches):
                done = []
                for key, text in zip(batch["id"], batch["text"]):
                    ids, decoded = coder.encode(text or ""), hashlib.sha256()
                    for part in coder.decode(array("I", ids)):
                        decoded.update(part.encode())
                    done.append((key, len(ids) // 4, hashlib.sha256(ids).hexdigest(), decoded.hexdigest()))
                yield pd.DataFrame(done, columns=["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInPandas(digest, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string").withColumnRenamed("id", id_col)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens as digests, with the digest of the text they decode to."""
    return round_trip(read_table(spark, folder, "documents"), rank_file())
