"""SentencePiece encoding of merge-type (BPE) models by backtracking, and decoding.

The merge procedure leaves two neighbouring pieces apart exactly when merging
their joined text again gives the same two pieces, and a text's encoding is the
only sequence of pieces whose neighbours all pass that check.  So the encoder
tries the longest piece at each place, as found by an Aho-Corasick automaton, and
checks it against the piece before.  If it fails, its next shorter prefix has its
turn; if none is left, the piece before is taken back and the place is marked as
failed, so no place is tried twice.

No piece has a word mark after another character, and next to none joins letters
to digits or signs, so texts are cut there, and the encodings of common words are
remembered.  Characters without a piece become one piece per byte.  Spark spreads the documents over
tasks; each Python worker builds its tables from the model file.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifebook.llm.memo import Recent
from lifebook.llm.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
WORD_MARK = "▁"  # stands for a space
# Words and pairs of pieces remembered per worker, to bound its memory.
MOST_WORDS, MOST_PAIRS = 250_000, 300_000
LONGEST_REMEMBERED = 64
# Letters, digits and signs apart, each with the word marks before it.
WORD = re.compile(f"{WORD_MARK}*(?:[^\\W\\d_]+|\\d+|(?:[^\\w{WORD_MARK}]|_)+)|{WORD_MARK}+")
MARKED = re.compile(f"{WORD_MARK}+[^{WORD_MARK}]*")


class PieceCoder:
    """Encodes and decodes with a merge-type SentencePiece model that adds a leading space and changes nothing else."""

    def __init__(self, model: bytes):
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(source.get_piece_size())
        self.end = source.eos_id()
        self.bytes = {int(source.id_to_piece(i)[3:-1], 16): i for i in every if source.is_byte(i)}
        special = {i for i in every if source.is_byte(i) or source.is_control(i) or source.is_unknown(i) or source.is_unused(i)}
        self.ids = {source.id_to_piece(i): i for i in every if i not in special}
        self.cost = {piece: -source.get_score(i) for piece, i in self.ids.items()}  # cheap pairs merge first
        if any(WORD_MARK in piece.lstrip(WORD_MARK) for piece in self.ids):
            raise ValueError("the model has pieces that reach over the start of a word")
        # The few pieces that reach over a cut between words; texts that hold one are only cut at word marks.
        self.reaching = [piece for piece in self.ids if not WORD.fullmatch(piece)]
        self.surface = {i: piece.replace(WORD_MARK, " ").encode() for piece, i in self.ids.items()}
        self.surface |= {i: bytes([b]) for b, i in self.bytes.items()} | {i: b"" for i in every if source.is_control(i)}
        self.surface |= {source.unk_id(): " ⁇ ".encode()}
        # Pieces are matched from the right, so that the automaton reports them by the place where they start.
        self.starts = ahocorasick.Automaton()
        for piece in self.ids:
            self.starts.add_word(piece[::-1], piece)
        self.starts.make_automaton()
        self.shorter = {piece: self._shorter(piece) for piece in self.ids}
        self.apart = Recent(self._stay_apart, MOST_PAIRS)
        self.words = Recent(self._encode_word, MOST_WORDS, LONGEST_REMEMBERED)

    def merge(self, text: str) -> list[str]:
        """The model's procedure by its definition, for short texts: merge the cheapest neighbours, leftmost first."""
        parts, cost = list(text), self.cost
        while len(parts) > 1:
            best, at = min((cost.get(a + b, float("inf")), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if best == float("inf"):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        left, right = pair
        return self.merge(left + right) == ([left, right] if left else [right])

    def _shorter(self, piece: str) -> str:
        """The longest piece that ``piece`` begins with, other than itself; empty if there is none."""
        for size in range(len(piece) - 1, 0, -1):
            if piece[:size] in self.ids:
                return piece[:size]
        return ""

    def pieces(self, text: str) -> list[str]:
        """The text's pieces; characters that the model doesn't know stand alone."""
        last = len(text) - 1
        # The automaton reports the longest piece at a place first; reversed, it replaces all others.
        longest = dict(reversed(list(self.starts.iter(text[::-1])))).get
        found: list[str] = []
        failed: set[int] = set()
        apart, shorter = self.apart, self.shorter
        at, before, piece = 0, "", longest(last, text[:1])
        while at <= last:
            while piece and (not apart[before, piece] or at + len(piece) in failed):
                piece = shorter.get(piece, "")
            if piece:
                found.append(piece)
                at += len(piece)
                before, piece = piece, longest(last - at) or text[at:at + 1]
            else:  # nothing fits after the piece before, so a shorter one must take its place
                failed.add(at)
                piece = found.pop()
                at -= len(piece)
                before = found[-1] if found else ""
        return found

    def _encode_word(self, word: str) -> bytes:
        pieces = self.pieces(word)
        try:
            return array("I", map(self.ids.__getitem__, pieces)).tobytes()
        except KeyError:  # a character without a piece
            return array("I", [i for p in pieces for i in ([self.ids[p]] if p in self.ids else map(self.bytes.__getitem__, p.encode()))]).tobytes()

    def encode(self, text: str) -> array:
        """The text's ids and an end id."""
        marked = WORD_MARK + text.replace(" ", WORD_MARK) if text else ""
        words = (MARKED if any(piece in marked for piece in self.reaching) else WORD).findall(marked)
        ids = array("I", b"".join(map(self.words.__getitem__, words)))
        ids.append(self.end)
        return ids

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ids that ``encode`` gave.  Bytes that form no character become replacement characters."""
        return b"".join(map(self.surface.__getitem__, ids)).removeprefix(b" ").decode(errors="replace")


@lru_cache(1)
def coder(model: bytes) -> PieceCoder:
    """The worker's coder for a model file's contents, kept between tasks."""
    return PieceCoder(model)


def model_file(folder: str | None = None, name: str = MODEL_FILE) -> bytes:
    """The model file, from ``folder`` or else the folder in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_pieces(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id and ``ids``, the text's piece ids with an end id.

    Null and empty texts have the end id alone.  Strings that look like control pieces are ordinary text.  Other columns
    are not read, and repeated rows stay.  An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "ids": [coder(shared.value).encode(t or "") for t in batch["text"]]})

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInPandas(encode, f"id {texts.schema['id'].dataType.simpleString()}, ids array<int>").withColumnRenamed("id", id_col)


def decode_pieces(encoded: DataFrame, model: bytes, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The texts of arrays of piece ids: (id, text).  Null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "text": [coder(shared.value).decode(i if i is not None else ()) for i in batch["ids"]]})

    rows = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    return rows.mapInPandas(decode, f"id {rows.schema['id'].dataType.simpleString()}, text string").withColumnRenamed("id", id_col)


def piece_digests(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, ids_sha256, decoded_sha256): each text encoded, and its ids decoded again by the same worker.

    The ids are hashed as decimal numbers joined by one space.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = []
            for key, text in zip(batch["id"], batch["text"]):
                ids = coder(shared.value).encode(text or "")
                listed = " ".join(map(str, ids)).encode()
                decoded = coder(shared.value).decode(ids).encode()
                done.append((key, len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            yield pd.DataFrame(done, columns=["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInPandas(digest, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string").withColumnRenamed("id", id_col)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's piece ids as digests, with the digest of the text they decode to."""
    return piece_digests(read_table(spark, folder, "documents"), model_file())
