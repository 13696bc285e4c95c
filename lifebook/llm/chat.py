"""Chat formatting: conversations assembled from token ids, with a loss mask.

Every turn's role and text are encoded separately, so a boundary never changes
how a text is split.  Reserved ids, which no text can produce, open a turn, end
its header and close it.  Running sums of segment lengths place each turn in its
conversation and give the loss mask: the tokens of what the assistant says.

The reserved ids also have printed forms.  Where a text holds one of those, or a
backslash, a backslash is put before it, so the printed conversation can be read
back without doubt too.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifebook.llm.byte_bpe import Transducer, transducer

OPEN, SAYS, CLOSE = "### ", ": ", " </turn>\n"
SPOKEN_FOR_LOSS = "assistant"
CONTROL = re.compile(r"\\|###|</turn>")
CONTROL_IN_ROLE = re.compile(r"\\|###|</turn>|:")
ESCAPED = re.compile(r"\\(\\|###|</turn>|:)")


@dataclass(frozen=True)
class Reserved:
    """Ids above the vocabulary for the opening, the end of the header and the close of a turn."""

    open: int
    says: int
    close: int

    @classmethod
    def above(cls, encoder: Transducer) -> Reserved:
        first = max(encoder.tokens) + 1
        return cls(first, first + 1, first + 2)


def escape(text: str, control: re.Pattern[str] = CONTROL) -> str:
    return control.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def format_conversations(turns: DataFrame, ranks: bytes) -> DataFrame:
    """One row per turn: conv_id, position, first_token, ids, loss_from, loss_to.

    ``turns`` has conv_id, turn, role and text.  A conversation is its rows' ``ids``, packed 32-bit integers, in order
    of ``position``.  Tokens loss_from to loss_to (exclusive), counted from its start, carry loss; the two are equal
    for turns without any.  Turns are ordered by number, ties by role and text; null numbers come last.  Null roles and texts
    are empty; rows with a null conv_id form one conversation; repeated rows are turns of their own.
    """
    vocabulary = turns.sparkSession.sparkContext.broadcast(ranks)

    def assemble(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = transducer(vocabulary.value)
        mark = Reserved.above(encoder)
        for batch in batches:
            ids, begins, ends = [], [], []
            for role, text in zip(batch["role"], batch["text"]):
                head = array("I", [mark.open]).tobytes() + encoder.encode(escape(role or "", CONTROL_IN_ROLE)) + array("I", [mark.says]).tobytes()
                said = encoder.encode(escape(text or ""))
                ids.append(head + said + array("I", [mark.close]).tobytes())
                begins.append(len(head) // 4)
                ends.append((len(head) + (len(said) if role == SPOKEN_FOR_LOSS else 0)) // 4)
            yield pd.DataFrame({"conv_id": batch["conv_id"], "turn": batch["turn"], "tie": batch["tie"], "ids": ids, "begin": begins, "end": ends})

    kinds = {c: turns.schema[c].dataType.simpleString() for c in ("conv_id", "turn")}
    rows = turns.select("conv_id", "turn", "role", "text", F.concat(F.coalesce("role", F.lit("")), F.lit("\n"), F.sha2(F.coalesce("text", F.lit("")), 256)).alias("tie"))
    segments = rows.mapInPandas(assemble, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, tie string, ids binary, begin long, end long")
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "tie")
    before = F.coalesce(F.sum(F.octet_length("ids") / 4).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("long")
    return (segments.select("conv_id", F.row_number().over(order).alias("position"), before.alias("first_token"), "ids", "begin", "end")
            .select("conv_id", "position", "first_token", "ids", (F.col("first_token") + F.col("begin")).alias("loss_from"),
                    (F.col("first_token") + F.col("end")).alias("loss_to")))


def read_turn(ids: array, decoder: Transducer, mark: Reserved) -> tuple[str, str, int]:
    """Role and text of a formatted turn, and the length of its printed form."""
    says = ids.index(mark.says)
    if ids[0] != mark.open or ids[-1] != mark.close:
        raise ValueError("not a formatted turn")
    role, text = "".join(decoder.decode(ids[1:says])), "".join(decoder.decode(ids[says + 1:-1]))
    return unescape(role), unescape(text), len(OPEN + role + SAYS + text + CLOSE)


def conversation_digests(formatted: DataFrame, ranks: bytes) -> DataFrame:
    """Each formatted conversation read back: conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn; the loss columns cover the text under
    the mask.  A conversation passes through its task turn by turn and is never held whole.
    """
    vocabulary = formatted.sparkSession.sparkContext.broadcast(ranks)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decoder = transducer(vocabulary.value)
        mark = Reserved.above(decoder)
        current, turns, loss, n, loss_chars, chars = None, None, None, 0, 0, 0
        for batch in batches:
            done = []
            for row in batch.itertuples(index=False):
                conv_id = None if pd.isna(row.conv_id) else row.conv_id
                if turns is None or conv_id != current:
                    if turns is not None:
                        done.append((current, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
                    current, turns, loss, n, loss_chars, chars = conv_id, hashlib.sha256(), hashlib.sha256(), 0, 0, 0
                ids = array("I", row.ids)
                role, text, size = read_turn(ids, decoder, mark)
                masked = unescape("".join(decoder.decode(ids[row.loss_from - row.first_token:row.loss_to - row.first_token])))
                turns.update(f"{role}\n{text}\n".encode())
                loss.update(masked.encode())
                n, loss_chars, chars = n + 1, loss_chars + len(masked), chars + size
            yield pd.DataFrame(done, columns=columns)
        if turns is not None:
            yield pd.DataFrame([(current, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars)], columns=columns)

    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "position")
            .mapInPandas(read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))
