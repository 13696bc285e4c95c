"""SentencePiece encoding against the library that trained the model's kind, on awkward and random texts."""

from __future__ import annotations

import hashlib
import random

import pytest
import sentencepiece

from lifebook.llm import memo
from lifebook.llm.sentence_pieces import PieceCoder, decode_pieces, encode_pieces, model_file, piece_digests

TEXTS = ["", " ", "   x", "▁a", "5²." * 3, "a_b__c1d²", " " * 50 + "the", "x" * 50_000, "the" * 3000, "é😀" * 300, "\n\n\t a\x00b",
         "<s></s><unk><0x0A>", "中文的字" * 50, " " * 33, "hello  world   foo", " ⁇ ", "the end ", "word " * 20_000]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_proto=model_file())


def test_ids_equal_the_library(library):
    coder, draw = PieceCoder(model_file()), random.Random(4)
    pieces = list(coder.ids)
    texts = TEXTS + ["".join(draw.choices("ab the in er▁ \nst,.'12中é😀ßonre", k=draw.randint(1, 60))) for _ in range(3000)]
    texts += ["".join(draw.choices(pieces, k=draw.randint(1, 8))) for _ in range(3000)]
    for text in texts:
        ids = library.encode(text, add_eos=True)
        assert list(coder.encode(text)) == ids
        assert coder.decode(ids) == library.decode(ids)


def test_encoded_and_decoded_rows(spark, library):
    """Nulls, repeated rows and columns named like the operator's own."""
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)] + [(None, None, None, None), (3, TEXTS[3], "x", 1), (3, TEXTS[3], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, ids int").repartition(3)
    encoded = encode_pieces(docs, model_file())
    expected = sorted((str(r[0]), library.encode(r[1] or "", add_eos=True)) for r in rows)
    assert sorted((str(r[0]), list(r[1])) for r in encoded.collect()) == expected
    decoded = decode_pieces(encoded, model_file())
    assert sorted((str(r[0]), r[1]) for r in decoded.collect()) == sorted((str(r[0]), library.decode(library.encode(r[1] or ""))) for r in rows)
    digests = sorted((str(r[0]), *r[1:]) for r in piece_digests(docs, model_file()).collect())
    assert digests == sorted((i, len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                              hashlib.sha256(library.decode(ids).encode()).hexdigest()) for i, ids in expected)
    assert piece_digests(docs.where("false"), model_file()).count() == 0


def test_frequent_keys_outlast_rare_ones():
    asked = []
    known = memo.Recent(lambda key: asked.append(key) or key.upper(), most=10, longest=3)
    for i in range(100):
        assert known["the"] == "THE" and known[str(i)] == str(i) and known["long" * i] == "LONG" * i
    assert asked.count("the") == 1 and len(known) <= 10 and "longlong" not in known
