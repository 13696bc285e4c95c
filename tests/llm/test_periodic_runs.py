"""Periodic runs against a search that tries every period."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from lifebook.llm import periodic_runs
from lifebook.llm.periodic_runs import collapse_runs, run_digests, runs


def every_run(words, repeats=4, shortest=6):
    found = []
    for period in range(1, len(words) // repeats + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            inside = any(s <= start and start + length <= s + n and period % p == 0 for s, n, p in found)
            if length >= max(shortest, repeats * period) and not inside:
                found.append((start, length, period))
            at = max(at, start + 1)
    return sorted(found)


def periodic_words(draw):
    letters = draw.randint(1, 3)
    words = [draw.randrange(letters) for _ in range(draw.randint(0, 40))]
    if draw.random() < 0.6:
        root = [draw.randrange(letters + 1) for _ in range(draw.randint(1, 7))]
        words[9:9] = (root * 45)[:draw.randint(1, 45)]
    return words


def test_runs_equal_trying_every_period():
    draw = random.Random(3)
    for _ in range(4000):
        words = periodic_words(draw)
        assert list(map(tuple, runs(np.array(words, np.int64)).tolist())) == every_run(words)


def test_runs_of_documents(spark, monkeypatch):
    """Made-up rows: nulls, texts without words, white space of other scripts, a long text, repeats and clashing column names."""
    monkeypatch.setattr(periodic_runs, "BLOCK", 500)
    draw = random.Random(8)
    texts = [None, "", " \t\n", "a b " * 9, "one two\n" * 4000, "no run here", "x x x x x", "x x x x x x"]
    texts += [" ".join("abcd"[w] for w in periodic_words(draw)) for _ in range(200)]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)] + [(None, "a a a a a a a b", None, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, id string").repartition(3)
    expected = []
    for i, text, *_ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        found = every_run(words)
        best = min(((-n / p, s, p, n) for s, n, p in found), default=None)
        dropped = {at for s, n, p in found for at in range(s + p, s + n)}
        shown = (best[1], best[3], best[2], 1000 * best[3] // best[2]) if best else (None,) * 4
        texts = "".join(f"{s},{n},{p}\n" for s, n, p in found), " ".join(w for at, w in enumerate(words) if at not in dropped)
        expected.append((str(i), len(found), *shown, *(hashlib.sha256(t.encode()).hexdigest() for t in texts)))
    got = run_digests(collapse_runs(docs))
    assert sorted((str(r[0]), *r[1:]) for r in got.collect()) == sorted(expected)
    assert run_digests(collapse_runs(docs.where("false"))).count() == 0
