"""The Merkle manifest against trees built by hand."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from lifebook.llm import merkle_manifest
from lifebook.llm.merkle_manifest import folded, manifest, proof_digest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, tree string, item int, size int, digest string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree_of(nodes):
    """The last node, and for each node the siblings' digests from level to level."""
    siblings, above = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
        for at, members in enumerate(above):
            for leaf in members:
                siblings[leaf] += [d for i, d in enumerate(runs[at // 8]) if i != at % 8]
        above = [sum(above[i:i + 8], []) for i in range(0, len(above), 8)]
        nodes = [digest(*run) for run in runs]
    return nodes[0], siblings


def expected(rows):
    groups = {}
    for r in rows:
        fields = [r[0], r[3], r[2], r[4], r[1]]
        leaf = digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))
        groups.setdefault("" if r[2] is None else "=" + r[2], []).append((r[0] is not None, r[0] or 0, leaf, r[0]))
    names = sorted(groups, key=str.encode)
    trees = [tree_of([g[2] for g in sorted(groups[n])]) for n in names]
    root, upper = tree_of([t[0] for t in trees])
    return sorted((str(row[3]), row[2], top, root, digest(*own, *higher)) for n, (top, siblings), higher in zip(names, trees, upper)
                  for row, own in zip(sorted(groups[n]), siblings))


@pytest.mark.parametrize("levels", [1, 4])
def test_manifest_equals_trees_built_by_hand(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle_manifest, "LEVELS", levels)
    monkeypatch.setattr(merkle_manifest, "BLOCK", 8 ** levels)
    texts = ["", None, "é😀", " a", "Long " * 5000]
    rows = [(i * 3, texts[i % 5], "en" if i < 513 else ["de", None, "", "é"][i % 4], None if i % 7 else "s", i, "x", 1, 2, "y") for i in range(600)]
    rows += [(9999, "alone", f"group {i}", None, None, None, None, None, None) for i in range(9)]
    rows += [rows[5], rows[5], (None, "no id", "de", None, None, None, None, None, None), (3, "same id", "en", None, None, None, None, None, None)]
    found = manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), carried=["size"]).withColumn("folded", folded(F.col("leaf"), F.col("proof")))
    found = found.withColumn("siblings", proof_digest(F.col("proof"))).collect()
    assert sorted((str(r["doc_id"]), r["leaf"], r["subroot"], r["root"], r["siblings"]) for r in found) == expected(rows)
    assert all(r["folded"] == r["root"] for r in found)


def test_small_manifests(spark):
    one = [(1, "a", "en", None, 1, None, None, None, None)]
    assert manifest(spark.createDataFrame([], SCHEMA)).count() == 0
    row = manifest(spark.createDataFrame(one, SCHEMA)).first()
    assert row["leaf"] == row["subroot"] == row["root"] and row["proof"] == []
