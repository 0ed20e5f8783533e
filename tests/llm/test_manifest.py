"""The Merkle manifest against one built by plain loops."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tripflow.llm import manifest as m

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, hash string, root string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """Root, and each leaf's siblings from the bottom up."""
    proofs, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        pairs = [range(i, min(i + 2, len(nodes))) for i in range(0, len(nodes), 2)]
        for pair in pairs:
            for i in pair:
                for leaf in members[i]:
                    proofs[leaf].append("".join(nodes[j] for j in pair if j != i))
        nodes, members = [sha("".join(nodes[i] for i in pair)) for pair in pairs], [sum((members[i] for i in pair), []) for pair in pairs]
    return nodes[0], proofs


def plain(rows):
    out, trees = [], {}
    for row in rows:
        leaf = sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))
        trees.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf))
    langs = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    built = [(sorted(trees[lang]), *tree([leaf for *_, leaf in sorted(trees[lang])])) for lang in langs]
    root, above = tree([subroot for _, subroot, _ in built])
    for (leaves, subroot, proofs), rest in zip(built, above):
        out += [(doc_id if known else None, leaf, subroot, root, "".join(proof + rest)) for (known, doc_id, leaf), proof in zip(leaves, proofs)]
    return out


@pytest.mark.parametrize("levels", [2, 8])
def test_equals_plain_trees(spark, monkeypatch, levels):
    monkeypatch.setattr(m, "LEVELS", levels)  # small blocks, so that trees need several rounds
    rows = [(i, None if i % 5 == 0 else "a", ["en", None, "", "é"][min(i % 9, 3)], i if i % 4 else None, None if i == 3 else "é " * i, "x", "y")
            for i in range(75)]
    rows += [(7, "a", "en", 7, "other", "x", "y"), rows[20], rows[20], (None, None, None, None, None, None, None),
             (99, "a", "long", 1, "word " * 200_000, "x", "y")]
    found = m.manifest(spark.createDataFrame(rows, SCHEMA))
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s.left, s.right)), "")
    got = [tuple(r) for r in found.select("doc_id", "leaf", "subroot", "root", siblings).collect()]
    assert sorted(got, key=str) == sorted(plain(rows), key=str)
    assert found.filter(m.fold(F.col("leaf"), F.col("proof")) != F.col("root")).isEmpty()


def test_altered_rows_are_found(spark):
    rows = [(i, "a", "en", None if i == 4 else i, "t", "x", "y") for i in range(10)]
    found = m.manifest(spark.createDataFrame(rows, SCHEMA), {"n_chars": F.when(F.col("doc_id") < 5, F.col("n_chars") + 1).otherwise(F.col("n_chars"))})
    assert {r.doc_id for r in found.filter("verified").collect()} == {4, 5, 6, 7, 8, 9}


def test_one_row_and_none(spark):
    one = m.manifest(spark.createDataFrame([(1, "a", "en", 1, "t", "x", "y")], SCHEMA)).first()
    assert one.leaf == one.subroot == one.root and one.proof == []
    assert m.manifest(spark.createDataFrame([], SCHEMA)).isEmpty()
