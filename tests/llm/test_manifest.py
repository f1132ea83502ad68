"""Merkle manifests against a plain tree."""

from __future__ import annotations

import random
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from cabstream.llm import manifest
from cabstream.llm.manifest import addresses, fold, prove, row_digest, tiers


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and each leaf's siblings, by going up level by level."""
    proofs, members = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        for k, group in enumerate(members):
            if k ^ 1 < len(nodes):
                for leaf in group:
                    proofs[leaf].append(nodes[k ^ 1])
        nodes = [digest(*nodes[k:k + 2]) for k in range(0, len(nodes), 2)]
        members = [sum(members[k:k + 2], []) for k in range(0, len(members), 2)]
    return nodes[0], proofs


def plain_manifest(rows: list[tuple]) -> dict:
    """(id, lang, leaf) to (subroot, root, siblings)."""
    rows = sorted(rows, key=lambda r: ((r[1] is not None, (r[1] or "").encode()), (r[0] is not None, r[0] or 0), r[2]))
    trees = [(lang, list(group)) for lang, group in groupby(rows, key=lambda r: r[1])]
    grown = [plain_tree([r[2] for r in group]) for _, group in trees]
    root, upper = plain_tree([subroot for subroot, _ in grown])
    return {row: (subroot, root, proof + above) for (_, group), (subroot, proofs), above in zip(trees, grown, upper, strict=True) for row, proof in zip(group, proofs, strict=True)}


@pytest.mark.parametrize("block_height", [2, 10])
def test_equals_a_plain_tree(spark, monkeypatch, block_height):
    monkeypatch.setattr(manifest, "BLOCK_HEIGHT", block_height)
    rng = random.Random(3)
    # made-up rows: one language with a third of all rows, one with a single row, nulls, and repeated ids
    langs = ["en"] * 40 + ["de"] * 33 + [None] * 9 + ["zh-é", "z"] * 8 + ["one"] + ["EN"] * 16
    rows = [(None if rng.random() < 0.05 else rng.randrange(-50, 1000), lang, rng.choice(["", None, "text é", "more"])) for lang in langs]
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumns({"tree": F.lit("kept"), "root": F.lit("replaced")})
    found = prove(df.withColumn("leaf", row_digest(F.col("doc_id"), F.col("lang"), F.col("text"))))
    found = found.withColumns({"folded": fold(F.col("leaf"), F.col("path")), "wrong": fold(F.lit("0" * 64), F.col("path"))}).collect()
    expected = plain_manifest([(r[0], r[1], leaf_of(*r)) for r in rows])
    assert len(found) == len(rows)
    for r in found:
        assert r.tree == "kept" and r.leaf == leaf_of(r.doc_id, r.lang, r.text)
        assert r.folded == r.root and r.wrong != r.root
    # rows that are wholly equal may stand in each other's place, so proofs are compared as a multiset
    single = {k for k in expected if sum(leaf_of(*r) == k[2] for r in rows) == 1}
    assert len(single) > 100
    for r in found:
        if (r.doc_id, r.lang, r.leaf) in single:
            assert (r.subroot, r.root, [s[1:] for s in r.path if s]) == expected[r.doc_id, r.lang, r.leaf]


def test_one_row_and_no_row(spark):
    df = spark.createDataFrame([(None, None)], "doc_id long, lang string").withColumn("leaf", row_digest(F.col("doc_id"), F.col("lang")))
    row = prove(df).first()
    assert row.path == [] and row.root == row.subroot == row.leaf == digest("--")
    assert prove(df.where("false")).count() == 0


def test_layout_keeps_subtrees_together():
    assert tiers(9) == [9] and tiers(40) == [10, 10, 10, 10] and sum(tiers(33)) == 33
    for height in range(11):
        places = addresses(height)
        assert sorted(p for level in places for p in level) == list(range((2 << height) - 1))
    # seven nodes: a root, then both subtrees of three, each in one piece
    assert [list(p) for p in addresses(3)[:2]] == [[0], [1, 2]]
    assert [list(p) for p in addresses(3)[2:]] == [[3, 6, 9, 12], [4, 5, 7, 8, 10, 11, 13, 14]]
