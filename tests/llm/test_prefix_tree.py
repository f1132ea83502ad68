"""The prefix-tree join against comparing all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cabstream.llm import prefix_tree
from cabstream.llm.prefix_tree import find_similar_sets, tree_links
from tests.llm import plain


def groups(spark, found, rows=None, **options) -> dict[int, tuple]:
    df = spark.createDataFrame(rows or [(i, text) for i, text in found.items()], plain.SCHEMA if rows else "doc_id long, text string")
    return {r.doc_id: (r.n_shingles, r.component_id) for r in find_similar_sets(df, **options).collect()}


@pytest.mark.parametrize("percent", [60, 85])
def test_equals_all_pairs(spark, percent):
    found = plain.texts(percent)
    assert groups(spark, found, plain.rows(found), percent=percent) == plain.near_copy_groups(found, percent, size=4)


@pytest.mark.parametrize("weight", [1_000, 1_000_000])
def test_many_versions_of_one_text(spark, monkeypatch, weight):
    """A third of all texts are versions with more and more changes; small blocks cut them apart."""
    monkeypatch.setattr(prefix_tree, "BLOCK_WEIGHT", weight)
    rng = random.Random(weight)
    base = [f"w{rng.randrange(500)}" for _ in range(120)]
    found = {i: " ".join(rng.choices(base, k=60)) for i in range(80)}
    for i in range(80, 120):
        words = list(base)
        for at in rng.sample(range(120), k=(i - 80) // 8):
            words[at] = f"v{rng.randrange(30)}"
        found[i] = " ".join(words)
    expected = plain.near_copy_groups(found, 85, size=4)
    assert len({g for i, (_, g) in expected.items() if i >= 80}) > 2
    assert groups(spark, found) == expected


@pytest.mark.parametrize("seed", range(30))
def test_links_of_a_tree(seed):
    rng = np.random.default_rng(seed)
    percent = int(rng.choice([50, 70, 85]))
    base = np.arange(rng.integers(5, 40))
    sets = [np.unique(np.where(rng.random(len(base)) < rng.random() * 0.3, rng.integers(0, 60, len(base)), base)) for _ in range(40)]
    sizes = np.array([len(s) + rng.integers(0, 3) for s in sets])
    start = rng.integers(0, 30, 40)

    def merged(links) -> list[int]:
        group = start.copy()
        for a, b in links:
            group[group == group[b]] = group[a]
        return [int(np.flatnonzero(group == g)[0]) for g in group]

    similar = [(a, b) for a in range(40) for b in range(a) if (100 + percent) * len(np.intersect1d(sets[a], sets[b])) >= percent * (sizes[a] + sizes[b])]
    links = tree_links(sets, sizes, start, percent)
    assert merged(links) == merged(similar)
    assert {tuple(sorted(link)) for link in links} <= {tuple(sorted(pair)) for pair in similar} and len(links) < 40


def test_no_documents(spark):
    assert groups(spark, {1: None, 2: "", 3: " \n"}) == {1: (0, 1), 2: (0, 2), 3: (0, 3)}
    assert find_similar_sets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
