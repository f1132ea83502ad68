"""Removal of repeated strings and passages, and grouping of near-copies, against plain versions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cabstream.llm import near_copies
from cabstream.llm.components import connected_components
from cabstream.llm.near_copies import drop_near_copies, find_near_copies
from cabstream.llm.repeated_passages import remove_repeated_passages
from cabstream.llm.repeated_strings import remove_repeated_strings
from tests.llm import plain


@pytest.fixture(scope="module", params=[1, 2])
def found(request):
    return plain.texts(request.param)


@pytest.fixture(scope="module")
def docs(spark, found):
    return spark.createDataFrame(plain.rows(found), plain.SCHEMA).repartition(7)


def by_id(df) -> dict[int, tuple]:
    out: dict[int, tuple] = {}
    for row in df.collect():
        assert out.setdefault(row[0], tuple(row[1:])) == tuple(row[1:])  # repeated rows agree
    return out


@pytest.mark.parametrize("length", [100, 30])
def test_repeated_strings(docs, found, length):
    got = remove_repeated_strings(docs, length).select(
        "doc_id", "n_bytes", F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["stop"] - r["start"]), F.size("removed"), F.sha2("kept", 256))
    assert by_id(got) == plain.without_repeated_strings(found, length)


@pytest.mark.parametrize("length", [50, 24])
def test_repeated_passages(docs, found, length):
    got = remove_repeated_passages(docs, length).select(
        "doc_id", "n_words", F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["stop"] - r["start"]), F.sha2(F.col("kept").cast("binary"), 256))
    assert by_id(got) == plain.without_repeated_passages(found, length)


def test_near_copies(docs, found):
    expected = plain.near_copy_groups(found, 85)
    assert by_id(find_near_copies(docs, 85).select("doc_id", "n_shingles", "component_id")) == expected
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.select("doc_id").collect()} - {None} == {i for i, (_, group) in expected.items() if i == group}


@pytest.mark.parametrize("seed", range(3))
def test_many_versions_of_one_text(spark, seed):
    """Versions with edits of their own or inherited ones, most of them too far apart to be linked."""
    rng = random.Random(seed)
    found = {0: " ".join(f"w{rng.randrange(500)}" for _ in range(150))}
    for i in range(1, 250):
        words = found[rng.choice([0, 0, 0, rng.randrange(i)])].split()
        for _ in range(rng.randint(1, 4)):
            at = rng.randrange(len(words))
            words[at:at + rng.choice([1, 1, 1, 6])] = [f"w{rng.randrange(20)}"] * rng.choice([0, 1, 1, 2])
        found[i] = " ".join(words)
    del found[0]
    docs = spark.createDataFrame(list(found.items()), "doc_id long, text string")
    assert by_id(find_near_copies(docs, 85)) == plain.near_copy_groups(found, 85)


def test_only_texts_that_met_another_are_compared(spark, monkeypatch):
    rng = random.Random(5)
    found = {i: " ".join(f"w{rng.randrange(10_000)}" for _ in range(120)) for i in range(40)}
    found |= {100: found[3] + " end", 101: None, 102: ""}
    compared, confirmed = [], near_copies._confirmed

    def watched(pairs, texts, percent):
        compared.append(sorted(r.doc_id for r in texts.select("doc_id").collect()))
        return confirmed(pairs, texts, percent)

    monkeypatch.setattr(near_copies, "_confirmed", watched)
    rows = [*found.items(), (3, found[3]), (7, found[7]), (None, found[3])]
    assert by_id(find_near_copies(spark.createDataFrame(rows, "doc_id long, text string"))) == plain.near_copy_groups(found, 85)
    assert compared == [[3, 3, 100], [3, 3, 100]]


def test_empty_tables(spark):
    none = spark.createDataFrame([], plain.SCHEMA)
    assert remove_repeated_strings(none).count() == remove_repeated_passages(none).count() == find_near_copies(none).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(200, 260)] + [(3, 3), (5, 4), (4, 5)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {k: 100 for k in range(100, 141)} | {k: 7 for k in [7, *range(200, 260)]} | {4: 4, 5: 4}
