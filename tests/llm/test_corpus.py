"""Benchmark leaks, mixing, likelihood scores and archive revisits."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from cabstream.llm.language_model import Network, score_documents
from cabstream.llm.leaks import drop_leaks, find_leaks
from cabstream.llm.revisits import resolve_revisits

ITEMS = {
    1: "If Anna buys 12 apples for 3 dollars each and then gives 12 apples back, how many dollars has Anna spent in total?",
    2: "Which gas do plants take in from the air when they make sugar out of water and light during the day?",
    3: "Too short to tell from others.", 4: None, 5: "",
}
DOCS = {
    1: "See this. " + ITEMS[1] + " The answer is zero.",
    2: "if anna buys 12 apples for 3 dollars each, and then gives 12 apples back how many dollars has anna spent in total",
    3: "Well: If Peter buys 70 apples for 8 dollars each and then gives 70 apples back, how many dollars has Peter spent in total?",
    # the first number comes back as another one: not the same question
    4: "If Peter buys 70 apples for 8 dollars each and then gives 45 apples back, how many dollars has Peter spent in total?",
    5: "Which gas\ndo plants take in from the air\nwhen they make sugar out of water and light during the day?",
    6: "Plants take in air and make sugar during the day, and Anna buys apples for dollars. Too short to tell from others.",
    7: None, 8: "", 9: "word " * 3000 + ITEMS[2],
}


def test_leaks(spark):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in DOCS.items()] + [(1, DOCS[1], 1, "x"), (None, DOCS[6], 1, "x")], "doc_id long, text string, item_id int, name string")
    items = spark.createDataFrame([(i, t, "y") for i, t in ITEMS.items()] * 2, "item_id long, text string, name string")
    got = {(r.doc_id, r.item_id): r.exact for r in find_leaks(docs, items).collect()}
    assert got == {(1, 1): True, (2, 1): True, (3, 1): False, (5, 2): True, (6, 3): True, (9, 2): True, (None, 3): True}
    kept = drop_leaks(docs, items)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["4", "7", "8"]
    assert find_leaks(docs.limit(0), items).count() == find_leaks(docs, items.limit(0)).count() == 0


def leaked(spark, items: dict[int, str], docs: dict[int, str]) -> dict:
    found = find_leaks(spark.createDataFrame(list(docs.items()), "doc_id long, text string"), spark.createDataFrame(list(items.items()), "item_id long, text string"))
    return {(r.doc_id, r.item_id): r.exact for r in found.collect()}


def test_leaks_with_names_at_sentence_starts_and_in_capitals(spark):
    item = "Tom has 12 red apples at home. Tom buys 30 more at the old market. How many apples does he have now?"
    other = "Which gas do plants take in from the air when they make sugar out of water and light during the day?"
    accents = "Él compró ñame y café para su abuela, que vive en otra ciudad junto al río más largo del país."
    docs = {1: item.replace("Tom", "Anna"), 2: "So. " + item.upper(), 3: "See " + other.upper(), 4: item.replace("Tom", "Anna", 1),
            5: other.lower(), 6: item.upper().replace("12", "15"), 7: accents.upper()}
    assert leaked(spark, {1: item, 2: other, 3: accents}, docs) == {(1, 1): False, (2, 1): True, (3, 2): True, (5, 2): True, (6, 1): False, (7, 3): True}


def test_leaks_of_short_items_and_number_series(spark):
    items = {1: "What is the capital of France?", 2: "1 2 3 5 8 13 21 34 55 89 144 233 377 610 987", 3: "Anna Bert Carl Dora 5 kg 7 kg 9 kg 11 kg 13 kg"}
    docs = {k: f"Before it. {text} After it." for k, text in items.items()} | {4: "what is the capital of spain", 5: "of France? What is the capital", 6: "2 4 6 8 10 12 14 16 18 20 22 24 26 28 30"}
    assert leaked(spark, items, docs) == {(1, 1): True, (2, 2): True, (3, 3): True}


def water_level(sizes: dict[str | None, int], weights=(1, 2, 3), repeats=3) -> dict:
    """Targets by sharing out again and again whatever exceeds a limit."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    left, full = float(sum(sizes.values())), {}
    while True:
        open_ = [s for s in order if s not in full]
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s: repeats * sizes[s] for s in open_ if share[s] > repeats * sizes[s]}
        if not over:
            return full | share
        full, left = full | over, left - sum(over.values())


def test_likelihood_prefers_natural_order(spark):
    """Texts from a word chain score higher than the same words shuffled."""
    rng = random.Random(8)
    words = [f"w{k}" for k in range(60)]
    follow = {w: rng.sample(words, 2) for w in words}

    def chain(size: int) -> str:
        out = [rng.choice(words)]
        while len(out) < size:
            out.append(rng.choice(follow[out[-1]]))
        return " ".join(out)

    texts = {i: chain(200) for i in range(500)}
    for i in range(0, 40):
        texts[1000 + i] = " ".join(rng.sample(texts[i].split(), 200))
    rows = [(i, t, "x") for i, t in texts.items()] + [(5000, None, "x"), (5001, " \n", "x"), (5002, "alone", "x")]
    got = {r.doc_id: r for r in score_documents(spark.createDataFrame(rows, "doc_id long, text string, n_words string").repartition(4)).collect()}
    assert len(got) == len(rows)
    better = [got[i].log_likelihood > got[1000 + i].log_likelihood for i in range(40)]
    assert sum(better) >= 38
    assert got[5000].log_likelihood == got[5001].log_likelihood == 0 and got[5000].per_word is None and got[5001].n_words == 0
    assert got[5002].per_word == pytest.approx(got[5002].log_likelihood) and got[5002].log_likelihood < 0
    assert score_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_likelihood_tells_rare_words_apart(spark):
    """Exchanging rare words of different topics lowers a score, and partitioning changes none."""
    rng = random.Random(3)
    topics = [[f"t{t}w{k}" for k in range(20)] for t in range(200)]
    texts = {i: [rng.choice(topics[i % 200]) for _ in range(150)] for i in range(3000)}
    for i in range(100):
        other = texts[i + 1]
        texts[10_000 + i] = [other[k] if k % 5 == 0 else w for k, w in enumerate(texts[i])]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    got = {r.doc_id: r.log_likelihood for r in score_documents(docs.repartition(7)).collect()}
    assert sum(got[i] > got[10_000 + i] for i in range(100)) >= 98
    again = {r.doc_id: r.log_likelihood for r in score_documents(docs.repartition(2, "text")).collect()}
    assert again == pytest.approx(got, rel=1e-3)


def test_likelihood_is_near_the_full_sum():
    """The estimated sum over all words agrees with the sum itself, and probabilities of all words add up to one."""
    random_ = np.random.default_rng(4)
    model = Network(random_.integers(1, 1000, 512))
    model.aims[:] = random_.normal(0, 0.2, model.aims.shape)
    around = np.tile(random_.integers(0, 512, (1, 4)), (512, 1))
    hidden = np.tanh(model.seen[around[0]].ravel() @ model.inner)
    full = np.log(model.shares) + model.aims @ hidden
    full -= np.log(np.exp(full).sum())
    got = model.log_likelihood(around, np.arange(512))
    assert np.abs(got - full).max() < 0.1 and np.exp(got).sum() == pytest.approx(1, abs=0.1)


def test_revisits(spark):
    """Against a search through all captures, with several hosts, ties in time and missing validators."""
    rng = random.Random(3)
    start = dt.datetime(2020, 1, 1)
    spellings = ["http://www.Example.org/{}/", "https://example.org/{}", "example.org:80/{}#part", "HTTPS://example.org/{}//"]
    captures = []
    for i in range(600):
        page = min(int(rng.expovariate(0.5)), 6)
        headers = {}
        if rng.random() < 0.7:
            headers[rng.choice(["ETag", "etag"])] = rng.choice(["", "W/"]) + rng.choice(['"1"', '"2"'])
        if rng.random() < 0.7:
            headers["Last-Modified"] = rng.choice(["Mon", "Tue"])
        headers |= {"Date": str(i), "Content-Length": str(i)}
        status = rng.choice([200, 304, 304, 404])
        captures.append((i, rng.choice(spellings).format(page), page, start + dt.timedelta(hours=rng.randrange(400)), status, headers if i % 50 else None, f"body {i}"))
    schema = "record_id long, url string, page int, captured_at timestamp, status int, headers map<string,string>, body string"
    table = spark.createDataFrame([*captures, captures[0], (None, "x", 0, start, 304, None, None), (9999, None, 0, None, 304, None, None), (9998, None, 0, start, 304, None, None)], schema)
    got = {r.record_id: r for r in resolve_revisits(table).collect()}
    revisits = [c for c in captures if c[4] == 304]
    assert got.keys() == {c[0] for c in revisits} | {9998} and got[9998].outcome == "missing"
    for i, _, page, time, _, headers, _ in revisits:
        earlier = [c for c in captures if c[4] == 200 and c[2] == page and (c[3], c[0]) < (time, i)]
        row = got[i]
        if not earlier:
            assert row.outcome == "missing" and row.response_id is None and row.body is None
            continue
        full = max(earlier, key=lambda c: (c[3], c[0]))
        old, new = ({k.lower(): v.removeprefix("W/") for k, v in (h or {}).items()} for h in (full[5], headers))
        name = "etag" if "etag" in old and "etag" in new else "last-modified"
        same = name in old and old.get(name) == new.get(name)
        assert row.response_id == full[0] and row.outcome == ("resolved" if same else "unconfirmed")
        assert row.body == (full[6] if same else None)
        if same:
            assert row.headers["date"] == str(i) and row.headers["content-length"] == str(full[0])


def test_no_captures(spark):
    none = spark.createDataFrame([], "record_id long, url string, captured_at timestamp, status int, headers map<string,string>, body string")
    assert resolve_revisits(none).count() == 0


def test_word_vectors_are_read_without_copying_all_of_them():
    counts = np.arange(100)
    model = Network(counts)
    assert model.seen.flags.c_contiguous and model.aims.flags.c_contiguous and model.inner.flags.c_contiguous
    model.learn(np.arange(40).reshape(10, 4), np.arange(50, 60), model.noise(8, 0.5))
    again = Network(counts, model.weights())
    assert all((getattr(model, part) == getattr(again, part)).all() for part in ("seen", "aims", "inner"))
    assert (Network(counts).weights() != model.weights()).any()
