"""The whole pipeline on a small crawl with odd rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from cabstream.session import settle

ITEM = "A train with 14 open wagons leaves the old station at noon and meets another one after how many quiet hours of travel?"


def test_pipeline_on_odd_rows(spark, tmp_path):
    rng = random.Random(12)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 9))) for _ in range(600)]

    def prose(size: int = 120) -> str:
        return " ".join(rng.choices(vocabulary, k=size))

    texts = {i: prose() for i in range(90)}
    # made-up odd documents: a near-copy, a leak, a credential, one too short, no text at all
    texts |= {100: texts[0] + " end", 101: f"{prose()} {ITEM} {prose()}", 102: f"{prose()} password=hunter22hunter {prose()}", 103: "too short", 104: None, 105: ""}
    rows = [(i, t, "en", f"site{i % 3}", len(t or "")) for i, t in texts.items()]
    rows += [rows[5]] * 3 + [rows[91], (None, prose(), "en", "site1", 9), (None, None, None, None, None), (106, prose(), None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    docs = kept = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        alone = stage(spark, docs, str(tmp_path))
        assert alone.columns == docs.columns and alone.where(F.col("doc_id").isNull()).count() == 0, name
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
        kept = settle(stage(spark, kept, str(tmp_path)))
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert sorted(texts) == [*range(90), 102, 106] and kept.count() == 92
    assert texts[102].count("<SECRET>") == 1

    # one row for each time a document comes up, in order; a source above its target isn't used up
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert [r.position for r in found] == sorted(r.position for r in found)
    assert all(r.text == texts[r.doc_id] for r in found)
    assert abs(sum(r.take_words for r in found) - sum(len(t.split()) for t in texts.values())) <= 3
    assert max(sum(r.doc_id == i for r in found) for i in texts) <= 3
