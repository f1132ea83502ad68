"""Remove long word passages that occur in an earlier document, with a compacted De Bruijn graph.

Word k-mers are the edges of the graph: an edge is a run of windows around one
anchor k-mer (see ``repeats``), and it leads to the next run of its document.  Where
every copy of an edge comes from the same edge and goes on to the same one, the path
does not branch, and the edges on it are compacted into one path through joins.  A
copied passage is then one row: path, place, and the place in its source, whose
steps must agree.  Windows at the ends of passages, where paths branch, are compared
one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstream.llm.repeats import SIZE_BITS, covered, removed_runs, run_rows, window_rows
from cabstream.llm.texts import blocks, double, settle, text_array, word_names, words


def word_grams(data: np.ndarray, bounds: np.ndarray, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Names of all sequences of ``gram`` words, and the bounds of the texts in words."""
    start, stop, bounds = words(data, bounds)
    return double(word_names(data, start, stop), 1, gram), bounds


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs, data, bounds in blocks(batches):
        start, stop, first = words(data, bounds)
        gone = covered(docs.column("spans"), first)
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))[~gone]
        start, stop = start[~gone], stop[~gone]
        joined = np.append(text[1:] == text[:-1], False)[:len(text)]
        data = data.copy()
        data[stop[joined]] = 0x20
        change = np.zeros(len(data) + 2, np.int8)
        change[start] += 1
        change[stop + joined] -= 1
        kept = np.cumsum(change[:len(data)], dtype=np.int8) > 0
        yield pa.RecordBatch.from_pydict({
            "doc_id": docs.column("doc_id"), "n_words": pa.array(np.diff(first)),
            "kept": text_array(data[kept], np.append(0, np.cumsum(kept))[bounds], pa.string()), "removed": removed_runs(gone, first)})


def _copied_passages(edges: DataFrame) -> DataFrame:
    """Copied edges joined along the paths of their source document, one row per copied passage."""
    along = Window.partitionBy("doc_id").orderBy("span")
    paths = (
        edges.where("doc_id = source")
        .groupBy("name").agg(F.min("span").alias("span"), *[F.first(c).alias(c) for c in ("doc_id", "before", "one_before", "one_after")])
        .withColumn("goes_on", F.coalesce(F.col("one_before") & F.lag("one_after").over(along) & (F.lag("name").over(along) == F.col("before")), F.lit(False)))
        .select("name", F.col("span").alias("source_span"), F.sum(F.when(F.col("goes_on"), 0).otherwise(1)).over(along).alias("path"), F.row_number().over(along).alias("step")))
    start, size = F.shiftright("span", SIZE_BITS), F.col("span").bitwiseAND((1 << SIZE_BITS) - 1)
    copies = (
        edges.where("doc_id > source").join(paths, "name")
        .groupBy("doc_id", "source", "path", (start - F.shiftright("source_span", SIZE_BITS)).alias("shift"))
        .agg(F.min(start).alias("start"), F.max(start + size).alias("stop"), F.collect_set("span").alias("spans"), (F.max("step") - F.min("step") + 1).alias("steps")))
    one = F.shiftleft("start", SIZE_BITS).bitwiseOR(F.col("stop") - F.col("start"))
    in_step = (F.size("spans") == F.col("steps")) & (F.col("stop") - F.col("start") < (1 << SIZE_BITS))
    return copies.select("doc_id", F.explode(F.when(in_step, F.array(one)).otherwise(F.col("spans"))).alias("span"))


def remove_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Drop every word covered by ``length`` consecutive words that also start in a document with a smaller id.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Repeats within a
    document stay.  Passages are judged on the input.  Returns ``doc_id``, ``n_words``,
    ``kept`` (the remaining words joined by one space) and ``removed`` (maximal runs of
    words as start and stop).

    A null text has no words.  Rows without a doc_id are left out.  Rows that repeat a
    doc_id stand for one document.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    runs = texts.mapInArrow(run_rows(word_grams, length, linked=True),
                            "doc_id long, bucket long, name long, span long, before long, after long, windows long").repartition("bucket")
    bucket, same = Window.partitionBy("bucket"), Window.partitionBy("bucket", "name")
    found = settle(
        runs.withColumns({"source": F.min("doc_id").over(same), "latest": F.max("doc_id").over(same),
                          "one_before": F.min("before").over(same) == F.max("before").over(same),
                          "one_after": F.min("after").over(same) == F.max("after").over(same)})
        .withColumn("branches", F.min("name").over(bucket) != F.max("name").over(bucket))
        .withColumn("copied", F.col("latest") > F.col("source"))
        .where("copied or branches").drop("bucket", "latest", "after"))

    ends = found.where("branches and doc_id = source").groupBy("doc_id").agg(F.collect_set(F.struct("span", "windows")).alias("runs"))
    windows = (texts.join(ends, "doc_id").mapInArrow(window_rows(word_grams, length), "doc_id long, name long, span long")
               .withColumn("source", F.min("doc_id").over(Window.partitionBy("name"))).where("doc_id > source"))
    spans = _copied_passages(found.where("copied")).union(windows.select("doc_id", "span")).groupBy("doc_id").agg(F.collect_list("span").alias("spans"))
    return texts.join(spans, "doc_id", "left").mapInArrow(
        _cut, "doc_id long, n_words long, kept string, removed array<struct<start:long,stop:long>>")
