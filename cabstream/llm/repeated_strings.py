"""Remove long byte strings that occur earlier in the corpus, by refining buckets of suffixes.

The order of suffixes is built as bucket-pointer refinement builds it: suffixes
first share a bucket if they begin with the same gram, and a bucket is then refined
by the bucket names of later offsets, each name being reused for the next, doubled
length.  Buckets with a single member need no more work.  Three things keep this
small enough for a crawl: only anchors (see ``repeats``) enter the first buckets, a
bucket is refined just to the length asked for, and names are values, not ranks, so
that a refinement needs no global sort.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstream.llm.repeats import SIZE_BITS, covered, removed_runs, run_rows, window_rows
from cabstream.llm.texts import blocks, double, settle, text_array


def byte_grams(data: np.ndarray, bounds: np.ndarray, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Names of all byte strings of ``gram`` bytes; eight bytes are their own name."""
    if len(data) < gram:
        return np.zeros(0, np.uint64), bounds
    return double(np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), strides=(1,)).copy(), 8, gram), bounds


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs, data, bounds in blocks(batches):
        gone = covered(docs.column("spans"), bounds)
        left = np.append(0, np.cumsum(~gone))
        yield pa.RecordBatch.from_pydict({
            "doc_id": docs.column("doc_id"), "n_bytes": pa.array(np.diff(bounds)),
            "kept": text_array(data[~gone], left[bounds], pa.binary()), "removed": removed_runs(gone, bounds)})


def remove_repeated_strings(docs: DataFrame, length: int = 100) -> DataFrame:
    """Drop every byte covered by a ``length``-byte string that also starts earlier.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Earlier means a
    smaller doc_id, or an earlier start in the same text.  Matches stay within a text,
    may overlap, and are judged on the input.  Returns ``doc_id``, ``n_bytes``,
    ``kept`` (the remaining bytes) and ``removed`` (maximal runs as start and stop).

    A null text counts as empty.  Rows without a doc_id are left out.  Rows that
    repeat a doc_id stand for one document: equal rows give equal results and do
    not remove each other.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    runs = texts.mapInArrow(run_rows(byte_grams, length), "doc_id long, bucket long, name long, span long, again boolean").repartition("bucket")
    bucket, same = Window.partitionBy("bucket"), Window.partitionBy("bucket", "name").orderBy("doc_id", "span")
    found = settle(
        runs.withColumns({"first_doc": F.first("doc_id").over(same), "first_span": F.first("span").over(same)})
        .withColumns({"refine": F.min("name").over(bucket) != F.max("name").over(bucket),
                      "again": F.col("again") | (F.col("doc_id") != F.col("first_doc")) | (F.col("span") != F.col("first_span"))})
        .where("again or refine").select("doc_id", "span", "again"))

    size = F.col("span").bitwiseAND((1 << SIZE_BITS) - 1)
    unsure = (found.where("not again").withColumn("windows", size - length + 1)
              .groupBy("doc_id").agg(F.collect_list(F.struct("span", "windows")).alias("runs")))
    by_name = Window.partitionBy("name").orderBy("doc_id", "span")
    strings = (texts.join(unsure, "doc_id").mapInArrow(window_rows(byte_grams, length), "doc_id long, name long, span long")
               .withColumns({"first_doc": F.first("doc_id").over(by_name), "first_span": F.first("span").over(by_name)})
               .where("doc_id != first_doc or span != first_span"))
    spans = found.where("again").select("doc_id", "span").union(strings.select("doc_id", "span")).groupBy("doc_id").agg(F.collect_list("span").alias("spans"))
    return texts.join(spans, "doc_id", "left").mapInArrow(
        _cut, "doc_id long, n_bytes long, kept binary, removed array<struct<start:long,stop:long>>")
