"""Near-copies by MinHash with tensored banding, checked on full shingle sets.

Ordinary banding draws new hash functions for each of its tables.  Here each
document gets two small collections of ``BANDS`` keys (``ROWS`` minhashes each), and a
table stands for a pair of one key from either collection: 2 x 16 x 4 minhashes serve
16 x 16 tables of 8 rows.  Two documents of similarity 0.85 meet in none of them
with a probability of about 1.5 in 100,000; for 0.9 it is below 1 in 10 million.

Documents with equal shingle sets count as one from the start.  In each table bucket a
document is compared with the first and with the previous one, which is enough for
any bucket whose members turn out to be linked.  Documents of larger buckets that are
still in different components are candidates of each other, unless their rare shingles
rule that out: many versions of one text, each with edits of its own, are too far apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstream.llm.components import connected_components
from cabstream.llm.texts import LOWER, blocks, double, longs, pair_name, scramble, settle, word_names, words

SHINGLE = 5
BANDS, ROWS = 16, 4
# A shingle keeps 50 bits of its name; the other bits hold its text's place in the block.
NAME_BITS = np.uint64(50)
FACTORS = (scramble(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
FLIPS = (scramble(np.arange(1001, 2 * BANDS * ROWS + 1001, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.uint32)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of ``size`` words of each text in ascending order, and where each text's set begins.

    Letters A-Z count as a-z.  A text with fewer words than a shingle has one, made of all of them.
    """
    data = LOWER[data]
    start, stop, first = words(data, bounds)
    names, count = word_names(data, start, stop), np.diff(first)
    half = 1 << size.bit_length() - 1
    shingles = double(names, 1, half)
    if half < size:
        shingles = pair_name(shingles[:half - size], shingles[size - half:])
    text = np.repeat(np.arange(len(count)), count)
    inside = np.arange(len(shingles)) + size <= first[1:][text[:len(shingles)]]
    text, shingles = text[:len(shingles)][inside], shingles[inside]
    short = np.flatnonzero((count > 0) & (count < size))
    whole = scramble(count[short].astype(np.uint64))
    for k in range(size - 1):
        more = count[short] > k
        whole[more] = pair_name(whole[more], names[first[short][more] + k])
    keys = np.append(text, short).astype(np.uint64) << NAME_BITS | np.append(shingles, whole) >> (np.uint64(64) - NAME_BITS)
    keys.sort()
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    places = np.searchsorted(keys, np.arange(len(count) + 1, dtype=np.uint64) << NAME_BITS)
    return keys & ((np.uint64(1) << NAME_BITS) - np.uint64(1)), places


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs, data, bounds in blocks(batches):
        sets, places = shingle_sets(data, bounds)
        full = np.flatnonzero(np.diff(places) > 0)
        lists = pa.array(np.arange(len(places), dtype=np.int32) * BANDS)
        keys = np.zeros((2 * BANDS, len(places) - 1), np.uint64)
        total = np.zeros(len(places) - 1, np.uint64)
        if len(full):
            total[full] = np.add.reduceat(scramble(sets), places[full])
            short, work = (sets >> (NAME_BITS - np.uint64(32))).astype(np.uint32), np.empty(len(sets), np.uint32)
            for k in range(2 * BANDS * ROWS):
                np.multiply(short, FACTORS[k], out=work)
                np.bitwise_xor(work, FLIPS[k], out=work)
                keys[k // ROWS, full] = pair_name(keys[k // ROWS, full], np.minimum.reduceat(work, places[full]).astype(np.uint64))
        left, right = np.ascontiguousarray(keys[:BANDS].T).ravel(), np.ascontiguousarray(keys[BANDS:].T).ravel()
        yield pa.RecordBatch.from_pydict({
            "doc_id": docs.column("doc_id"), "n_shingles": pa.array(np.diff(places)), "set_name": longs(total),
            "left": pa.ListArray.from_arrays(lists, longs(left)),
            "right": pa.ListArray.from_arrays(lists, pa.array((right >> np.uint64(32)).astype(np.uint32).view(np.int32)))})


def _list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs, data, bounds in blocks(batches):
        sets, places = shingle_sets(data, bounds)
        text = np.repeat(np.arange(len(places) - 1), np.diff(places))
        yield pa.RecordBatch.from_pydict({"doc_id": docs.column("doc_id").take(pa.array(text)), "shingle": longs(sets)})


def _rare_shingles(texts: DataFrame, among: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Shingles that at most three of the documents ``among`` have: their number in each document, and in both of a pair.

    The least id, the greatest and the exclusive or of all ids name up to three documents, so
    that counting needs no list of documents.
    """
    shingles = texts.join(among, "doc_id").dropDuplicates(["doc_id"]).mapInArrow(_list_shingles, "doc_id long, shingle long")
    rare = settle(shingles.groupBy("shingle").agg(F.count("*").alias("n"), F.min("doc_id").alias("a"), F.max("doc_id").alias("c"), F.bit_xor("doc_id").alias("all"))
                  .where("n <= 3").select("n", "a", "c", F.when(F.col("n") == 3, F.col("all").bitwiseXOR(F.col("a")).bitwiseXOR(F.col("c"))).otherwise(F.col("a")).alias("b")))
    own = rare.select(F.explode(F.array_distinct(F.array("a", "b", "c"))).alias("doc_id")).groupBy("doc_id").agg(F.count("*").alias("rare"))
    both = F.array_distinct(F.array(*[F.struct(F.col(x).alias("a"), F.col(y).alias("b")) for x, y in ("ab", "ac", "bc")]))
    return own, rare.select(F.explode(both).alias("pair")).where("pair.a < pair.b").groupBy("pair.a", "pair.b").agg(F.count("*").alias("shared"))


def _similar(percent: int):
    """For ``mapInArrow``: the pairs whose full sets are similar enough."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ones = blocks(iter([batch.select(["a", "b", "text"])]))
            others = _texts_of(batch)
            for pairs, data, bounds in ones:
                sets, places = shingle_sets(data, bounds)
                keep = []
                for k in range(len(pairs)):
                    other = next(others)
                    one = sets[places[k]:places[k + 1]]
                    common = len(np.intersect1d(one, other, assume_unique=True))
                    keep.append(100 * common >= percent * (len(one) + len(other) - common) > 0)
                yield pairs.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return rows


def _texts_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for _, data, bounds in blocks(iter([batch.select(["other"]).rename_columns(["text"])])):
        sets, places = shingle_sets(data, bounds)
        for k in range(len(places) - 1):
            yield sets[places[k]:places[k + 1]]


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose texts are similar, judged on their full shingle sets."""
    # named after the joins only, so that both sides are the same rows to Spark and are moved once
    both = pairs.join(texts.alias("one"), F.col("a") == F.col("one.doc_id")).join(texts.alias("two"), F.col("b") == F.col("two.doc_id"))
    return settle(both.select("a", "b", "one.text", F.col("two.text").alias("other")).mapInArrow(_similar(percent), "a long, b long"))


def find_near_copies(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents whose sets of five-word shingles share at least ``percent`` % of their union.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest doc_id that links of similar
    documents lead to.

    A text that is null or has no word has no shingles and is linked with nothing.  Rows
    without a doc_id are left out; rows that repeat a doc_id stand for one document.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    signed = settle(texts.mapInArrow(_signatures, "doc_id long, n_shingles long, set_name long, left array<long>, right array<int>"))
    sets = signed.where("n_shingles > 0").groupBy("set_name", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    firsts = signed.join(sets.select(F.col("first_id").alias("doc_id"), "set_name", "n_shingles"), ["doc_id", "set_name", "n_shingles"]).dropDuplicates(["doc_id"])

    half = firsts.select("doc_id", "n_shingles", "right", F.posexplode("left").alias("band", "key"))
    crowd = half.withColumn("crowd", F.count("*").over(Window.partitionBy("band", "key"))).where("crowd > 1")
    table = Window.partitionBy("band", "key", "other_band", "other_key")
    met = settle(
        crowd.select("doc_id", "n_shingles", "band", "key", F.posexplode("right").alias("other_band", "other_key"))
        .withColumns({"members": F.count("*").over(table), "first": F.first(F.struct("doc_id", "n_shingles")).over(table.orderBy("doc_id")),
                      "previous": F.lag(F.struct("doc_id", "n_shingles")).over(table.orderBy("doc_id"))})
        .where("members > 1")
        .select("doc_id", "n_shingles", "members", "first", "previous", F.xxhash64("band", "key").alias("half"), F.xxhash64("band", "key", "other_band", "other_key").alias("bucket")))

    # all that follows compares documents that met another one: only their texts are moved again
    texts = settle(texts.join(met.select("doc_id").distinct(), "doc_id", "left_semi"))

    def sizes_allow(one: str, other: str):
        return F.least(one, other) * 100 >= F.greatest(one, other) * percent

    pairs = (met.select("doc_id", "n_shingles", F.explode(F.array("first", "previous")).alias("with"))
             .where((F.col("with.doc_id") < F.col("doc_id")) & sizes_allow("with.n_shingles", "n_shingles"))
             .select(F.col("with.doc_id").alias("a"), F.col("doc_id").alias("b")).distinct())
    links = _confirmed(pairs, texts, percent)
    parts = connected_components(links)

    labels = parts.select(F.col("id").alias("doc_id"), "component_id")
    split = (met.where("members > 3").select("bucket", "half", "doc_id", "n_shingles").join(labels, "doc_id", "left")
             .withColumn("component_id", F.coalesce("component_id", "doc_id")))
    mixed = split.groupBy("bucket").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high")).where("low < high")
    # a pair shares many tables, but few keys of the first collection: one row for each key will do
    split = settle(split.join(mixed.select("bucket"), "bucket").select("half", "doc_id", "n_shingles", "component_id").distinct())
    rare, shared = _rare_shingles(texts, split.select("doc_id").distinct())
    split = split.join(rare, "doc_id", "left").select("half", "component_id", F.struct("doc_id", "n_shingles", F.coalesce("rare", F.lit(0)).alias("rare")).alias("doc"))

    def may_link(one: str, other: str, common: Column) -> Column:
        """Whether the sets can differ in few enough shingles, given how many rare ones are common."""
        sizes, rares = [F.col(f"{x}.n_shingles") for x in (one, other)], [F.col(f"{x}.rare") for x in (one, other)]
        differ = rares[0] + rares[1] - 2 * common + F.abs(sizes[0] - rares[0] - sizes[1] + rares[1])
        return (100 + percent) * differ <= (100 - percent) * (sizes[0] + sizes[1])

    other = split.select("half", F.col("doc").alias("other"), F.col("component_id").alias("other_component"))
    strangers = (split.join(other, "half")
                 .where((F.col("doc.doc_id") < F.col("other.doc_id")) & (F.col("component_id") != F.col("other_component")) & may_link("doc", "other", F.lit(0)))
                 .select(F.col("doc.doc_id").alias("a"), F.col("other.doc_id").alias("b")))
    each = split.select("doc", "component_id").distinct()
    relatives = (shared.join(each.select(F.col("doc.doc_id").alias("a"), F.col("doc").alias("one"), F.col("component_id").alias("one_component")), "a")
                 .join(each.select(F.col("doc.doc_id").alias("b"), F.col("doc").alias("other"), F.col("component_id").alias("other_component")), "b")
                 .where((F.col("one_component") != F.col("other_component")) & may_link("one", "other", F.col("shared"))).select("a", "b"))
    rest = strangers.union(relatives).distinct().join(pairs, ["a", "b"], "left_anti")
    parts = connected_components(links.union(_confirmed(rest, texts, percent)))

    groups = (sets.join(parts.withColumnRenamed("id", "first_id"), "first_id", "left")
              .select("set_name", "n_shingles", F.coalesce("component_id", "first_id").alias("component_id")))
    return signed.select("doc_id", "n_shingles", "set_name").join(groups, ["set_name", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Keep the document with the smallest id of each group of near-copies, and all documents that have none.

    Rows without a doc_id go.  Of rows that repeat one, a single row stays.
    """
    found = settle(find_near_copies(docs, percent))
    copies = found.where("component_id < doc_id").select("doc_id").distinct()
    kept = docs.where("doc_id is not null").join(copies, "doc_id", "left_anti").select(docs.columns)
    repeated = settle(found.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return kept
    single = kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(single)
