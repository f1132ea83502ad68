"""All pairs of documents with similar n-gram sets, found exactly in prefix trees.

Two similar sets differ in few n-grams.  A document with too many that nobody else has is
similar to none, and most documents of a corpus are ruled out by that: first on the
leading part of each set in the order of its names, which any similar set must partly
share, then on the whole set.

The sets that remain are put in one global order, rare n-grams first.  Documents that share
one of their leading n-grams form a *family*; no similar pair is split.  The sets of a
family form a prefix tree.  Walking down the tree counts what the sets below have in common
with each other set, once for all of them, and a subtree is left as soon as what remains of
its sets is too short to make any pair similar.

Only the groups matter, so sets that are already known to be connected aren't compared.  A
family larger than one task should hold is cut into blocks.  Each block is joined for
itself, with the family's most ordinary document in all of them; members that this does not
connect to the rest then meet every block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstream.llm.components import connected_components
from cabstream.llm.near_copies import shingle_sets
from cabstream.llm.texts import blocks, longs, scramble
from cabstream.session import settle

# n-grams, with a fixed amount for each document, that one tree holds
BLOCK_WEIGHT, DOCUMENT_WEIGHT = 1_000_000, 250
# the leading part of a set: what a similar set can lack, and this many percent more
LEAD = 10
# a name takes 50 bits; how many documents have it stands above, so that rare ones sort first
NAME_BITS, COMMON = 50, (1 << 13) - 1


def _sets(size: int, percent: int):
    """For ``mapInArrow``: each document's number of n-grams, a name for their set, and the first of them (``percent`` %, and one)."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, data, bounds in blocks(batches):
            sets, places = shingle_sets(data, bounds, size)
            count = np.diff(places)
            total = np.append(np.uint64(0), np.cumsum(scramble(sets)))
            take = np.minimum(count, count * percent // 100 + 1)
            ends = np.append(0, np.cumsum(take))
            first = np.arange(ends[-1]) + np.repeat(places[:-1] - ends[:-1], take)
            yield pa.RecordBatch.from_pydict({
                "doc_id": docs.column("doc_id"), "n_shingles": pa.array(count), "set_name": longs(total[places[1:]] - total[places[:-1]]),
                "names": pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), longs(sets[first]))}
                | {c: docs.column(c) for c in docs.schema.names if c not in ("doc_id", "text")})

    return rows


SETS = "doc_id long, n_shingles long, set_name long, names array<long>"


def _spare(percent: int) -> Column:
    """How many n-grams of a set a similar one can lack."""
    return F.floor(F.col("n_shingles") * (100 - percent) / 100)


def tree_links(sets: list[np.ndarray], sizes: np.ndarray, group: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all similar sets not yet in one ``group``.

    Each set is ascending and has no element twice; ``sizes`` also count elements that no
    other set has and that may be left out.
    """
    order = sorted(range(len(sets)), key=lambda k: sets[k].astype(">i8").tobytes())
    sets, sizes, group = [sets[k] for k in order], sizes[order], group[order].copy()
    count, length = len(sets), np.array([len(s) for s in sets])
    start = np.append(0, np.cumsum(length))
    names, rank = np.unique(np.concatenate(sets), return_inverse=True)
    holders = np.repeat(np.arange(count), length)[np.argsort(rank, kind="stable")]
    held = np.append(0, np.cumsum(np.bincount(rank, minlength=len(names))))
    keys = np.repeat(np.arange(count), length) * len(names) + rank
    # how many elements each set shares with the one before it
    same = np.zeros(count, np.int64)
    for k in range(1, count):
        both = min(length[k - 1], length[k])
        differ = sets[k - 1][:both] != sets[k][:both]
        same[k] = differ.argmax() if differ.any() else both

    links, stack = [], [(0, count, 0, np.zeros(count, np.int64), np.ones(count, bool))]
    while stack:
        low, high, depth, common, able = stack.pop()
        # pairs are looked for once, from the set that comes first
        able = able & (np.arange(count) > low)
        if (group[low:high] == group[low]).all():
            able &= group != group[low]
        if not able.any():
            continue
        to = int(same[low + 1:high].min()) if high - low > 1 else int(length[low])
        if to > depth:
            path = rank[start[low] + depth:start[low] + to]
            many = held[path + 1] - held[path]
            found = holders[np.arange(many.sum()) + np.repeat(held[path] - np.append(0, np.cumsum(many)[:-1]), many)]
            common = common + np.bincount(found, minlength=count)
        passed = np.searchsorted(keys, np.arange(count) * len(names) + rank[start[low] + to - 1], "right") - start[:-1] if to else 0
        rest = np.minimum(length - passed, length[low:high].max() - to)
        able &= (100 + percent) * (common + rest) >= percent * (sizes + sizes[low:high].min())
        if high - low == 1:
            for one, at in zip(*np.unique(group[able], return_index=True), strict=True):
                links.append((order[low], order[np.flatnonzero(able)[at]]))
                group[group == one] = group[low]
        elif able.any():
            cuts = [low, *(low + 1 + np.flatnonzero(same[low + 1:high] == to)), high]
            stack += [(a, b, to, common, able) for a, b in zip(cuts[:-1], cuts[1:], strict=True)][::-1]
    return links


def _join(percent: int):
    """For ``applyInArrow``: links between the sets of one tree."""
    def rows(table: pa.Table) -> pa.Table:
        ids, first = np.unique(table.column("doc_id").to_numpy(), return_index=True)
        names = table.column("names").combine_chunks()
        sets = [names[int(k)].values.to_numpy(zero_copy_only=False) for k in first]
        found = tree_links(sets, table.column("n_shingles").to_numpy()[first], table.column("component_id").to_numpy()[first], percent)
        return pa.table({"a": pa.array([ids[a] for a, _ in found], pa.int64()), "b": pa.array([ids[b] for _, b in found], pa.int64())})

    return rows


def _candidates(texts: DataFrame, signed: DataFrame, firsts: DataFrame, size: int, percent: int) -> DataFrame:
    """Sets of the documents ``firsts`` that may be similar to another: doc_id, n_shingles, names in global order, and how many are ``alone``."""
    alone = F.coalesce("alone", F.lit(0))
    # Leading parts of similar sets share more than LEAD % of the smaller set, which has at least
    # ``percent`` % of the size.
    partly = 10_000 * (F.col("leading") - alone) > F.col("n_shingles") * LEAD * percent

    def lonely(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Documents with the number of their n-grams that no other has, and the n-grams that several have."""
        counts = rows.select("doc_id", F.explode("names").alias("name")).groupBy("name").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"))
        return counts.where("n = 1").groupBy("doc_id").agg(F.count("*").alias("alone")), counts.where("n > 1").select("name", "n")

    leading = signed.select("doc_id", "set_name", "n_shingles", F.size("names").alias("leading")).join(firsts, ["doc_id", "set_name"])
    left = leading.join(lonely(signed)[0], "doc_id", "left").where(partly).select("doc_id", "set_name").distinct()
    whole = texts.join(left.withColumnRenamed("set_name", "greatest"), "doc_id").mapInArrow(_sets(size, 100), SETS + ", greatest long")
    whole = settle(whole.where("set_name = greatest").select("doc_id", "n_shingles", "names"))
    single, several = lonely(whole)
    left = whole.join(single, "doc_id", "left").where(alone <= _spare(percent)).select("doc_id", "n_shingles", alone.alias("alone"), F.explode("names").alias("name"))
    place = F.shiftleft(F.least("n", F.lit(COMMON)), NAME_BITS).bitwiseOR(F.col("name"))
    # a repeated row brings its n-grams again
    names = F.sort_array(F.array_distinct(F.collect_list(place)))
    return settle(left.join(several, "name").groupBy("doc_id", "n_shingles", "alone").agg(names.alias("names")))


def find_similar_sets(docs: DataFrame, size: int = 4, percent: int = 85) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles share at least ``percent`` % of their union.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest doc_id that links of similar
    documents lead to.

    A text that is null or has no word has no shingles and is linked with nothing.  Rows
    without a doc_id are left out.  Rows that repeat a doc_id stand for one document, whose
    links are those of its greatest set.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    signed = settle(texts.mapInArrow(_sets(size, 100 - percent + LEAD), SETS))
    greatest = signed.where("n_shingles > 0").groupBy("doc_id").agg(F.max(F.struct("n_shingles", "set_name")).alias("set"))
    equal = settle(greatest.groupBy("set").agg(F.min("doc_id").alias("first_id")))
    sets = _candidates(texts, signed, equal.select(F.col("first_id").alias("doc_id"), "set.set_name"), size, percent)

    # of the n-grams in global order, a similar set has one of the first that it cannot lack all of
    leading = sets.select("doc_id", "alone", F.explode(F.slice("names", 1, (_spare(percent) - F.col("alone") + 1).cast("int"))).alias("name"))
    ordinary = leading.groupBy("name").agg(F.min(F.struct("alone", "doc_id"))["doc_id"].alias("b"))
    families = connected_components(leading.join(ordinary, "name").select(F.col("doc_id").alias("a"), "b").where("a != b").distinct())
    weight = F.size("names") + DOCUMENT_WEIGHT
    members = sets.join(families.select(F.col("id").alias("doc_id"), F.col("component_id").alias("family")), "doc_id")
    blocks_of = members.groupBy("family").agg(F.ceil(F.sum(weight) / BLOCK_WEIGHT).alias("blocks"), F.min(F.struct("alone", "doc_id"))["doc_id"].alias("centre"))
    members = settle(members.join(blocks_of, "family").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks")))

    everywhere = F.when(F.col("doc_id") == F.col("centre"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array("block"))
    trees = members.withColumn("component_id", F.col("doc_id")).withColumn("block", F.explode(everywhere))
    links = settle(trees.groupBy("family", "block").applyInArrow(_join(percent), "a long, b long"))
    parts = connected_components(links)

    # in families of several blocks: what is not connected to the greatest part meets all blocks
    cut = members.where("blocks > 1").join(parts.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    main = cut.groupBy("family", "component_id").count().groupBy("family").agg(F.max_by("component_id", F.struct("count", "component_id")).alias("main"))
    cut = settle(cut.join(main, "family"))
    strangers = cut.where("component_id != main")
    if not strangers.isEmpty():
        strange = strangers.groupBy("family").agg(F.ceil(F.sum(weight) / BLOCK_WEIGHT).alias("strange"))
        rows = cut.join(strange, "family")
        to = F.pmod(F.xxhash64("doc_id", F.lit(1)), "strange")
        met = (rows.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("strange") - 1)))
               .unionByName(rows.where("component_id != main").withColumn("with", to).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))))
        more = met.groupBy("family", "block", "with").applyInArrow(_join(percent), "a long, b long")
        parts = connected_components(links.union(more))

    groups = equal.join(parts.withColumnRenamed("id", "first_id"), "first_id", "left").select("set", F.coalesce("component_id", "first_id").alias("component_id"))
    of = greatest.join(groups, "set").select("doc_id", "component_id")
    return signed.select("doc_id", "n_shingles").join(of, "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
