"""A Merkle manifest of a table: one digest for all rows, and for each row a proof that it belongs to it.

The rows of each group form a hash tree, and the roots of all groups form one more.  A
tree is stored in the van Emde Boas layout: it is cut at half its height into a top and
aligned subtrees below, and these are cut again until one fits a *block* of at most
``2 ** BLOCK_HEIGHT`` leaves.  A block is one stored row.  Inside it, the nodes lie in the
same recursive order, so a path from a leaf to the root touches few neighbouring places
whatever the size of a page or cache line.

Blocks are built from the leaves up, the roots of one tier being the leaves of the next.
Siblings are read from the top down: a block adds its own part to the path of its root.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from cabstream.operators.scan import numbered
from cabstream.session import settle

BLOCK_HEIGHT = 10
# Where a sibling stands, seen from the node on the path.
LEFT, RIGHT = "<", ">"
BLOCKS = "tree string, block long, nodes array<string>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, a colon and the value, or ``-`` for null."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)).cast("binary"), 256)


def tiers(height: int) -> list[int]:
    """Heights of the blocks of a tree from its leaves to its root: halved until a block is small enough."""
    if height <= BLOCK_HEIGHT:
        return [height]
    return tiers(height - height // 2) + tiers(height // 2)


@lru_cache(maxsize=2 * BLOCK_HEIGHT)
def addresses(height: int) -> list[np.ndarray]:
    """Where a block of this height keeps its nodes: for each depth, the addresses from left to right."""
    if height == 0:
        return [np.zeros(1, np.int64)]
    top = (height + 1) // 2
    upper, lower = addresses(top - 1), addresses(height - top)
    below = (1 << top) - 1 + np.arange(1 << top)[:, None] * ((1 << height - top + 1) - 1)
    return upper + [(below + level).ravel() for level in lower]


def _digest(*nodes: str) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def _build(height: int):
    """For ``applyInArrow``: the block above up to ``2 ** height`` neighbouring leaves."""
    def block(key: tuple, rows: pa.Table) -> pa.Table:
        tree, number = (x.as_py() for x in key)
        level = rows.sort_by("place").column("digest").to_pylist()
        # only the last block can have fewer leaves; if it is also the first, the tree ends at its root
        high = height if number else (len(level) - 1).bit_length()
        nodes = [None] * ((2 << high) - 1)
        for places in reversed(addresses(high)):
            for at, node in zip(places, level, strict=False):
                nodes[at] = node
            level = [_digest(*level[k:k + 2]) for k in range(0, len(level), 2)]
        return pa.table({"tree": [tree], "block": [number], "nodes": [nodes]}, pa.schema([("tree", pa.string()), ("block", pa.int64()), ("nodes", pa.list_(pa.string()))]))

    return block


def _siblings(rows: pa.Table, blocks: pa.Table) -> pa.Table:
    """For ``applyInArrow``: leaves of one block, each with the path from it to the top root."""
    nodes, above = blocks.column("nodes")[0].as_py(), blocks.column("above")[0].as_py()
    height = len(nodes).bit_length() - 1
    depths, paths = addresses(height), []
    for place in rows.column("place").to_pylist():
        at, path = place & ((1 << height) - 1), []
        for depth in range(height, 0, -1):
            sibling = nodes[depths[depth][at ^ 1]]
            path.append("" if sibling is None else (RIGHT, LEFT)[at & 1] + sibling)
            at >>= 1
        paths.append(path + above)
    return rows.drop_columns(["block"]).append_column("path", pa.array(paths, pa.list_(pa.string())))


def build_trees(leaves: DataFrame) -> tuple[list[tuple[int, DataFrame]], DataFrame]:
    """Hash trees over leaves (tree, place from 0, digest): height and blocks of each tier, and each tree's root."""
    last = leaves.agg(F.max("place")).first()[0] or 0
    stored = []
    for height in tiers(last.bit_length()):
        rows = leaves.select("tree", F.shiftright("place", height).alias("block"), "place", "digest")
        blocks = settle(rows.groupBy("tree", "block").applyInArrow(_build(height), BLOCKS))
        stored.append((height, blocks))
        leaves = blocks.select("tree", F.col("block").alias("place"), F.col("nodes")[0].alias("digest"))
    return stored, leaves.select("tree", F.col("digest").alias("root"))


def read_paths(leaves: DataFrame, stored: list[tuple[int, DataFrame]], above: DataFrame) -> DataFrame:
    """Leaves (tree, place and others) with their ``path``, which ends with the path of their tree in ``above``."""
    above = above.select("tree", F.lit(0).cast("long").alias("block"), F.col("path").alias("above"))
    for tier in reversed(range(len(stored))):
        height, blocks = stored[tier]
        rows = stored[tier - 1][1].select("tree", F.col("block").alias("place")) if tier else leaves
        schema = StructType(rows.schema.fields + [StructField("path", ArrayType(StringType()))])
        rows = rows.withColumn("block", F.shiftright("place", height)).groupBy("tree", "block")
        found = rows.cogroup(blocks.join(above, ["tree", "block"]).groupBy("tree", "block")).applyInArrow(_siblings, schema)
        above = found.select("tree", F.col("place").alias("block"), F.col("path").alias("above"))
    return found


def prove(rows: DataFrame, order: str = "doc_id", group: str = "lang", digest: str = "leaf") -> DataFrame:
    """Every row with ``path``, ``subroot`` and ``root``: its siblings, its group's digest and that of all rows.

    ``digest`` names the column with each row's own digest (see :func:`row_digest`).  In a
    group, rows lie in ascending ``order``, those with equal order by digest; a null
    counts as the smallest, and so does the group of null.  A path has one entry for each
    level: the sibling's digest behind ``<`` or ``>``, the side where it stands, or an
    empty string for a node without one.  Other columns are kept, unless they
    have the name of an added one; select only those that you need, since they are shuffled.  An empty table gives an empty one.
    """
    # a text that is never null and sorts as the group does
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(order).alias("order"), F.col(digest).alias("digest"), F.struct(*[c for c in rows.columns if c not in ("path", "subroot", "root")]).alias("row"))
    leaves = numbered(leaves, ["order", "digest"], within=["tree"], name="place").withColumn("place", F.col("place") - 1)
    stored, subroots = build_trees(leaves)

    groups = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("of"), F.col("root").alias("digest"))
    groups = numbered(groups, ["of"], name="place").withColumn("place", F.col("place") - 1)
    upper, root = build_trees(groups)
    end = root.select("tree", F.array().cast("array<string>").alias("path"))
    groups = settle(read_paths(groups, upper, end).join(root, "tree").select(F.col("of").alias("tree"), "path", F.col("digest").alias("subroot"), "root"))

    found = read_paths(leaves.select("tree", "place", "row"), stored, groups)
    return found.join(groups.drop("path"), "tree").select("row.*", "path", "subroot", "root")


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings of its path lead to."""
    def parent(node: Column, step: Column) -> Column:
        sibling = F.substring(step, 2, 64)
        return F.sha2(F.when(step.startswith(LEFT), F.concat(sibling, node)).otherwise(F.concat(node, sibling)).cast("binary"), 256)

    return F.aggregate(path, leaf, parent)
