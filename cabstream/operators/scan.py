"""Ordered scans (running sums, running maxima, previous-row values) that survive hot keys.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one
task.  When one driver, cell, sensor or feed partition holds a third of the data
that task becomes the whole job.  ``ordered_scan`` splits each key's ordered
sequence into *blocks* (ranges of a column that grows with the order, such as
``seq // 2^20``):

1. one partial+final aggregate summarises every (key, block);
2. a window over that small summary table gives each block the totals of all
   earlier blocks of its key (and the last value of the previous block);
3. the summaries are joined back on (key, block) and a window partitioned by
   (key, block) finishes the scan inside the block.

No task ever holds more than one block of one key, whatever the key skew.  All
work stays in JVM expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstream.session import settle

# Default block width for order columns that count rows (seq, reading_id).
ROW_BLOCK = 1 << 20
# Default block width, in microseconds, for event-time orders: one minute keeps a
# hot key's block small even at high event rates.
TIME_BLOCK_MICROS = 60 * 1000000

# Rows that a task holds where it sorts or compares all of them.
TASK_ROWS = 1 << 18


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """Rows that agree in ``keys`` in one partition, in as many partitions as the rows need: a task's memory doesn't grow with the table."""
    return df.repartition(1 + df.count() // TASK_ROWS, *keys)


@dataclass(frozen=True)
class Scan:
    """One output of :func:`ordered_scan`.

    kind is ``sum``, ``max`` or ``lag``.  ``inclusive`` decides whether the current
    row is part of its own prefix (ignored for ``lag``, which is always the
    previous row of the same key).
    """
    name: str
    kind: str
    expr: Column
    inclusive: bool = True


def row_block(col: str, width: int = ROW_BLOCK) -> Column:
    return F.floor(F.col(col) / F.lit(width)).cast("long")


def time_block(col: str, width_micros: int = TIME_BLOCK_MICROS) -> Column:
    return F.floor(F.unix_micros(F.col(col)) / F.lit(width_micros)).cast("long")


def _scan_whole(df: DataFrame, keys: list[str], order: list[str], scans: list[Scan]) -> DataFrame:
    """The scans of :func:`ordered_scan` with all rows of a key in one task."""
    window = Window.partitionBy(*keys).orderBy(*order)
    for s in scans:
        if s.kind == "lag":
            col = F.lag(s.expr).over(window)
        else:
            col = {"sum": F.sum, "max": F.max}[s.kind](s.expr).over(window.rowsBetween(Window.unboundedPreceding, 0 if s.inclusive else -1))
        df = df.withColumn(s.name, col)
    return df


def ordered_scan(df: DataFrame, keys: list[str], order: list[str], block: Column | None,
                 scans: list[Scan], copies_of: list[str] | None = None) -> DataFrame:
    """Add one column per ``Scan`` computed along ``order`` within each key.

    ``order`` columns are ascending and should be unique within a key; ``block``
    must never decrease along the order.  ``keys`` may be empty for one global
    sequence.  Keys that are known to have few rows each need no blocks: with None for
    ``block``, a key's rows meet in one task, and scans along the same keys share one exchange.

    ``copies_of`` names the columns that identify a row when the input holds exact
    copies.  Copies share key, order and block, so the rows are hash-partitioned by
    (key, block) and copies are dropped inside those partitions; the in-block window
    then needs no further exchange, which saves the separate de-duplication shuffle
    (the block summary reads the same partitioning in its own branch).
    """
    if block is None:
        return _scan_whole(df.dropDuplicates([*keys, *copies_of]) if copies_of else df, keys, order, scans)
    blk = "__blk"
    # a null key forms a group of its own: the groups themselves are never null, so that plain
    # equality joins them in the partitioning they have
    groups = [f"__g{i}" for i in range(2 * len(keys))]
    filled = [x for k in keys for x in (F.coalesce(F.col(k), F.lit("0").cast(df.schema[k].dataType)), F.col(k).isNull())]
    d = df.withColumns({blk: F.coalesce(block, F.lit(-(1 << 62)))} | dict(zip(groups, filled, strict=True)))
    if copies_of:
        d = dealt(d, *groups, blk).dropDuplicates([*groups, blk, *copies_of])
    for i, s in enumerate(scans):
        d = d.withColumn(f"__v{i}", s.expr)
    # a single order column keeps max_by's buffer fixed-width (hash aggregation)
    order_key = F.col(order[0]) if len(order) == 1 else F.struct(*[F.col(c) for c in order])

    summary_aggs = []
    for i, s in enumerate(scans):
        v = F.col(f"__v{i}")
        if s.kind == "sum":
            summary_aggs.append(F.sum(v).alias(f"__b{i}"))
        elif s.kind == "max":
            summary_aggs.append(F.max(v).alias(f"__b{i}"))
        elif s.kind == "lag":
            summary_aggs.append(F.max_by(v, order_key).alias(f"__b{i}"))
        else:
            raise ValueError(f"unknown scan kind {s.kind!r}")
    summary = d.groupBy(*groups, blk).agg(*summary_aggs)

    wb = Window.partitionBy(*groups).orderBy(blk) if keys else Window.orderBy(blk)
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    prior_cols = []
    for i, s in enumerate(scans):
        b = F.col(f"__b{i}")
        if s.kind == "sum":
            prior_cols.append(F.sum(b).over(before).alias(f"__p{i}"))
        elif s.kind == "max":
            prior_cols.append(F.max(b).over(before).alias(f"__p{i}"))
        else:
            prior_cols.append(F.lag(b).over(wb).alias(f"__p{i}"))
    prior = summary.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(groups)],
                           F.col(blk).alias("__pblk"), *prior_cols)

    cond = F.col(blk) == F.col("__pblk")
    for i, k in enumerate(groups):
        cond = cond & (F.col(k) == F.col(f"__k{i}"))
    joined = d.join(prior, cond, "inner").drop("__pblk", *[f"__k{i}" for i in range(len(groups))])
    wi = Window.partitionBy(*groups, blk).orderBy(*order)
    upto = wi.rowsBetween(Window.unboundedPreceding, 0)
    upto_before = wi.rowsBetween(Window.unboundedPreceding, -1)
    out = joined
    first_in_block = F.row_number().over(wi) == 1
    for i, s in enumerate(scans):
        v, p = F.col(f"__v{i}"), F.col(f"__p{i}")
        if s.kind == "sum":
            inb = F.sum(v).over(upto if s.inclusive else upto_before)
            col = F.when(p.isNull() & inb.isNull(), F.lit(None)).otherwise(
                F.coalesce(p, F.lit(0)) + F.coalesce(inb, F.lit(0)))
        elif s.kind == "max":
            inb = F.max(v).over(upto if s.inclusive else upto_before)
            col = F.greatest(p, inb)
        else:
            col = F.when(first_in_block, p).otherwise(F.lag(v).over(wi))
        out = out.withColumn(s.name, col)
    drop = [blk, *groups] + [f"__v{i}" for i in range(len(scans))] + [f"__p{i}" for i in range(len(scans))]
    return out.drop(*drop)


def numbered(df: DataFrame, order: list[str], within: list[str] | None = None, name: str = "pos") -> DataFrame:
    """Number rows 1, 2, 3... along ``order``, in the whole table or within each group of ``within``.

    The rows are range-partitioned on the full order, so that a task's share shrinks as
    partitions are added, whatever the distribution of the values.  They are written once
    with their place in their partition: ranges are drawn from a sample and could differ if
    they were drawn again.  The counts of each partition then give the place in the table.

    Nulls come first.  Rows that are equal in ``within`` and ``order`` get numbers in any order.
    """
    groups = within or []
    placed = settle(df.repartitionByRange(*groups, *order).sortWithinPartitions(*groups, *order)
                    .withColumns({"__part": F.spark_partition_id(), "__row": F.monotonically_increasing_id()}))
    counts = placed.groupBy("__part", *groups).agg(F.count("*").alias("__n"), F.min("__row").alias("__first"))
    earlier = Window.partitionBy(*groups).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.col("__part").alias("__p"), *[F.col(k).alias(f"__k{i}") for i, k in enumerate(groups)],
                           (F.coalesce(F.sum("__n").over(earlier), F.lit(0)) - F.col("__first") + 1).alias("__shift"))
    same = F.col("__part") == F.col("__p")
    for i, k in enumerate(groups):
        same = same & F.col(k).eqNullSafe(F.col(f"__k{i}"))
    return placed.join(starts, same).select(*df.columns, (F.col("__row") + F.col("__shift")).alias(name))
