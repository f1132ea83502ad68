"""Tables that a stream keeps current: one row per key, whatever the number of updates.

Each micro-batch adds its changes as a new folder of Parquet files.  After some batches the
folders are folded into one, so that reading costs as much as there are keys.  A commit
file lists the folders that make up the table and the last batch of each query.  Readers
see only what a commit lists: an attempt that dies leaves nothing visible, a replayed
batch is skipped, and no folder is ever renamed, so object stores will do.  One query
writes to a table at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Brings the rows of several batches down to one for each key; ``commit`` numbers the batches.
Merge = Callable[[DataFrame], DataFrame]
FOLD_AFTER = 8
# folders written by this process, which it may remove once they have been folded
_MADE: set[str] = set()


def latest(keys: list[str]) -> Merge:
    """The newest row of each key."""
    def merge(rows: DataFrame) -> DataFrame:
        row = F.struct(*[c for c in rows.columns if c not in (*keys, "commit")])
        return rows.groupBy(*keys).agg(F.max_by(row, "commit").alias("row"), F.max("commit").alias("commit")).select(*keys, "row.*", "commit")

    return merge


def totals(keys: list[str], values: list[str]) -> Merge:
    """The sums of each key's changes."""
    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values], F.max("commit").alias("commit"))

    return merge


def _files(spark: SparkSession, root: str):
    path = spark._jvm.org.apache.hadoop.fs.Path
    return path, path(root).getFileSystem(spark._jsc.hadoopConfiguration())


def _newest(spark: SparkSession, root: str) -> tuple[int, dict]:
    """The highest number of a commit file, and the newest commit that is complete."""
    path, fs = _files(spark, root)
    folder = path(f"{root}/_commits")
    names = sorted((f.getPath().getName() for f in fs.listStatus(folder) if not f.getPath().getName().startswith(".")), reverse=True) if fs.exists(folder) else []
    for name in names:
        stream = fs.open(path(f"{root}/_commits/{name}"))
        try:
            return int(names[0]), json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        except json.JSONDecodeError:
            continue  # its writer died halfway
        finally:
            stream.close()
    return int(names[0]) if names else 0, {"folders": [], "folded": [], "done": {}}


def add_changes(changes: DataFrame, root: str, batch_id: int, merge: Merge) -> None:
    """Add the changes of one micro-batch to the table in ``root``, once."""
    spark = changes.sparkSession
    run = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"
    number, state = _newest(spark, root)
    if batch_id <= state["done"].get(run, -1):
        return

    def written(rows: DataFrame) -> str:
        name = uuid.uuid4().hex
        _MADE.add(f"{root}/{name}")
        rows.write.parquet(f"{root}/{name}")
        return name

    path, fs = _files(spark, root)
    folders, folded = [*state["folders"], written(changes.withColumn("commit", F.lit(number + 1)))], state["folded"]
    if len(folders) > FOLD_AFTER:
        # what the fold before this one replaced has no readers any more
        for name in folded:
            if f"{root}/{name}" in _MADE:
                fs.delete(path(f"{root}/{name}"), True)
        folders, folded = [written(merge(spark.read.parquet(*[f"{root}/{f}" for f in folders])))], folders
    out = fs.create(path(f"{root}/_commits/{number + 1:012d}"), False)
    out.write(bytearray(json.dumps({"folders": folders, "folded": folded, "done": state["done"] | {run: batch_id}}).encode()))
    out.close()


def read_current(spark: SparkSession, root: str, merge: Merge) -> DataFrame:
    """The table in ``root``, one row per key."""
    folders = _newest(spark, root)[1]["folders"]
    if not folders:
        raise FileNotFoundError(f"no committed table in {root}")
    return merge(spark.read.parquet(*[f"{root}/{f}" for f in folders])).drop("commit")
