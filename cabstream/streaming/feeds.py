"""Streaming ingestion of raw ride and fare files.

:func:`ingest_feed` shares large plain files among tasks and numbers their lines by counts
per block.  The jobs that keep state for each line read new files whole (``wholetext``): a
file is one row until it is split, which bounds a task by the size of one file (feeds
arrive as many daily part files).
Lines are validated by the same expressions as batch ingestion: valid rows go
to one table, invalid lines (file, line_no, line) to a quarantine table, both
written once for each micro-batch, so a restart neither loses nor re-reads a line.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from cabstream.operators import places
from cabstream.operators.pairing import PAIR_FARE_COLS, PAIR_RIDE_COLS
from cabstream.sources.actions import parse_action_log
from cabstream.sources.feeds import parse_fare_lines, parse_ride_lines
from cabstream.sources.tables import stream_table
from cabstream.streaming import jobs
from cabstream.streaming.fanout import write_batch_once
from cabstream.streaming.jobs import _checkpoint

# Line counts of up to this many file blocks, about 100 bytes each, are sent to every executor.
BROADCAST_BLOCKS = 200000
TEXT_SCHEMA = T.StructType([T.StructField("value", T.StringType(), True)])


def file_lines(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of (file, line_no, line) from new text files (gzip allowed) under ``source``.

    ``file`` is the path relative to ``source``; lines split on ``\\n`` like a line
    reader (a final newline ends the last line; carriage returns stay in the line).
    """
    reader = (spark.readStream.format("text").schema(TEXT_SCHEMA).option("wholetext", True)
              .option("recursiveFileLookup", True))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    raw = reader.load(source)
    text = F.col("value")
    body = F.regexp_replace(text, r"\n\z", "")
    parts = F.when(text == F.lit(""), F.array().cast("array<string>")).otherwise(F.split(body, "\n", -1))
    return raw.select(_relative_path(source).alias("file"),
                      F.posexplode(parts).alias("pos", "line")) \
        .select("file", (F.col("pos") + 1).cast("long").alias("line_no"), "line")


def _sink(df: DataFrame, out_path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = (df.writeStream.format("parquet").outputMode("append").option("path", out_path)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")
    return w.start()


def _relative_path(source: str) -> Column:
    """A file's path below ``source``."""
    root = (source if "://" in source else os.path.abspath(source)).rstrip("/") + "/"
    path = F.col("_metadata.file_path")
    return F.when(F.instr(path, root) > 0, F.expr(f"substr(_metadata.file_path, instr(_metadata.file_path, '{root}') + {len(root)})")).otherwise(path)


def split_lines(reader: DataFrameReader | DataStreamReader, source: str) -> DataFrame:
    """(file, block, line) of the text files under ``source``; tasks share the blocks of a plain file."""
    raw = reader.format("text").option("lineSep", "\n").option("recursiveFileLookup", True).load(source)
    return raw.select(_relative_path(source).alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))


def number_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Number the lines of :func:`split_lines` within their files: (numbered lines, a cached table to release after use).

    One task reads a block from its start to its end, so a line's place in its block is known.
    The counts of the file's earlier blocks give the rest.
    """
    kept = lines.withColumn("row", F.monotonically_increasing_id()).persist(StorageLevel.MEMORY_AND_DISK)
    blocks = kept.groupBy("file", "block").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    earlier = F.coalesce(F.sum("n").over(Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = blocks.select("file", "block", (earlier + 1 - F.col("first")).alias("shift"))
    if blocks.count() <= BROADCAST_BLOCKS:
        starts = F.broadcast(starts)
    return kept.join(starts, ["file", "block"]).select("file", (F.col("row") + F.col("shift")).alias("line_no"), "line"), kept


def ingest_feed(spark: SparkSession, source: str, feed: str, valid_out: str, quarantine_out: str,
                checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                available_now: bool = True) -> StreamingQuery:
    """Ingest a folder of ride (``feed='rides'``) or fare files: valid lines as a table, the others to a quarantine.

    A large plain file is read by several tasks, a gzip file by one.
    """
    parser = parse_ride_lines if feed == "rides" else parse_fare_lines
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))

    def write(batch: DataFrame, batch_id: int) -> None:
        lines, kept = number_lines(batch)
        try:
            good, bad = parser(lines)
            write_batch_once(good, valid_out, batch_id)
            write_batch_once(bad, quarantine_out, batch_id)
        finally:
            kept.unpersist()

    return jobs._each_batch(split_lines(reader, source), write, "append", _checkpoint(spark, f"ingest_{feed}", checkpoint, valid_out), available_now)


def popular_places_from_files(spark: SparkSession, source: str, out_path: str, quarantine_out: str,
                              checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                              available_now: bool = True, *, delay: str | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Busy cells per sliding window straight from raw ride files, with a quarantine.

    Valid lines of one event count once: the first by (file, line_no), whatever the order in
    which files arrive, and ``jobs.read_places`` gives the busy cells.  With a ``delay``, finished
    windows are appended to ``out_path`` instead, and an event counts by the line that arrives first.
    """
    ck = _checkpoint(spark, "popular_places_from_files", checkpoint, out_path)
    good, bad = parse_ride_lines(file_lines(spark, source, max_files_per_trigger))
    if delay is None:
        counted = jobs.count_first_places(good, F.col("file"), F.col("line_no"), out_path, os.path.join(ck, "places"), available_now)
    else:
        counted = _sink(places.count_places(jobs.first_located(good, delay)), out_path, os.path.join(ck, "places"), available_now)
    return counted, _sink(bad, quarantine_out, os.path.join(ck, "quarantine"), available_now)


def top_tipped_driver_from_files(spark: SparkSession, source: str, out_path: str, quarantine_out: str,
                                 checkpoint: str | None = None, size: str = "5 seconds",
                                 max_files_per_trigger: int | None = None, available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Tips per driver and window straight from raw fare files, with a quarantine.

    A fare counts by its first valid line by (file, line_no), whatever the order in which files
    arrive.  ``jobs.read_first_tips`` gives the best driver of each window.
    """
    ck = _checkpoint(spark, "top_tipped_driver_from_files", checkpoint, out_path)
    good, bad = parse_fare_lines(file_lines(spark, source, max_files_per_trigger))
    return (jobs.total_first_tips(good, F.col("file"), F.col("line_no"), size, out_path, os.path.join(ck, "top"), available_now),
            _sink(bad, quarantine_out, os.path.join(ck, "quarantine"), available_now))


def rides_with_fares_from_files(spark: SparkSession, rides_source: str, fares_source: str, out_path: str, quarantine_out: str,
                                checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                                available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery, StreamingQuery]:
    """Each ride's START line paired with its fare line, straight from raw files.

    Of either, the first valid line by (file, line_no) counts, however far apart and in whatever
    order the lines arrive; :func:`read_pairs` gives the pairs.  Invalid lines go to ``rides`` and
    ``fares`` under ``quarantine_out``.
    """
    ck = _checkpoint(spark, "rides_with_fares_from_files", checkpoint, out_path)
    rides, bad_rides = parse_ride_lines(file_lines(spark, rides_source, max_files_per_trigger))
    fares, bad_fares = parse_fare_lines(file_lines(spark, fares_source, max_files_per_trigger))
    lines = rides.filter("is_start").select("ride_id", F.struct("file", "line_no", *PAIR_RIDE_COLS[1:]).alias("ride")).unionByName(
        fares.select("ride_id", F.struct("file", "line_no", *PAIR_FARE_COLS).alias("fare")), allowMissingColumns=True)
    firsts = lines.groupBy("ride_id").agg(F.min("ride").alias("ride"), F.min("fare").alias("fare")).where("ride is not null and fare is not null")
    return (jobs._upsert(firsts, out_path, os.path.join(ck, "pairs"), available_now, ["ride_id"]),
            _sink(bad_rides, os.path.join(quarantine_out, "rides"), os.path.join(ck, "bad_rides"), available_now),
            _sink(bad_fares, os.path.join(quarantine_out, "fares"), os.path.join(ck, "bad_fares"), available_now))


def read_pairs(spark: SparkSession, table_path: str) -> DataFrame:
    """The pairs that :func:`rides_with_fares_from_files` keeps."""
    return jobs.read_upserted(spark, table_path, ["ride_id"]).select("ride_id", *[f"ride.{c}" for c in PAIR_RIDE_COLS[1:]], *[f"fare.{c}" for c in PAIR_FARE_COLS])


def ingest_actions(spark: SparkSession, source: str, valid_out: str, quarantine_out: str, checkpoint: str | None = None,
                   max_files_per_trigger: int | None = None, available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """The action log as a table of actions and a quarantine of lines that cannot be read."""
    ck = _checkpoint(spark, "ingest_actions", checkpoint, valid_out)
    good, bad = parse_action_log(stream_table(spark, source, "action_log", max_files_per_trigger))
    return (_sink(good, valid_out, os.path.join(ck, "valid"), available_now),
            _sink(bad, quarantine_out, os.path.join(ck, "quarantine"), available_now))
