"""Streaming jobs: each reads new Parquet files of an input table as they land and
writes a checkpointed sink, so a stopped query resumes without losing or repeating
rows.

Sinks are Parquet folders (the file sink commits each micro-batch exactly once
through its metadata log) or ``foreachBatch`` writers that write one folder per
batch once, replayed or not.  Checkpoints default to a
folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from cabstream.functions.geo import cell_id
from cabstream.operators import keyed, places, trips
from cabstream.operators.fares import tips_per_driver, top_driver_per_window
from cabstream.operators.keyed import run_mean, run_totals
from cabstream.operators.rides import RIDE_OUT, both_points_inside, event_time, taxi_status
from cabstream.operators.scan import Scan, ordered_scan, row_block
from cabstream.schemas import TABLES
from cabstream.session import checkpoint_root
from cabstream.sources.tables import stream_table
from cabstream.streaming import state as st
from cabstream.streaming.fanout import write_batch_once
from cabstream.streaming.keyed_table import Merge, add_changes, latest, read_current, totals

# What names a row of the popular places.
PLACE_KEYS = ["cell", "is_start", "window_start"]
# What names a driver's tips in a window.
TIP_KEYS = ["window_end", "driver_id"]
# Rows of one key and micro-batch that a task takes at a time, counted by their number in the feed.
STREAM_BLOCK = 1 << 16


def _checkpoint(spark: SparkSession, name: str, checkpoint: str | None, sink: str = "") -> str:
    """The given checkpoint, or one under the shared root named for the job and its sink,
    so two deployments of a job that write to different places never share state."""
    if checkpoint:
        return checkpoint
    place = sink if "://" in sink else os.path.abspath(sink)
    tag = hashlib.sha1(place.encode("utf-8")).hexdigest()[:12] if sink else "default"
    return os.path.join(checkpoint_root(spark), f"{name}-{tag}")


def _start(df: DataFrame, out_path: str, checkpoint: str, mode: str = "append",
           available_now: bool = True, fmt: str = "parquet") -> StreamingQuery:
    w = df.writeStream.format(fmt).outputMode(mode).option("checkpointLocation", checkpoint) \
        .option("path", out_path)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")
    return w.start()


def _each_batch(df: DataFrame, write, mode: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")
    return w.start()


def _upsert(df: DataFrame, out_path: str, checkpoint: str, available_now: bool, keys: list[str]) -> StreamingQuery:
    """Keep a table with the newest row of each key, which :func:`read_upserted` reads."""
    def write(batch: DataFrame, batch_id: int) -> None:
        add_changes(batch, out_path, batch_id, latest(keys))

    return _each_batch(df, write, "update", checkpoint, available_now)


def _read_sums(spark: SparkSession, table_path: str, merge: Merge) -> DataFrame | None:
    """What earlier micro-batches left in a table; None before the first one."""
    try:
        return read_current(spark, table_path, merge)
    except FileNotFoundError:
        return None


def _continued(rows: DataFrame, key: str, scan: Callable[[DataFrame], DataFrame], so_far: Callable[[DataFrame], DataFrame],
               columns: list, out_path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Append ``scan`` of all rows of a key, micro-batch by micro-batch.

    ``so_far`` sums up a scanned key in one row, which is kept in a table beside the checkpoint and
    comes before the key's rows of the next batch.  A scan sees an ordinary table, so it can
    spread the rows of a frequent key over tasks.  Results are written before that table: a batch
    that is replayed finds either the old sums or its own results.
    """
    sums = os.path.join(checkpoint, "sums")

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.withColumn("summed", F.lit(False)).persist(StorageLevel.MEMORY_AND_DISK)
        scanned = None
        try:
            if not new.count():
                return
            before = _read_sums(batch.sparkSession, sums, latest([key]))
            if before is not None:
                keys = new.select(F.col(key).alias("__key")).distinct()
                before = before.join(keys, F.col(key).eqNullSafe(F.col("__key")), "left_semi").withColumn("summed", F.lit(True))
            scanned = scan(new if before is None else new.unionByName(before, allowMissingColumns=True)).persist(StorageLevel.MEMORY_AND_DISK)
            write_batch_once(scanned.where("not summed").select(*columns), out_path, batch_id)
            add_changes(so_far(scanned), sums, batch_id, latest([key]))
        finally:
            new.unpersist()
            if scanned is not None:
                scanned.unpersist()

    return _each_batch(rows, write, "append", os.path.join(checkpoint, "query"), available_now)


def _first_lines(lines: DataFrame, write, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Pass on what counts of each key's first line by (place, number), and what an earlier one takes back.

    ``lines`` has the columns ``state.FIRST_IN``.  A line that lies before the one counted so far
    replaces it, in whatever order they arrive.
    """
    changes = lines.select(*st.FIRST_IN).groupBy("ride_id", "is_start").applyInPandasWithState(
        st.first_line_step, st.FIRST_OUT, st.FIRST_STATE, "append", GroupStateTimeout.NoTimeout)
    return _each_batch(changes, write, "append", checkpoint, available_now)


PLACE_TOTALS = totals([*PLACE_KEYS, "window_end"], ["pop_cnt"])
TIP_TOTALS = totals(["window_start", *TIP_KEYS], ["tips", "fares"])


def count_first_places(rides: DataFrame, place: Column, number: Column, out_path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Keep window counts of ride events (see :func:`read_places`), each by its first line at (place, number).

    The first line decides before the area test: if it lies outside, the event doesn't count.
    """
    lines = rides.select("ride_id", "is_start", place.alias("place"), number.alias("number"), F.unix_micros("event_time").alias("at_us"),
                         places.event_cell().cast("long").alias("who"), F.lit(1.0).alias("amount"))

    def write(batch: DataFrame, batch_id: int) -> None:
        events = batch.where("who is not null").select(F.timestamp_micros("at_us").alias("event_time"), F.col("who").cast("int").alias("cell"), "is_start", "sign")
        add_changes(places.window_counts(events, count=F.sum("sign")), out_path, batch_id, PLACE_TOTALS)

    return _first_lines(lines, write, checkpoint, available_now)


def read_places(spark: SparkSession, table_path: str, threshold: int = 20) -> DataFrame:
    """The busy cells of a table that counts each event by its first line."""
    return places.busy(read_current(spark, table_path, PLACE_TOTALS), threshold)


def total_first_tips(fares: DataFrame, place: Column, number: Column, size: str, out_path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Keep each driver's tips per window (see :func:`read_first_tips`), each fare by its first line at (place, number)."""
    lines = fares.select("ride_id", F.lit(True).alias("is_start"), place.alias("place"), number.alias("number"), F.unix_micros("start_time").alias("at_us"),
                         F.col("driver_id").alias("who"), F.col("tip").cast("double").alias("amount"))

    def write(batch: DataFrame, batch_id: int) -> None:
        tips = batch.groupBy(F.window(F.timestamp_micros("at_us"), size).alias("w"), F.col("who").alias("driver_id")).agg(
            F.sum(F.col("sign") * F.col("amount")).alias("tips"), F.sum("sign").alias("fares"))
        add_changes(tips.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "driver_id", "tips", "fares"), out_path, batch_id, TIP_TOTALS)

    return _first_lines(lines, write, checkpoint, available_now)


def read_first_tips(spark: SparkSession, table_path: str) -> DataFrame:
    """The best driver of each window, from totals that count each fare by its first line."""
    return top_driver_per_window(read_current(spark, table_path, TIP_TOTALS).where("fares > 0"))


def trip_ledger(spark: SparkSession, rides_source: str, fares_source: str, table_path: str, checkpoint: str | None = None,
                max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """One row per ride from its START, END and fare; a record that arrives later completes the row.

    ``read_upserted(spark, table_path, ["ride_id"])`` gives the ledger.
    """
    ledger = trips.trip_ledger(stream_table(spark, rides_source, "ride_events", max_files_per_trigger), stream_table(spark, fares_source, "ride_fares", max_files_per_trigger))
    return _upsert(ledger, table_path, _checkpoint(spark, "trip_ledger", checkpoint, table_path), available_now, ["ride_id"])


def taxi_status_board(spark: SparkSession, source: str, table_path: str, checkpoint: str | None = None,
                      max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep one row per taxi with its latest event; an older event that arrives late changes nothing.

    ``read_upserted(spark, table_path, ["taxi_id"])`` gives the board.
    """
    board = taxi_status(stream_table(spark, source, "ride_events", max_files_per_trigger))
    return _upsert(board, table_path, _checkpoint(spark, "taxi_status_board", checkpoint, table_path), available_now, ["taxi_id"])


def long_ride_alerts(spark: SparkSession, source: str, table_path: str, checkpoint: str | None = None, limit_seconds: int = 7200,
                     max_files_per_trigger: int | None = None, available_now: bool = True, *, delay: str = "1 minute") -> StreamingQuery:
    """Alert on rides whose END has not arrived in time, without waiting for it; a later END completes the alert.

    A timer goes by the arrival times seen, less ``delay``; rows that arrive out of order by
    more are dropped.  ``read_upserted(spark, table_path, ["ride_id"])`` gives the alerts.
    """
    rides = stream_table(spark, source, "ride_events", max_files_per_trigger).withWatermark("arrival_time", delay).select(
        "ride_id", "is_start", "taxi_id", "driver_id", "arrival_time", F.unix_micros("start_time").alias("start_us"), F.unix_micros("arrival_time").alias("arrival_us"))
    late = rides.groupBy("ride_id").applyInPandasWithState(
        st.late_end_step(int(limit_seconds) * 1000000), st.ALERT_OUT, st.ALERT_STATE, "update", GroupStateTimeout.EventTimeTimeout)
    alerts = late.select("ride_id", "taxi_id", "driver_id", *[F.timestamp_micros(f"{c}_us").alias(name) for c, name in (("start", "start_time"), ("alert", "alert_time"), ("end", "end_arrival"))])
    return _upsert(alerts, table_path, _checkpoint(spark, "long_ride_alerts", checkpoint, table_path), available_now, ["ride_id"])


def archive_rides(spark: SparkSession, source: str, out_path: str, checkpoint: str | None = None,
                  max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append every delivered ride row, unchanged, to a Parquet archive."""
    rides = stream_table(spark, source, "ride_events", max_files_per_trigger)
    return _start(rides, out_path, _checkpoint(spark, "archive_rides", checkpoint, out_path),
                  available_now=available_now)


def _distinct(rows: DataFrame, keys: list[str], delay: str | None) -> DataFrame:
    """The first row of each key.

    Without a ``delay`` all keys are remembered and no other row is dropped.  With one, keys
    are forgotten after that much arrival time, and rows that arrive even later are dropped.
    """
    if delay is None:
        return rows.dropDuplicates(keys)
    return rows.withWatermark("arrival_time", delay).dropDuplicatesWithinWatermark(keys)


def _distinct_ride_stream(spark, source, max_files, dedupe_delay):
    rides = stream_table(spark, source, "ride_events", max_files_per_trigger=max_files)
    return (rides.transform(_distinct, ["ride_id", "is_start"], dedupe_delay))


def cleanse_rides(spark: SparkSession, source: str, out_path: str, checkpoint: str | None = None,
                  max_files_per_trigger: int | None = None, dedupe_delay: str | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Cleansed ride events to a Parquet table.

    With a ``dedupe_delay``, copies are recognised only within that much arrival time,
    which bounds the state, and rows that arrive later still are dropped.
    """
    d = _distinct_ride_stream(spark, source, max_files_per_trigger, dedupe_delay)
    out = d.filter(both_points_inside()).select(*RIDE_OUT).withColumn("event_time", event_time())
    return _start(out, out_path, _checkpoint(spark, "cleanse_rides", checkpoint, out_path), available_now=available_now)


def popular_places(spark: SparkSession, source: str, out_path: str, checkpoint: str | None = None,
                   max_files_per_trigger: int | None = None, threshold: int = 20,
                   available_now: bool = True, *, delay: str | None = None) -> StreamingQuery:
    """The flagship as a stream.

    Every event counts, however late: the table keeps the counts current by upserts, and
    ``read_upserted(spark, out_path, PLACE_KEYS)`` gives each window once.  With a ``delay``,
    windows are appended once the event-time watermark (greatest event time minus ``delay``)
    passes their end; rows later than that are dropped and reported in the query progress as
    ``numRowsDroppedByWatermark``.
    """
    rides = stream_table(spark, source, "ride_events", max_files_per_trigger)
    located = rides.filter(both_points_inside()).select(
        "ride_id", "is_start", event_time().alias("event_time"),
        F.when(F.col("is_start"), cell_id("start_lon", "start_lat"))
         .otherwise(cell_id("end_lon", "end_lat")).alias("cell"))
    checkpoint = _checkpoint(spark, "popular_places", checkpoint, out_path)
    if delay is None:
        return _upsert(places.count_places(located.dropDuplicates(["ride_id", "is_start"]), threshold), out_path, checkpoint, available_now, PLACE_KEYS)
    located = located.withWatermark("event_time", delay).dropDuplicatesWithinWatermark(["ride_id", "is_start"])
    result = places.count_places(located, threshold)
    return _start(result, out_path, checkpoint, available_now=available_now)


def top_tipped_driver(spark: SparkSession, source: str, out_path: str, checkpoint: str | None = None,
                      size: str = "5 seconds", max_files_per_trigger: int | None = None,
                      available_now: bool = True, *, delay: str | None = None) -> StreamingQuery:
    """The driver with the largest tips per window of event time.

    Every fare counts, however late: the table keeps each driver's total per window current
    by upserts, and :func:`read_top_tipped_driver` picks the best.  With a ``delay``, two chained
    window aggregates append each window's best driver once, and drop fares later than that.
    """
    fares = stream_table(spark, source, "ride_fares", max_files_per_trigger)
    checkpoint = _checkpoint(spark, "top_tipped_driver", checkpoint, out_path)
    if delay is None:
        return _upsert(tips_per_driver(fares.dropDuplicates(["ride_id"]), size), out_path, checkpoint, available_now, TIP_KEYS)
    fares = fares.withWatermark("start_time", delay).dropDuplicatesWithinWatermark(["ride_id"])
    tips = fares.groupBy(F.window("start_time", size).alias("w"), "driver_id").agg(
        F.sum(F.col("tip").cast("double")).alias("tips"))
    best = tips.groupBy(F.window(F.window_time("w"), size).alias("w2")).agg(
        F.max(F.struct(F.col("tips"), (-F.col("driver_id")).alias("neg_driver"))).alias("best"))
    out = best.select(F.col("w2.end").alias("window_end"), (-F.col("best.neg_driver")).alias("driver_id"),
                      F.col("best.tips").alias("tips"))
    return _start(out, out_path, checkpoint, available_now=available_now)


def driver_event_counts(spark: SparkSession, source: str, table_path: str, checkpoint: str | None = None,
                        max_files_per_trigger: int | None = None, dedupe_delay: str | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Keep per-driver event counts current by upserts.

    Each trigger's changed counts are added to the table once; :func:`read_upserted` gives the
    latest count per driver.
    """
    d = _distinct_ride_stream(spark, source, max_files_per_trigger, dedupe_delay)
    counts = d.groupBy("driver_id").agg(F.count(F.lit(1)).alias("cnt"))
    return _upsert(counts, table_path, _checkpoint(spark, "driver_event_counts", checkpoint, table_path), available_now, ["driver_id"])


def read_upserted(spark: SparkSession, table_path: str, keys: list[str]) -> DataFrame:
    """Latest row per key of a table kept current by upserts."""
    return read_current(spark, table_path, latest(keys))


def read_top_tipped_driver(spark: SparkSession, table_path: str) -> DataFrame:
    """The best driver of each window, from the totals that :func:`top_tipped_driver` keeps."""
    return top_driver_per_window(read_upserted(spark, table_path, TIP_KEYS))


def pair_once(spark: SparkSession, rides_source: str, fares_source: str, out_path: str,
              checkpoint: str | None = None, ttl_seconds: float | None = None,
              max_files_per_trigger: int | None = None, dedupe_delay: str | None = None,
              available_now: bool = True) -> StreamingQuery:
    """The pair-once rule with per-ride state (the waiting row) in the state store.

    Rows of the output have ``kind`` 'pair', or 'expired' for waiting rows evicted
    by ``ttl_seconds`` (then ``paired_at`` is the evicted row's arrival time);
    :func:`pairs_only` keeps the pairs.  Expiry goes by the arrival-time watermark, so it
    needs a ``dedupe_delay``; rows that arrive later than that are dropped.
    """
    if ttl_seconds is not None and dedupe_delay is None:
        raise ValueError("expiry needs a dedupe_delay, the time that rows may arrive late")
    r = stream_table(spark, rides_source, "ride_events", max_files_per_trigger) \
        .transform(_distinct, ["ride_id", "is_start"], dedupe_delay) \
        .select("ride_id", "is_start", "seq", "arrival_time", F.unix_micros("arrival_time").alias("arrival_us"),
                F.lit(0).alias("side"))
    f = stream_table(spark, fares_source, "ride_fares", max_files_per_trigger) \
        .transform(_distinct, ["ride_id"], dedupe_delay) \
        .select("ride_id", F.lit(None).cast("boolean").alias("is_start"), "seq", "arrival_time",
                F.unix_micros("arrival_time").alias("arrival_us"), F.lit(1).alias("side"))
    ttl_us = None if ttl_seconds is None else int(round(ttl_seconds * 1000000))
    timeout = GroupStateTimeout.NoTimeout if ttl_us is None else GroupStateTimeout.EventTimeTimeout
    pairs = r.unionByName(f).groupBy("ride_id").applyInPandasWithState(
        st.pair_once_step(ttl_us), st.PAIR_OUT, st.PAIR_STATE, "append", timeout)
    out = pairs.select("kind", "ride_id", "is_start", "ride_seq", "fare_seq",
                       F.timestamp_micros("paired_at_us").alias("paired_at"))
    return _start(out, out_path, _checkpoint(spark, "pair_once", checkpoint, out_path), available_now=available_now)


def pairs_only(written: DataFrame) -> DataFrame:
    """The completed pairs of a :func:`pair_once` output table."""
    return written.filter(F.col("kind") == "pair").drop("kind")


PARTITION_TOTALS = totals(["feed", "source_partition"], ["rows", "pairs"])


def pairs_by_partition(spark: SparkSession, rides_source: str, fares_source: str, table_path: str, checkpoint: str | None = None,
                       max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep, per feed partition, the number of distinct rows and of those that the pair-once rule pairs.

    Rows count by their arrival time, not by when they are read, so the partitions may be read in any
    interleaving.  :func:`read_pairs_by_partition` gives the counts.
    """
    columns = ["ride_id", "seq", "source_partition", F.unix_micros("arrival_time").alias("arrival_us")]
    events = stream_table(spark, rides_source, "ride_events", max_files_per_trigger).select(*columns, F.when(F.col("is_start"), 0).otherwise(1).alias("part"))
    paid = stream_table(spark, fares_source, "ride_fares", max_files_per_trigger).select(*columns, F.lit(2).alias("part"))
    changes = events.unionByName(paid).groupBy("ride_id").applyInPandasWithState(
        st.partition_pairs_step, st.PARTITION_OUT, st.PARTITION_STATE, "append", GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        add_changes(batch.groupBy("feed", "source_partition").agg(F.sum("rows").alias("rows"), F.sum("pairs").alias("pairs")), table_path, batch_id, PARTITION_TOTALS)

    return _each_batch(changes, write, "append", _checkpoint(spark, "pairs_by_partition", checkpoint, table_path), available_now)


def read_pairs_by_partition(spark: SparkSession, table_path: str) -> DataFrame:
    """The counts that :func:`pairs_by_partition` keeps."""
    return read_current(spark, table_path, PARTITION_TOTALS)


def blocklisted_words(spark: SparkSession, source: str, out_path: str, checkpoint: str | None = None,
                      max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Data words that no earlier control word blocks; blocks never expire.

    The first block of each word is kept in a table beside the checkpoint, and joins the control
    words of each new batch.  Results are written before it, so a batch can be replayed.
    """
    words = stream_table(spark, source, "word_stream", max_files_per_trigger).select("seq", "word", "n", "channel")
    checkpoint = _checkpoint(spark, "blocklisted_words", checkpoint, out_path)
    blocks = os.path.join(checkpoint, "blocks")

    def first_blocks(rows: DataFrame) -> DataFrame:
        return rows.groupBy("word").agg(F.min("seq").alias("seq"), F.max("commit").alias("commit"))

    def write(batch: DataFrame, batch_id: int) -> None:
        known = _read_sums(batch.sparkSession, blocks, first_blocks)
        rows = batch if known is None else batch.unionByName(known.withColumn("channel", F.lit("control")), allowMissingColumns=True)
        write_batch_once(keyed.blocklisted_words(rows), out_path, batch_id)
        add_changes(batch.where("channel = 'control'").groupBy("word").agg(F.min("seq").alias("seq")), blocks, batch_id, first_blocks)

    return _each_batch(words, write, "append", os.path.join(checkpoint, "query"), available_now)


def _new_readings(rows: DataFrame) -> DataFrame:
    """Drop copies of readings from earlier batches.

    reading_id follows arrival, so an id up to that of the key's summed row has been seen.
    """
    block = F.when(F.col("summed"), F.lit(-(1 << 60))).otherwise(row_block("reading_id", STREAM_BLOCK))
    marked = ordered_scan(rows.withColumn("new", (~F.col("summed")).cast("int")), ["key"], ["new", "reading_id"], block,
                          [Scan("seen", "max", F.when(F.col("summed"), F.col("reading_id")))])
    return marked.where("summed or seen is null or reading_id > seen").drop("new", "seen")


def batched_delivery(spark: SparkSession, source: str, out_path: str, checkpoint: str | None = None,
                     threshold: int = 10, max_files_per_trigger: int | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """Groups of exactly ``threshold`` readings per key; the remainder waits for later batches."""
    new = stream_table(spark, source, "readings", max_files_per_trigger).select("key", "reading_id").withColumn("n", F.lit(1).cast("long"))

    def group(rows: DataFrame) -> DataFrame:
        fresh = _new_readings(rows).where("not summed").select("key", "reading_id", "n").distinct()
        if "held" in rows.columns:
            before = rows.where("summed")
            # what was delivered counts as one row before all others
            fresh = fresh.unionByName(before.select("key", F.explode("held").alias("reading_id"), F.lit(1).cast("long").alias("n"))).unionByName(
                before.select("key", F.lit(None).cast("long").alias("reading_id"), "n"))
        placed = ordered_scan(fresh, ["key"], ["reading_id"], row_block("reading_id", STREAM_BLOCK), [Scan("i", "sum", F.col("n"))])
        number = F.floor((F.col("i") - 1) / threshold).cast("long") + 1
        return placed.where("reading_id is not null").groupBy("key", number.alias("batch_no")).agg(
            F.sort_array(F.collect_list("reading_id")).alias("reading_ids")).withColumn("summed", F.size("reading_ids") < threshold)

    def so_far(groups: DataFrame) -> DataFrame:
        last = groups.groupBy("key").agg(F.max(F.struct("batch_no", "reading_ids", "summed")).alias("last")).select("key", "last.*")
        return last.select("key", F.element_at("reading_ids", -1).alias("reading_id"), F.when(F.col("summed"), F.col("reading_ids")).alias("held"),
                           ((F.col("batch_no") - F.col("summed").cast("long")) * threshold).alias("n"))

    return _continued(new, "key", group, so_far, ["key", "batch_no", "reading_ids"], out_path, _checkpoint(spark, "batched_delivery", checkpoint, out_path), available_now)


def sorted_clock_events(spark: SparkSession, source: str, out_path: str, checkpoint: str | None = None,
                        delay: str = "1 second", bucket: str = "1 second",
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Re-emit clock events in event-time order through SQL over a streaming view.

    Rows wait in short event-time buckets until the watermark (greatest event time
    minus ``delay``) closes them; buckets close in time order, and each batch's
    rows are written with their order inside the batch, so (batch, event_time, seq)
    is a total order.  Late rows are dropped and counted by the engine.
    """
    clock = stream_table(spark, source, "clock_events", max_files_per_trigger)
    clock.withWatermark("event_time", delay).createOrReplaceTempView("clock_stream")
    bucketed = spark.sql(f"""
        SELECT window(event_time, '{bucket}') AS bucket,
               collect_list(struct(event_time, seq)) AS rows
        FROM clock_stream GROUP BY window(event_time, '{bucket}')""")

    def emit(batch: DataFrame, batch_id: int) -> None:
        flat = batch.select(F.explode("rows").alias("r")).select("r.seq", "r.event_time")
        write_batch_once(flat.sortWithinPartitions("event_time", "seq"), out_path, batch_id)

    w = (bucketed.writeStream.outputMode("append").foreachBatch(emit)
         .option("checkpointLocation", _checkpoint(spark, "sorted_clock_events", checkpoint, out_path)))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")
    return w.start()


def publish_rides(lines: DataFrame, servers: str, topic: str, checkpoint: str) -> StreamingQuery:
    """Write (key, value) messages to a broker topic, at least once; readers keep one per key."""
    return (lines.select("key", "value").writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())


def rides_with_fares(spark: SparkSession, rides_source: str, fares_source: str, out_path: str,
                     checkpoint: str | None = None, bound: str | None = None, dedupe_delay: str | None = None,
                     max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Stream-stream inner join of START events with fares on ride_id.

    Pairs are made however far apart they arrive, which keeps unmatched rows in state.  A
    ``bound`` together with a ``dedupe_delay`` limits that: rows pair only if they arrive
    within ``bound`` of each other.
    """
    from cabstream.operators.pairing import PAIR_FARE_COLS, PAIR_RIDE_COLS
    r = stream_table(spark, rides_source, "ride_events", max_files_per_trigger).filter(F.col("is_start")) \
        .transform(_distinct, ["ride_id"], dedupe_delay) \
        .select(*PAIR_RIDE_COLS, F.col("arrival_time").alias("r_arrival")).alias("r")
    f = stream_table(spark, fares_source, "ride_fares", max_files_per_trigger) \
        .transform(_distinct, ["ride_id"], dedupe_delay) \
        .select(F.col("ride_id").alias("f_ride_id"), *PAIR_FARE_COLS,
                F.col("arrival_time").alias("f_arrival")).alias("f")
    cond = F.col("ride_id") == F.col("f_ride_id")
    if bound is not None:
        cond = cond & F.expr(f"f_arrival BETWEEN r_arrival - INTERVAL {bound} AND r_arrival + INTERVAL {bound}")
    out = r.join(f, cond, "inner").select(*PAIR_RIDE_COLS, *PAIR_FARE_COLS)
    return _start(out, out_path, _checkpoint(spark, "rides_with_fares", checkpoint, out_path), available_now=available_now)


def running_driver_counts(spark: SparkSession, source: str, out_path: str, checkpoint: str | None = None,
                          dedupe_delay: str | None = None, max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """After every distinct ride event, its driver's count so far, continued from one micro-batch to the next."""
    d = _distinct_ride_stream(spark, source, max_files_per_trigger, dedupe_delay) \
        .select("ride_id", "is_start", "seq", "driver_id", F.lit(1).cast("long").alias("n"))

    def count(rows: DataFrame) -> DataFrame:
        return ordered_scan(rows, ["driver_id"], ["seq"], row_block("seq", STREAM_BLOCK), [Scan("cnt", "sum", F.col("n"))])

    def so_far(counted: DataFrame) -> DataFrame:
        return counted.groupBy("driver_id").agg(F.max("cnt").alias("n")).withColumn("seq", F.lit(-1).cast("long"))

    return _continued(d, "driver_id", count, so_far, ["ride_id", "is_start", "seq", "driver_id", "cnt"], out_path,
                      _checkpoint(spark, "running_driver_counts", checkpoint, out_path), available_now)


def action_pattern_matches(spark: SparkSession, source: str, rules_path: str, out_path: str,
                           checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Action-log lines to pattern matches: per-user state keeps the last action; the
    versioned rule table in ``rules_path`` is read again for every micro-batch, so a new rule
    replaces the old one for actions at or after its ``valid_from``."""
    from cabstream.operators.patterns import rule_intervals
    from cabstream.sources.actions import parse_action_log
    log = stream_table(spark, source, "action_log", max_files_per_trigger)
    actions, _bad = parse_action_log(log)
    with_prev = actions.groupBy("user_id").applyInPandasWithState(
        st.previous_action_step, st.PREV_OUT, st.PREV_STATE, "append", GroupStateTimeout.NoTimeout)

    def match(batch: DataFrame, batch_id: int) -> None:
        intervals = rule_intervals(batch.sparkSession.read.schema(TABLES["action_rules"]).parquet(rules_path))
        cond = ((batch["prev_action"] == intervals["first_action"]) & (batch["action"] == intervals["second_action"])
                & (batch["logged_at"] >= intervals["valid_from"])
                & (intervals["valid_to"].isNull() | (batch["logged_at"] < intervals["valid_to"])))
        write_batch_once(batch.filter(F.col("prev_action").isNotNull()).join(intervals, cond).select(
            "seq", "user_id", "rule_id", "first_action", "second_action"), out_path, batch_id)

    return _each_batch(with_prev, match, "append", _checkpoint(spark, "action_pattern_matches", checkpoint, out_path), available_now)


def driver_profile_lookup(spark: SparkSession, source: str, store_path: str, out_path: str,
                          field: str = "status", checkpoint: str | None = None, dedupe_delay: str | None = None,
                          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """START events joined (left) to the key-value snapshot of driver profiles in ``store_path``, read again for every micro-batch."""
    from cabstream.operators.keyed import lookup_field
    starts = stream_table(spark, source, "ride_events", max_files_per_trigger).filter(F.col("is_start")) \
        .transform(_distinct, ["ride_id"], dedupe_delay) \
        .select("ride_id", "driver_id")
    key = F.concat(F.lit("driver:"), F.col("driver_id").cast("string"))

    def look_up(batch: DataFrame, batch_id: int) -> None:
        store = batch.sparkSession.read.schema(TABLES["lookup_store"]).parquet(store_path)
        write_batch_once(lookup_field(batch, store, key, field, "status").select("ride_id", "driver_id", "status"), out_path, batch_id)

    return _each_batch(starts, look_up, "append", _checkpoint(spark, "driver_profile_lookup", checkpoint, out_path), available_now)


def moving_average(spark: SparkSession, source: str, out_path: str, checkpoint: str | None = None,
                   max_files_per_trigger: int | None = None,
                   available_now: bool = True) -> StreamingQuery:
    """Per key, the mean of the last two values after each reading, continued from one micro-batch to the next."""
    new = stream_table(spark, source, "readings", max_files_per_trigger) \
        .filter(F.col("value").isNotNull()).select("reading_id", "key", "value", F.lit(1).cast("long").alias("n"))

    def smooth(rows: DataFrame) -> DataFrame:
        placed = ordered_scan(_new_readings(rows), ["key"], ["reading_id"], row_block("reading_id", STREAM_BLOCK),
                              [Scan("i", "sum", F.col("n")), Scan("before", "lag", F.col("value"))], copies_of=["reading_id"])
        return placed.withColumn("moving_avg", F.when(F.col("i") <= 2, F.lit(0.0)).otherwise((F.col("before") + F.col("value")) / 2))

    def so_far(smoothed: DataFrame) -> DataFrame:
        return smoothed.groupBy("key").agg(F.max(F.struct("reading_id", "value", F.col("i").alias("n"))).alias("last")).select("key", "last.*")

    return _continued(new, "key", smooth, so_far, ["reading_id", "key", "value", "moving_avg"], out_path,
                      _checkpoint(spark, "moving_average", checkpoint, out_path), available_now)


def expiring_average(spark: SparkSession, source: str, out_path: str, checkpoint: str | None = None,
                     ttl_seconds: float = 1.0, max_files_per_trigger: int | None = None, available_now: bool = True, *,
                     delay: str = "1 minute") -> StreamingQuery:
    """Running mean per key, in order of event time, that restarts after ``ttl_seconds`` without a reading.

    Readings wait, second by second, until the watermark (greatest event time less ``delay``)
    has passed them, so that one that arrives late still takes its place.  Those that are later
    than ``delay`` are dropped and reported in the query progress.
    """
    rows = stream_table(spark, source, "readings", max_files_per_trigger).where("amount is not null").withWatermark("event_time", delay)
    # a set, since copies of a reading are equal
    seconds = rows.groupBy("key", F.window("event_time", "1 second")).agg(F.collect_set(F.struct("reading_id", "event_time", "amount")).alias("rows"))
    ordered = seconds.select("key", F.explode("rows").alias("r")).select(
        "key", "r.reading_id", "r.event_time", F.col("r.amount").cast("decimal(38,0)").alias("amount"), F.lit(1).cast("long").alias("n"))

    def average(rows: DataFrame) -> DataFrame:
        return run_totals(rows, ttl_seconds, block_micros=1000000).withColumn("running_avg", run_mean())

    def so_far(averaged: DataFrame) -> DataFrame:
        last = F.max(F.struct("event_time", "reading_id", F.col("run_total").alias("amount"), F.col("run_n").alias("n")))
        return averaged.groupBy("key").agg(last.alias("last")).select("key", "last.*")

    return _continued(ordered, "key", average, so_far, ["reading_id", "key", "event_time", F.col("amount").cast("long").alias("amount"), "running_avg"],
                      out_path, _checkpoint(spark, "expiring_average", checkpoint, out_path), available_now)


def topic_word_counts(messages: DataFrame, table_path: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Counts of valid words-topic messages per name, upserted per trigger (see :func:`read_upserted`)."""
    from cabstream.sources.topics import word_counts, word_rows
    counts = word_counts(word_rows(messages))
    return _upsert(counts, table_path, checkpoint, available_now, ["name"])


def kafka_popular_places(spark: SparkSession, servers: str, topic: str, out_path: str, checkpoint: str,
                         delay: str | None = None, **kafka_options) -> StreamingQuery:
    """Popular places from ride lines on a broker topic.

    Messages that are null, not UTF-8 or not a valid ride line are skipped and
    counted as observed metrics of the same query (``rides_topic`` in the query
    progress: ``messages`` and ``skipped``).
    """
    from cabstream.sources.topics import read_topic
    msgs = read_topic(spark, servers, topic, **kafka_options)
    return popular_places_from_messages(msgs, out_path, checkpoint, delay, available_now=False)


def popular_places_from_messages(messages: DataFrame, out_path: str, checkpoint: str,
                                 delay: str | None = None, topic: str | None = None,
                                 available_now: bool = True) -> StreamingQuery:
    """Popular places from a stream of broker-shaped records (partition, offset, value).

    Each event counts by its first message, and :func:`read_places` gives the busy cells.  With
    a ``delay``, finished windows are appended to ``out_path`` instead, and an event counts by the
    message that arrives first.
    With ``topic`` only that topic's records are used (for captured multi-topic
    streams).  Skipped records are counted as observed metrics ``rides_topic``.
    """
    from cabstream.functions.text import computed_once
    from cabstream.sources.feeds import ride_fields, ride_split
    msgs = messages if topic is None else messages.filter(F.col("topic") == topic)
    raw = F.col("value").cast("string")
    decoded = msgs.select("partition", "offset",
                          F.when(F.col("value").isNotNull() & F.is_valid_utf8(raw), raw).alias("line"))
    tagged = computed_once(decoded, "__f", ride_split(F.col("line")))
    valid, cols = ride_fields(F.col("__f"))
    observed = tagged.observe("rides_topic", F.count(F.lit(1)).alias("messages"),
                              F.count_if(~valid).alias("skipped"))
    rides = observed.filter(valid).select("partition", "offset", *[c.alias(n) for n, c in cols.items()])
    if delay is None:
        return count_first_places(rides, F.lpad(F.col("partition").cast("string"), 10, "0"), F.col("offset"), out_path, checkpoint, available_now)
    return _start(places.count_places(first_located(rides, delay)), out_path, checkpoint, available_now=available_now)


def first_located(rides: DataFrame, delay: str) -> DataFrame:
    """Each event's cell by the line that arrives first; events whose line lies outside the area go after that choice."""
    located = rides.select("ride_id", "is_start", "event_time", places.event_cell().alias("cell"))
    return located.withWatermark("event_time", delay).dropDuplicatesWithinWatermark(["ride_id", "is_start"]).where("cell is not null")


def watermarked_ride_windows(spark: SparkSession, source: str, out_path: str, checkpoint: str | None = None,
                             delay: str = "60 seconds", size: str = "1 hour", max_files_per_trigger: int | None = None,
                             available_now: bool = True, finished_only: bool = True) -> StreamingQuery:
    """Distinct ride events per tumbling window under an event-time watermark.

    Windows are appended once the watermark (greatest event time minus ``delay``)
    passes their end; rows arriving for closed windows are dropped and counted by
    the engine (``numRowsDroppedByWatermark`` in the query progress).  Unless ``finished_only``,
    a table for :func:`read_upserted` shows open windows too.
    """
    rides = stream_table(spark, source, "ride_events", max_files_per_trigger)
    ev = rides.select("ride_id", "is_start", event_time().alias("event_time")) \
        .withWatermark("event_time", delay).dropDuplicatesWithinWatermark(["ride_id", "is_start"])
    counts = ev.groupBy(F.window("event_time", size).alias("w")).agg(F.count(F.lit(1)).alias("events"))
    out = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "events")
    checkpoint = _checkpoint(spark, "watermarked_ride_windows", checkpoint, out_path)
    if not finished_only:
        return _upsert(out, out_path, checkpoint, available_now, ["window_start", "window_end"])
    return _start(out, out_path, checkpoint, available_now=available_now)


def dropped_by_watermark(query: StreamingQuery) -> int:
    """Rows the query's stateful operators dropped as late, summed over its progress reports."""
    total = 0
    for progress in query.recentProgress:
        for op in progress.stateOperators:
            total += int(op.numRowsDroppedByWatermark or 0)
    return total


def register_ride_stream_view(spark: SparkSession, source: str, delay: str,
                              max_files_per_trigger: int | None = None, name: str = "taxi_rides") -> DataFrame:
    """Register new ride events as the streaming SQL view ``taxi_rides``.

    Ten columns (start and end times replaced by ``event_time``), copies removed,
    ``event_time`` watermarked by ``delay`` so SQL windows over the view can close.
    """
    rides = stream_table(spark, source, "ride_events", max_files_per_trigger)
    view = rides.select("ride_id", "taxi_id", "driver_id", "is_start", "start_lon", "start_lat", "end_lon",
                        "end_lat", "passenger_cnt", event_time().alias("event_time")) \
        .withWatermark("event_time", delay).dropDuplicatesWithinWatermark(["ride_id", "is_start"])
    view.createOrReplaceTempView(name)
    return view


def register_fare_stream_view(spark: SparkSession, source: str, delay: str,
                              max_files_per_trigger: int | None = None, name: str = "taxi_fares") -> DataFrame:
    """Register new fares as the streaming SQL view ``taxi_fares`` with a watermarked ``event_time``."""
    fares = stream_table(spark, source, "ride_fares", max_files_per_trigger)
    view = fares.select("ride_id", "taxi_id", "driver_id", "payment_type", "tip", "tolls", "total_fare",
                        F.col("start_time").alias("event_time")) \
        .withWatermark("event_time", delay).dropDuplicatesWithinWatermark(["ride_id"])
    view.createOrReplaceTempView(name)
    return view


def popular_places_sql(spark: SparkSession, source: str, out_path: str, checkpoint: str | None = None,
                       threshold: int = 20, max_files_per_trigger: int | None = None,
                       available_now: bool = True, *, delay: str) -> StreamingQuery:
    """The popular-places SQL statement over the streaming ``taxi_rides`` view, appended as windows close."""
    from cabstream.functions.geo import register_sql_functions
    register_sql_functions(spark)
    register_ride_stream_view(spark, source, delay, max_files_per_trigger)
    result = spark.sql(places.POPULAR_PLACES_SQL.format(size="15 minutes", slide="5 minutes",
                                                        threshold=int(threshold)))
    return _start(result, out_path, _checkpoint(spark, "popular_places_sql", checkpoint, out_path), available_now=available_now)


def cleansed_ride_messages(rides: DataFrame, dedupe_delay: str | None = None) -> DataFrame:
    """Cleansed ride events of a ride stream as (key, value) broker messages.

    The key (``ride_id,START|END``) is stable, so readers keep one message per key
    even though the broker sink delivers at least once.
    """
    from cabstream.operators import export
    d = rides.transform(_distinct, ["ride_id", "is_start"], dedupe_delay)
    return d.filter(both_points_inside()).select(
        export.ride_message_key().alias("key"), F.encode(export.ride_line("display"), "UTF-8").alias("value"))


def cleansed_rides_to_topic(spark: SparkSession, source: str, servers: str, topic: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Cleanse new ride events and publish them as text lines to a broker topic."""
    rides = stream_table(spark, source, "ride_events", max_files_per_trigger)
    return publish_rides(cleansed_ride_messages(rides), servers, topic, checkpoint)


def register_words_view(messages: DataFrame, name: str = "words") -> DataFrame:
    """Register valid ``id,name`` records of the words topic (batch or stream) as the SQL view ``words``."""
    from cabstream.sources.topics import word_rows
    rows = word_rows(messages)
    rows.createOrReplaceTempView(name)
    return rows


def topic_text_values(spark: SparkSession, servers: str, topic: str, out_path: str, checkpoint: str,
                      **kafka_options) -> StreamingQuery:
    """Decode a topic's values as UTF-8 text (null values pass through) into a Parquet table."""
    from cabstream.sources.topics import read_topic, text_values
    msgs = read_topic(spark, servers, topic, **kafka_options)
    return _start(text_values(msgs), out_path, checkpoint, available_now=False)
