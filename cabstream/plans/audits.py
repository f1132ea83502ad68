"""Lateness audits, clock ordering and watermarked windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstream.operators import audit, clock
from cabstream.operators.rides import event_time
from cabstream.session import new_table_path
from cabstream.sources.tables import read_table, table_path
from cabstream.streaming import jobs


def _clock(spark, folder):
    return read_table(spark, folder, "clock_events")


def audit_bounded_lateness(spark: SparkSession, folder: str, bound_seconds: float = 3.5) -> DataFrame:
    """Every clock event with its watermark (greatest earlier event time in its partition - bound) and late flag."""
    return audit.bounded_lateness(_clock(spark, folder), bound_seconds)


def audit_ascending_order(spark: SparkSession, folder: str) -> DataFrame:
    """Every clock event with its watermark (greatest earlier event time in its partition - 1 ms) and late flag."""
    return audit.ascending_lateness(_clock(spark, folder))


def audit_marker_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Every clock event with its watermark (greatest event time of earlier marker rows) and late flag."""
    return audit.marker_lateness(_clock(spark, folder))


def audit_declared_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Every clock event with its watermark (greatest one declared by earlier marker rows) and late flag."""
    return audit.declared_lateness(_clock(spark, folder))


def audit_arrival_lag(spark: SparkSession, folder: str, lag_seconds: float = 5.0) -> DataFrame:
    """Every clock event with its watermark (its arrival time minus ``lag_seconds``) and late flag."""
    return audit.arrival_lag_lateness(_clock(spark, folder), lag_seconds)


def ride_lateness_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct ride event with its watermark under a 60-second disorder bound and late flag."""
    ev = read_table(spark, folder, "ride_events").select(
        "ride_id", "is_start", "start_time", "end_time", "source_partition", "seq")
    return audit.ride_event_lateness(ev.withColumn("event_time", event_time()))


def feed_lateness_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and partition: rows, rows late under a 60-second bound, and their largest lag."""
    rides = read_table(spark, folder, "ride_events").select(
        F.lit("rides").alias("feed"), "ride_id", "is_start", "source_partition", "seq",
        event_time().alias("event_time"))
    fares = read_table(spark, folder, "ride_fares").select(
        F.lit("fares").alias("feed"), "ride_id", F.lit(None).cast("boolean").alias("is_start"),
        "source_partition", "seq", F.col("start_time").alias("event_time"))
    # copies are exact, so (ride_id, is_start) identifies an event within its feed
    return audit.lateness_summary(rides.unionByName(fares), copies_of=["ride_id", "is_start"])


def sorted_clock_events(spark: SparkSession, folder: str) -> DataFrame:
    """Clock events in ascending event time after dropping rows late by more than one second.

    The ordering is stated in SQL over a registered ``clock_events`` view.
    """
    ordered, _dropped = clock.sorted_events(_clock(spark, folder))
    ordered.createOrReplaceTempView("clock_events_kept")
    return spark.sql("SELECT seq, event_time, pos FROM clock_events_kept ORDER BY pos")


def subsecond_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Each clock event with its millisecond part as a timestamp after the epoch."""
    return clock.subsecond_offsets(_clock(spark, folder))


def watermarked_ride_windows(spark: SparkSession, folder: str, delay: str = "60 seconds", size: str = "1 hour") -> DataFrame:
    """Hourly counts of distinct ride events from a stream with a 60-second watermark.

    ``dropped`` is the engine's own count, over the whole run, of events that came after the
    watermark had passed.  Windows still open at the end are given as they stand.
    """
    table = new_table_path(spark)
    query = jobs.watermarked_ride_windows(spark, table_path(folder, "ride_events") + "*", table, new_table_path(spark), delay=delay, size=size, finished_only=False)
    query.awaitTermination()
    return jobs.read_upserted(spark, table, ["window_start", "window_end"]).withColumn("dropped", F.lit(jobs.dropped_by_watermark(query)).cast("long"))
