"""Writing rides and fares back out as text lines or broker messages, and the raw archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstream.operators import export
from cabstream.operators.fares import distinct_fares
from cabstream.operators.rides import cleanse, distinct_events
from cabstream.schemas import TABLES
from cabstream.session import new_table_path
from cabstream.sources.tables import read_table, table_path
from cabstream.streaming.jobs import archive_rides


def export_ride_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ride events as display-layout text lines."""
    ev = distinct_events(read_table(spark, folder, "ride_events"))
    return ev.select("ride_id", "is_start", export.ride_line("display").alias("line"))


def export_enriched_ride_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed ride events as text lines followed by both grid cells."""
    ev = cleanse(read_table(spark, folder, "ride_events"))
    return ev.select("ride_id", "is_start", export.enriched_ride_line().alias("line"))


def export_fare_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct fares as text lines in their input layout."""
    f = distinct_fares(read_table(spark, folder, "ride_fares"))
    return f.select("ride_id", export.fare_line().alias("line"))


def write_line_files(lines: DataFrame, out_path: str) -> None:
    """Write a job's ``line`` column as gzip-compressed text files under ``out_path``."""
    export.write_lines(lines, out_path)


def cleansed_rides_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed ride events as broker messages: stable key ``ride_id,TAG`` and the text line."""
    ev = cleanse(read_table(spark, folder, "ride_events"))
    return ev.select(export.ride_message_key().alias("key"),
                     F.encode(export.ride_line("display"), "UTF-8").alias("value"))


def ride_archive_restartable(spark: SparkSession, folder: str) -> DataFrame:
    """The ride feed archived through a checkpointed stream: every delivered row once, copies included.

    The stream is stopped after its first files and resumes from its checkpoint, where it
    takes up the rest and repeats nothing.
    """
    # as a pattern, since a stream reads a table that is one file only that way
    source, archive, checkpoint = table_path(folder, "ride_events") + "*", new_table_path(spark), new_table_path(spark)
    query = archive_rides(spark, source, archive, checkpoint, max_files_per_trigger=1)
    while query.isActive and not query.recentProgress:
        query.awaitTermination(0.1)
    query.stop()
    archive_rides(spark, source, archive, checkpoint).awaitTermination()
    return spark.read.schema(TABLES["ride_events"]).parquet(archive)
