"""Jobs over raw feed lines: ingestion, validation and the end-to-end taxi jobs from files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstream.operators import fares as fare_ops
from cabstream.operators import pairing, places
from cabstream.sources.actions import parse_action_log
from cabstream.sources.feeds import first_by_position, parse_fare_lines, parse_ride_lines, validation_counts
from cabstream.sources.tables import read_table


def _lines(spark, folder, feed):
    return read_table(spark, folder, "feed_lines").filter(F.col("feed") == feed).select("feed", "file", "line_no", "line")


def ride_lines(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(valid rides, quarantined lines) of the rides feed."""
    return parse_ride_lines(_lines(spark, folder, "rides").select("file", "line_no", "line"))


def fare_lines(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(valid fares, quarantined lines) of the fares feed."""
    return parse_fare_lines(_lines(spark, folder, "fares").select("file", "line_no", "line"))


def ingest_ride_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid ride lines parsed by the fixed ride layout (invalid ones are quarantined)."""
    return ride_lines(spark, folder)[0]


def ingest_fare_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid fare lines parsed by the fixed fare layout (invalid ones are quarantined)."""
    return fare_lines(spark, folder)[0]


def feed_file_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Lines read, accepted and rejected per raw file."""
    return validation_counts(read_table(spark, folder, "feed_lines")).select(
        "feed", "file", "lines", "valid", "invalid")


def ingest_action_log(spark: SparkSession, folder: str) -> DataFrame:
    """(user_id, action) rows from the action log; unreadable lines are quarantined."""
    return parse_action_log(read_table(spark, folder, "action_log"))[0]


def popular_places_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Popular places from raw ride lines: validate, keep the first line per event, count."""
    rides = ride_lines(spark, folder)[0].select("file", "line_no", "ride_id", "is_start", "event_time", places.event_cell().alias("cell"))
    # the first line of an event decides, so the area is tested after it is chosen
    events = first_by_position(rides, ["ride_id", "is_start"], ["file", "line_no"])
    return places.count_places(events.where("cell is not null"))


def top_tipped_driver_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Top-tipped driver per 5-second window from raw fare lines."""
    fares = fare_lines(spark, folder)[0].select("file", "line_no", "ride_id", "driver_id",
                                               "start_time", "tip")
    first = first_by_position(fares, ["ride_id"], ["file", "line_no"])
    return fare_ops.top_driver_per_window(fare_ops.tips_per_driver(first, "5 seconds"))


def rides_with_fares_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each ride's first valid START line paired with its first valid fare line."""
    starts = ride_lines(spark, folder)[0].filter(F.col("is_start"))
    starts = first_by_position(starts.select("file", "line_no", *pairing.PAIR_RIDE_COLS),
                               ["ride_id"], ["file", "line_no"])
    fares = first_by_position(fare_lines(spark, folder)[0].select(
        "file", "line_no", "ride_id", *pairing.PAIR_FARE_COLS), ["ride_id"], ["file", "line_no"])
    return pairing.join_starts_with_fares(starts, fares)


def ride_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Ride lines the parser rejects, with their file and line number, for repair or audit."""
    return ride_lines(spark, folder)[1]


def fare_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Fare lines the parser rejects, with their file and line number."""
    return fare_lines(spark, folder)[1]


def action_log_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Action-log lines that cannot be read as ``user_id action``."""
    return parse_action_log(read_table(spark, folder, "action_log"))[1]


def write_ingested_feed(spark: SparkSession, folder: str, feed: str, out_root: str) -> list[str]:
    """Ingest one feed's raw lines into ``out_root/valid`` and ``out_root/quarantine`` from one read."""
    from cabstream.streaming.fanout import write_labelled
    parser = parse_ride_lines if feed == "rides" else parse_fare_lines
    lines = _lines(spark, folder, feed).select("file", "line_no", "line")
    return write_labelled(lines, {"valid": lambda d: parser(d)[0], "quarantine": lambda d: parser(d)[1]},
                          out_root)
