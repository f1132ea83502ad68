"""Taxi jobs over the typed ride and fare tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabstream.operators import fares as fare_ops
from cabstream.operators import places, rides as ride_ops
from cabstream.sources.tables import read_table


def _rides(spark, folder):
    return read_table(spark, folder, "ride_events")


def _fares(spark, folder):
    return read_table(spark, folder, "ride_fares")


def popular_places(spark: SparkSession, folder: str) -> DataFrame:
    """Busy cells: in-area ride events per cell, direction and 15-minute window sliding by 5."""
    return places.popular_places(_rides(spark, folder))


def popular_places_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Popular places answered by one SQL query over the registered ``taxi_rides`` view."""
    return places.popular_places_sql(spark, ride_ops.rides_view(_rides(spark, folder)))


def top_pickup_cells_per_hour(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The ``n`` busiest pickup cells per hour, for dispatch planning."""
    return places.top_pickup_cells(_rides(spark, folder), n)


def cleanse_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ride events with both points inside the area."""
    return ride_ops.cleanse(_rides(spark, folder))


def enrich_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed ride events with pickup and drop-off cells."""
    return ride_ops.enrich(_rides(spark, folder))


def geofence_grid_points(spark: SparkSession, folder: str) -> DataFrame:
    """Inside flags and cells of every distinct event's two points."""
    return ride_ops.geofence_points(_rides(spark, folder))


def cell_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Centres of every cell that cleansed rides touch."""
    return ride_ops.touched_cells(_rides(spark, folder))


def ordered_ride_events(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ride events with their position in event-time order."""
    return ride_ops.ordered_events(_rides(spark, folder))


def rides_view(spark: SparkSession, folder: str) -> DataFrame:
    """The ten-column ride view, registered as ``taxi_rides``."""
    view = ride_ops.rides_view(_rides(spark, folder))
    view.createOrReplaceTempView("taxi_rides")
    return spark.table("taxi_rides")


def fares_view(spark: SparkSession, folder: str) -> DataFrame:
    """The eight-column fare view, registered as ``taxi_fares``."""
    view = fare_ops.fares_view(_fares(spark, folder))
    view.createOrReplaceTempView("taxi_fares")
    return spark.table("taxi_fares")


def ride_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Whole minutes of each good finished ride in the area, with its pickup cell."""
    kept, _rejects = ride_ops.ride_durations(_rides(spark, folder))
    return kept


def ride_duration_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Finished rides per 5-minute duration bin."""
    kept, _rejects = ride_ops.ride_durations(_rides(spark, folder))
    return ride_ops.duration_histogram(kept, 5)


def longest_ride_by_cell(spark: SparkSession, folder: str) -> DataFrame:
    """Per pickup cell, the longest finished ride and its row."""
    _maxima, rows = ride_ops.longest_ride_by_cell(_rides(spark, folder))
    return rows


def running_max_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Per finished ride, the running maximum duration in its pickup cell by seq."""
    return ride_ops.running_max_duration(_rides(spark, folder))


def running_driver_counts(spark: SparkSession, folder: str) -> DataFrame:
    """After each ride event, its driver's event count so far in arrival order."""
    return ride_ops.running_driver_counts(_rides(spark, folder))


def driver_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ride events per driver."""
    return ride_ops.driver_event_counts(_rides(spark, folder))


def top_tipped_driver(spark: SparkSession, folder: str) -> DataFrame:
    """Per 5-second window of event time, the driver with the largest tip total."""
    return fare_ops.top_tipped_driver(_fares(spark, folder), "5 seconds")


def hourly_top_tipped_driver(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of event time, the driver with the largest tip total."""
    return fare_ops.top_tipped_driver(_fares(spark, folder), "1 hour")


def tips_per_driver_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Tip totals and fare counts per driver and hour."""
    f = fare_ops.distinct_fares(_fares(spark, folder).select("ride_id", "driver_id", "start_time", "tip"))
    return fare_ops.tips_per_driver(f, "1 hour")


def ride_duration_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Finished in-area rides that end before they start: the rejects of the duration jobs."""
    _kept, rejects = ride_ops.ride_durations(_rides(spark, folder))
    return rejects


def max_duration_by_cell(spark: SparkSession, folder: str) -> DataFrame:
    """Per pickup cell, the longest finished ride in minutes (the max form of the ride-max job)."""
    maxima, _rows = ride_ops.longest_ride_by_cell(_rides(spark, folder))
    return maxima


def write_ride_max_outputs(spark: SparkSession, folder: str, out_root: str) -> list[str]:
    """The ride-max job's labelled outputs from one read of the finished rides:
    ``max_minutes`` per cell, ``longest_ride`` rows, and ``rejects`` (rides ending
    before they start)."""
    from pyspark.sql import functions as F

    from cabstream.streaming.fanout import write_labelled
    finished = ride_ops.finished_rides(_rides(spark, folder))
    return write_labelled(finished, {
        "max_minutes": lambda d: ride_ops.longest_ride_by_cell(d, prepared=True)[0],
        "longest_ride": lambda d: ride_ops.longest_ride_by_cell(d, prepared=True)[1],
        "rejects": lambda d: d.filter(F.col("bad")).select(*ride_ops.RIDE_OUT, "seq"),
    }, out_root)
