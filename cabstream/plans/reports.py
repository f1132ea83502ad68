"""Reports for dispatch, audit and finance over the ride, fare and action tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstream.operators import fleet, pairing, patterns, places, predict, rides, trips, zones
from cabstream.operators.patterns import with_previous_action
from cabstream.sources.actions import parse_action_log
from cabstream.sources.tables import read_table


def _both(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "ride_events"), read_table(spark, folder, "ride_fares")


def trip_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """One row per ride from its START, END and fare, showing which are missing."""
    return trips.trip_ledger(*_both(spark, folder))


def long_ride_alerts(spark: SparkSession, folder: str, limit_seconds: int = 7200) -> DataFrame:
    """Rides whose END had not arrived two hours after pickup."""
    return trips.long_ride_alerts(read_table(spark, folder, "ride_events"), limit_seconds)


def driver_shifts(spark: SparkSession, folder: str, gap_seconds: int = 1800) -> DataFrame:
    """Each driver's rides joined into shifts between pauses of half an hour, with takings and tips."""
    return trips.driver_shifts(*_both(spark, folder), gap_seconds)


def route_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Rides, mean minutes and mean fare from each pickup cell to each drop-off cell."""
    return trips.route_flows(*_both(spark, folder))


def busy_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbouring busy cells of the popular places merged into zones."""
    return zones.busy_zones(places.popular_places(read_table(spark, folder, "ride_events")))


def popular_places_stream_60s(spark: SparkSession, folder: str) -> DataFrame:
    """Popular places under a 60-second watermark, with the events that each window lost as late."""
    return zones.places_under_watermark(read_table(spark, folder, "ride_events"), bound_seconds=60)


def ride_fare_pairs_by_feed_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed partition, distinct rows and how many of them the pair-once rule pairs."""
    return pairing.pairs_by_partition(*_both(spark, folder))


def daily_revenue_report(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per UTC day and payment type, with totals (null) per day, per type and overall."""
    fares = read_table(spark, folder, "ride_fares").select("ride_id", "start_time", "payment_type", "total_fare", "tip", "tolls").distinct()
    day = F.date_from_unix_date(F.floor(F.unix_micros("start_time") / 86400000000).cast("int"))
    sums = [F.sum(F.col(c).cast("double")).alias(name) for c, name in (("total_fare", "revenue"), ("tip", "tips"), ("tolls", "tolls"))]
    daily = fares.groupBy(day.alias("day"), F.upper(F.trim("payment_type")).alias("payment")).agg(F.count("*").alias("fares"), *sums)
    return daily.cube("day", "payment").agg(*[F.sum(c).alias(c) for c in ("fares", "revenue", "tips", "tolls")])


def action_step_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often, and for how many users, one action directly follows another."""
    actions, _ = parse_action_log(read_table(spark, folder, "action_log"))
    steps = with_previous_action(actions).where("__i > 1").groupBy(F.col("prev_action").alias("first_action"), F.col("action").alias("second_action"), "user_id").count()
    return steps.groupBy("first_action", "second_action").agg(F.sum("count").alias("steps"), F.count("*").alias("users"))


def taxi_status_board(spark: SparkSession, folder: str) -> DataFrame:
    """Where each taxi was last seen, who drives it and whether it carries passengers."""
    return rides.taxi_status(read_table(spark, folder, "ride_events"))


def fleet_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour, how many taxis work, how busy they are and how many rides run at once."""
    return fleet.fleet_utilisation(read_table(spark, folder, "ride_events"))


def nearest_free_taxis(spark: SparkSession, folder: str, idle_seconds: int = 1800) -> DataFrame:
    """For every pickup, the free taxi that stood nearest at that moment."""
    return fleet.nearest_free_taxis(read_table(spark, folder, "ride_events"), idle_seconds)


def shared_ride_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of rides that one taxi could have served together, the smallest detours first."""
    return fleet.shared_ride_pairs(read_table(spark, folder, "ride_events"))


def booking_funnel(spark: SparkSession, folder: str, path: tuple[str, ...] = ("login", "view", "book", "pay"), limit_seconds: int = 86400) -> DataFrame:
    """Per day, how many users get from a login to each step of a paid booking."""
    return patterns.booking_funnel(parse_action_log(read_table(spark, folder, "action_log"))[0], path, limit_seconds)


def overlong_rides(spark: SparkSession, folder: str, factor: float = 3.0) -> DataFrame:
    """Finished rides of the past weeks that took far longer than such a trip usually takes."""
    return predict.overlong_rides(read_table(spark, folder, "ride_history"), factor)
