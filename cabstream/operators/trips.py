"""Whole trips: one row per ride, late ends, drivers' shifts and travel between cells.

Copies in the feeds are exact, so an aggregate over a ride's rows needs no separate
de-duplication: the greatest of equal rows is any of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstream.functions.geo import cell_id
from cabstream.operators.rides import both_points_inside
from cabstream.operators.scan import Scan, ordered_scan, time_block

WHO = ["taxi_id", "driver_id", "start_time"]
PLACE = ["start_lon", "start_lat", "end_lon", "end_lat", "passenger_cnt"]
PAID = ["payment_type", "tip", "tolls", "total_fare"]
# A driver's rides are joined within blocks of this many microseconds before they meet in one task.
SHIFT_BLOCK = 3600 * 1000000


def trip_ledger(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """One row per ride of either table, from its START, its END and its fare.

    ``has_start``, ``has_end`` and ``has_fare`` tell which records exist.  The END decides
    before the START, and the START before the fare.  Both tables meet in one shuffle on
    ride_id.
    """
    event = F.struct(*WHO, *PLACE, "end_time")
    fare = F.struct(*WHO, *PAID)
    records = (rides.select("ride_id", F.when(F.col("is_start"), event).alias("started"), F.when(~F.col("is_start"), event).alias("ended"))
               .unionByName(fares.select("ride_id", fare.alias("fare")), allowMissingColumns=True))
    trips = records.groupBy("ride_id").agg(*[F.max(c).alias(c) for c in ("started", "ended", "fare")]).withColumn("ride", F.coalesce("ended", "started"))
    return trips.select(
        "ride_id", *[F.col(c).isNotNull().alias(name) for c, name in (("started", "has_start"), ("ended", "has_end"), ("fare", "has_fare"))],
        *[F.coalesce(f"ride.{c}", f"fare.{c}").alias(c) for c in WHO], "ended.end_time",
        *[f"ride.{c}" for c in PLACE], *[f"fare.{c}" for c in PAID])


def long_ride_alerts(rides: DataFrame, limit_seconds: int = 7200) -> DataFrame:
    """Started rides whose END had not arrived ``limit_seconds`` after pickup.

    A ride is checked at that time, or when its START arrives if that is later.
    ``end_arrival`` is when the END came after all; null if it never did.
    """
    start = F.struct(*WHO, "arrival_time")
    due = F.timestamp_micros(F.unix_micros("start.start_time") + F.lit(int(limit_seconds) * 1000000))
    return (rides.groupBy("ride_id")
            .agg(F.max(F.when(F.col("is_start"), start)).alias("start"), F.min(F.when(~F.col("is_start"), F.col("arrival_time"))).alias("end_arrival"))
            .where("start is not null")
            .select("ride_id", *[f"start.{c}" for c in WHO], F.greatest(due, "start.arrival_time").alias("alert_time"), "end_arrival")
            .where("end_arrival is null or end_arrival > alert_time"))


def _finished(rides: DataFrame) -> DataFrame:
    return rides.where(~F.col("is_start") & (F.col("end_time") >= F.col("start_time")))


def _joined(work: DataFrame, keys: list[str], order: list[str], gap_seconds: int) -> DataFrame:
    """Stretches of work with less than ``gap_seconds`` between them as one, within each group of ``keys``."""
    seen = ordered_scan(work, keys, order, None, [Scan("busy_until", "max", F.col("end_time"), inclusive=False)])
    pause = F.unix_micros("start_time") - F.unix_micros("busy_until")
    opens = F.coalesce(pause >= int(gap_seconds) * 1000000, F.lit(True)).cast("long")
    shifts = ordered_scan(seen, keys, order, None, [Scan("shift", "sum", opens)])
    return shifts.groupBy(*keys, "shift").agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"), *[F.sum(c).alias(c) for c in ("rides", "fare", "tip")]).drop("shift")


def driver_shifts(rides: DataFrame, fares: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Each driver's finished rides joined into shifts, with the takings of each shift.

    A shift ends when the next ride starts ``gap_seconds`` or more after every earlier ride
    has ended.  Rides are first joined within blocks of time, so that a driver with very many
    rides is spread over tasks.  What is left of a block lies ``gap_seconds`` apart, so a driver has
    few such stretches however many the rides are, and one task joins them into shifts.
    """
    done = _finished(rides).select("ride_id", "driver_id", "start_time", "end_time").dropDuplicates(["ride_id"])
    paid = fares.select("ride_id", F.col("total_fare").cast("double").alias("fare"), F.col("tip").cast("double").alias("tip")).dropDuplicates(["ride_id"])
    work = done.join(paid, "ride_id", "left").withColumns({"block": time_block("start_time", SHIFT_BLOCK), "rides": F.lit(1).cast("long")})
    stretches = _joined(work, ["driver_id", "block"], ["start_time", "ride_id"], gap_seconds)
    # of stretches that start at the same moment, all but the last one end there too
    shifts = _joined(stretches, ["driver_id"], ["start_time", "end_time"], gap_seconds)
    return shifts.select(
        "driver_id", F.col("start_time").alias("shift_start"), F.col("end_time").alias("shift_end"), "rides",
        F.coalesce("fare", F.lit(0.0)).alias("takings"), F.coalesce("tip", F.lit(0.0)).alias("tips"))


def route_flows(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Finished rides in the area per pickup and drop-off cell: number, mean duration and mean fare."""
    minutes = (F.unix_micros("end_time") - F.unix_micros("start_time")) / 60000000
    done = (_finished(rides).where(both_points_inside())
            .select("ride_id", cell_id("start_lon", "start_lat").alias("start_cell"), cell_id("end_lon", "end_lat").alias("end_cell"), minutes.alias("minutes"))
            .dropDuplicates(["ride_id"]))
    paid = fares.select("ride_id", F.col("total_fare").cast("double").alias("fare")).dropDuplicates(["ride_id"])
    return done.join(paid, "ride_id", "left").groupBy("start_cell", "end_cell").agg(
        F.count("*").alias("rides"), F.avg("minutes").alias("mean_minutes"), F.count("fare").alias("fares"), F.avg("fare").alias("mean_fare"))
