"""Ride events: de-duplication, event time, area cleansing, grid enrichment, durations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstream.functions.geo import cell_id, cell_lat, cell_lon, in_area
from cabstream.operators.scan import ROW_BLOCK, Scan, numbered, ordered_scan, row_block

RIDE_OUT = ["ride_id", "is_start", "start_time", "end_time", "start_lon", "start_lat",
            "end_lon", "end_lat", "passenger_cnt", "taxi_id", "driver_id"]


def event_time() -> Column:
    """A ride event happens at its start on START and at its end on END."""
    return F.when(F.col("is_start"), F.col("start_time")).otherwise(F.col("end_time"))


def distinct_events(rides: DataFrame) -> DataFrame:
    """One row per (ride_id, is_start): the feed's copies are exact, so any copy will do."""
    return rides.dropDuplicates(["ride_id", "is_start"])


def both_points_inside() -> Column:
    return in_area("start_lon", "start_lat") & in_area("end_lon", "end_lat")


def cleanse(rides: DataFrame) -> DataFrame:
    """Distinct events whose pickup and drop-off both lie in the area, with ``event_time``.

    The filter runs before de-duplication (copies are identical, so the two
    commute) and shrinks the shuffle.
    """
    kept = rides.filter(both_points_inside()).select(*RIDE_OUT)
    return distinct_events(kept).withColumn("event_time", event_time())


def enrich(rides: DataFrame) -> DataFrame:
    """Cleansed events with the grid cells of both points."""
    return cleanse(rides).withColumns({
        "start_cell": cell_id("start_lon", "start_lat"),
        "end_cell": cell_id("end_lon", "end_lat"),
    })


def geofence_points(rides: DataFrame) -> DataFrame:
    """Every distinct event with an inside flag per point and the cell of each inside point."""
    d = distinct_events(rides.select("ride_id", "is_start", "start_lon", "start_lat", "end_lon", "end_lat"))
    s_in, e_in = in_area("start_lon", "start_lat"), in_area("end_lon", "end_lat")
    return d.select(
        "ride_id", "is_start",
        s_in.alias("start_inside"), e_in.alias("end_inside"),
        F.when(s_in, cell_id("start_lon", "start_lat")).alias("start_cell"),
        F.when(e_in, cell_id("end_lon", "end_lat")).alias("end_cell"))


def with_cell_centres(cells: DataFrame, cell: str = "cell") -> DataFrame:
    """Add the centre ``lon``/``lat`` of each cell (floats)."""
    return cells.withColumns({"lon": cell_lon(cell), "lat": cell_lat(cell)})


def touched_cells(rides: DataFrame) -> DataFrame:
    """Distinct start and end cells of cleansed rides, with their centres."""
    kept = rides.filter(both_points_inside())
    cells = kept.select(F.explode(F.array(cell_id("start_lon", "start_lat"),
                                          cell_id("end_lon", "end_lat"))).alias("cell")).distinct()
    return with_cell_centres(cells).select("cell", "lon", "lat")


def finished_rides(rides: DataFrame, distinct: bool = True) -> DataFrame:
    """END events in the area with whole minutes and pickup cell; includes bad rows.

    ``bad`` marks rides that end before they start.  Copies are removed unless
    ``distinct`` is false (for callers that drop them in their own partitioning).
    """
    ends = rides.filter(~F.col("is_start") & both_points_inside())
    if distinct:
        ends = ends.dropDuplicates(["ride_id"])
    micros = F.unix_micros("end_time") - F.unix_micros("start_time")
    return ends.withColumns({
        "minutes": (micros / F.lit(60000000)).cast("long").cast("int"),
        "start_cell": cell_id("start_lon", "start_lat"),
        "bad": F.col("end_time") < F.col("start_time"),
    })


def ride_durations(rides: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, rejects): durations of good finished rides, and rides ending before they start."""
    fr = finished_rides(rides)
    kept = fr.filter(~F.col("bad")).select("ride_id", "start_cell", "minutes")
    rejects = fr.filter(F.col("bad")).select(*RIDE_OUT, "seq")
    return kept, rejects


def duration_histogram(durations: DataFrame, width: int = 5) -> DataFrame:
    b = (F.floor(F.col("minutes") / F.lit(width)) * F.lit(width)).cast("int")
    return durations.groupBy(b.alias("bin_start")).agg(F.count(F.lit(1)).alias("rides"))


def longest_ride_by_cell(rides: DataFrame, prepared: bool = False) -> tuple[DataFrame, DataFrame]:
    """Per pickup cell: (max minutes), and the whole row of the longest ride (lowest seq on ties).

    Both come from one aggregate: ``max(struct(minutes, -seq, row...))`` merges
    partially on the map side, so a busy cell costs one row per task.  With
    ``prepared`` the input is already :func:`finished_rides`.
    """
    fr = (rides if prepared else finished_rides(rides)).filter(~F.col("bad"))
    best = F.max(F.struct(F.col("minutes"), (-F.col("seq")).alias("neg_seq"), "ride_id",
                          "taxi_id", "driver_id", "start_time", "end_time")).alias("best")
    agg = fr.groupBy("start_cell").agg(best)
    rows = agg.select("start_cell", F.col("best.minutes").alias("max_minutes"),
                      "best.ride_id", "best.taxi_id", "best.driver_id", "best.start_time",
                      "best.end_time")
    maxima = rows.select("start_cell", "max_minutes")
    return maxima, rows


def running_max_duration(rides: DataFrame, block_rows: int = ROW_BLOCK) -> DataFrame:
    """Per kept finished ride, the running maximum in its pickup cell by seq and who holds it."""
    fr = finished_rides(rides, distinct=False).filter(~F.col("bad")).select("ride_id", "seq", "start_cell",
                                                                            "minutes")
    best = F.struct(F.col("minutes"), (-F.col("seq")).alias("neg_seq"), F.col("ride_id"))
    scanned = ordered_scan(fr, ["start_cell"], ["seq"], row_block("seq", block_rows),
                           [Scan("best", "max", best)], copies_of=["ride_id"])
    return scanned.select("ride_id", "seq", "start_cell", "minutes",
                          F.col("best.minutes").alias("running_max"),
                          F.col("best.ride_id").alias("best_ride_id"))


def running_driver_counts(rides: DataFrame, block_rows: int = ROW_BLOCK) -> DataFrame:
    """After each distinct event (by seq), how many events its driver has had so far."""
    d = rides.select("ride_id", "is_start", "seq", "driver_id")
    scanned = ordered_scan(d, ["driver_id"], ["seq"], row_block("seq", block_rows),
                           [Scan("cnt", "sum", F.lit(1).cast("long"))], copies_of=["ride_id", "is_start"])
    return scanned.select("ride_id", "is_start", "seq", "driver_id", "cnt")


def driver_event_counts(rides: DataFrame) -> DataFrame:
    d = distinct_events(rides.select("ride_id", "is_start", "driver_id"))
    return d.groupBy("driver_id").agg(F.count(F.lit(1)).alias("cnt"))


def ordered_events(rides: DataFrame) -> DataFrame:
    """Distinct events numbered by (event_time, START first, ride_id)."""
    d = distinct_events(rides.select("ride_id", "is_start", "start_time", "end_time")).select(
        "ride_id", "is_start", event_time().alias("event_time"), F.when(F.col("is_start"), 0).otherwise(1).alias("end_first"))
    return numbered(d, ["event_time", "end_first", "ride_id"]).drop("end_first")


def rides_view(rides: DataFrame) -> DataFrame:
    """Ten-column ride view: distinct events, times replaced by ``event_time``."""
    d = distinct_events(rides)
    return d.select("ride_id", "taxi_id", "driver_id", "is_start", "start_lon", "start_lat",
                    "end_lon", "end_lat", "passenger_cnt", event_time().alias("event_time"))


def taxi_status(rides: DataFrame) -> DataFrame:
    """Each taxi's latest event: its place, its driver, and whether it carries passengers.

    The latest has the greatest event time, then the later start, then END before START, then the
    higher ride.  Copies and late arrivals change nothing, so this also runs on a stream.
    """
    place = [F.when(F.col("is_start"), F.col(f"start_{c}")).otherwise(F.col(f"end_{c}")).alias(c) for c in ("lon", "lat")]
    event = F.struct(event_time().alias("since"), "start_time", (~F.col("is_start")).alias("ended"), "ride_id", "driver_id", *place)
    last = rides.groupBy("taxi_id").agg(F.max(event).alias("last"))
    return last.select("taxi_id", "last.driver_id", "last.ride_id", (~F.col("last.ended")).alias("occupied"), "last.since", "last.lon", "last.lat")
