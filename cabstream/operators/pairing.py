"""Pairing rides with fares.

``rides_with_fares`` is the deterministic form: each ride's START joined with its
fare.  ``pair_once`` reproduces the stateful two-input rule exactly: per ride_id,
rows of both sides arrive in order; each side holds at most one waiting row; an
arrival pairs with the other side's waiting row (clearing it) or else replaces
its own side's waiting row.  Because at most one row waits at any time, the rule
is a window computation: a new *run* starts at a key's first row and whenever a
row has the same side as the row before it (or, with a time-to-live, when the
row before it has expired); within a run rows 2, 4, 6... complete a pair with the
row just before them.  Groups are per ride, so no key is ever large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstream.operators.fares import distinct_fares
from cabstream.operators.rides import distinct_events
from cabstream.operators.scan import dealt

PAIR_RIDE_COLS = ["ride_id", "taxi_id", "driver_id", "start_time", "start_lon", "start_lat",
                  "end_lon", "end_lat", "passenger_cnt"]
PAIR_FARE_COLS = ["payment_type", "tip", "tolls", "total_fare"]


def join_starts_with_fares(starts: DataFrame, fares: DataFrame) -> DataFrame:
    """Inner join of one START per ride_id with one fare per ride_id.

    Both sides are de-duplicated on ride_id alone, so the join reuses that hash
    partitioning without another exchange.
    """
    s = starts.select(*PAIR_RIDE_COLS).dropDuplicates(["ride_id"])
    f = fares.select("ride_id", *PAIR_FARE_COLS).dropDuplicates(["ride_id"])
    return s.join(f, "ride_id", "inner").select(*PAIR_RIDE_COLS, *PAIR_FARE_COLS)


def rides_with_fares(rides: DataFrame, fares: DataFrame) -> DataFrame:
    return join_starts_with_fares(rides.filter(F.col("is_start")), fares)


def pair_once(rides: DataFrame, fares: DataFrame, ttl_seconds: float | None = None) -> DataFrame:
    """Pairs made by the pair-once rule, optionally expiring waiting rows after ``ttl_seconds``.

    Order per ride_id: arrival_time, then ride rows before fares, then seq.  A
    waiting row expires when the next row arrives more than ``ttl_seconds`` after it.
    """
    r = distinct_events(rides.select("ride_id", "is_start", "seq", "arrival_time")) \
        .select("ride_id", "is_start", "seq", "arrival_time", F.lit(0).alias("side"))
    f = distinct_fares(fares.select("ride_id", "seq", "arrival_time")) \
        .select("ride_id", F.lit(None).cast("boolean").alias("is_start"), "seq", "arrival_time",
                F.lit(1).alias("side"))
    u = r.unionByName(f)
    w = Window.partitionBy("ride_id").orderBy("arrival_time", "side", "seq")
    prev_side = F.lag("side").over(w)
    restart = prev_side.isNull() | (prev_side == F.col("side"))
    if ttl_seconds is not None:
        gap = F.unix_micros("arrival_time") - F.unix_micros(F.lag("arrival_time").over(w))
        restart = restart | (gap > F.lit(int(round(ttl_seconds * 1000000))))
    u = u.withColumn("__restart", restart.cast("int"))
    u = u.withColumn("__run", F.sum("__restart").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    wr = Window.partitionBy("ride_id", "__run").orderBy("arrival_time", "side", "seq")
    u = u.withColumns({
        "__pos": F.row_number().over(wr),
        "__prev_is_start": F.lag("is_start").over(wr),
        "__prev_seq": F.lag("seq").over(wr),
    })
    done = u.filter(F.col("__pos") % 2 == 0)
    ride_is_fare = F.col("side") == 1  # the completing row is the fare, so the ride came before
    return done.select(
        "ride_id",
        F.when(ride_is_fare, F.col("__prev_is_start")).otherwise(F.col("is_start")).alias("is_start"),
        F.when(ride_is_fare, F.col("__prev_seq")).otherwise(F.col("seq")).alias("ride_seq"),
        F.when(ride_is_fare, F.col("seq")).otherwise(F.col("__prev_seq")).alias("fare_seq"),
        F.col("arrival_time").alias("paired_at"))


def expired_waiting_rows(rides: DataFrame, fares: DataFrame, ttl_seconds: float) -> DataFrame:
    """Waiting rows that expire under the time-to-live: (ride_id, side, seq, arrival_time).

    A row expires when nothing of its ride arrives within ``ttl_seconds``, judged at the ride's
    next row or, without one, at the last arrival in both tables.
    """
    r = distinct_events(rides.select("ride_id", "is_start", "seq", "arrival_time")) \
        .select("ride_id", "seq", "arrival_time", F.lit(0).alias("side"))
    f = distinct_fares(fares.select("ride_id", "seq", "arrival_time")) \
        .select("ride_id", "seq", "arrival_time", F.lit(1).alias("side"))
    u = r.unionByName(f)
    w = Window.partitionBy("ride_id").orderBy("arrival_time", "side", "seq")
    ttl = F.lit(int(round(ttl_seconds * 1000000)))
    last = u.agg(F.max("arrival_time")).scalar()
    nxt_gap = F.unix_micros(F.coalesce(F.lead("arrival_time").over(w), last)) - F.unix_micros("arrival_time")
    prev_side = F.lag("side").over(w)
    gap = F.unix_micros("arrival_time") - F.unix_micros(F.lag("arrival_time").over(w))
    restart = prev_side.isNull() | (prev_side == F.col("side")) | (gap > ttl)
    u = u.withColumn("__run", F.sum(restart.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    wr = Window.partitionBy("ride_id", "__run").orderBy("arrival_time", "side", "seq")
    u = u.withColumns({"__pos": F.row_number().over(wr), "__next_gap": nxt_gap})
    # a row at an odd position in its run waits; within the ttl it may be paired or replaced
    return u.filter((F.col("__pos") % 2 == 1) & (F.col("__next_gap") > ttl)).select(
        "ride_id", "side", "seq", "arrival_time")


def pairs_by_partition(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Per feed ('rides', 'fares') and source partition: distinct rows, and those in a pair of the pair-once rule.

    All rows of a ride are dealt to one task, which drops copies and finds the pairs in one pass.
    """
    shared = ["ride_id", "source_partition", "seq", "arrival_time"]
    both = rides.select(F.lit(0).alias("side"), "is_start", *shared).unionByName(fares.select(F.lit(1).alias("side"), F.lit(None).cast("boolean").alias("is_start"), *shared))
    rows = dealt(both, "ride_id").dropDuplicates(["ride_id", "side", "is_start"])
    w = Window.partitionBy("ride_id").orderBy("arrival_time", "side", "seq")
    restart = F.coalesce(F.lag("side").over(w) == F.col("side"), F.lit(False)).cast("int")
    rows = rows.withColumn("run", F.sum(restart).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    # a run that goes on after a row at an odd position completes that row's pair
    rows = rows.withColumns({"place": F.row_number().over(w), "next": F.lead("run").over(w)}).withColumn(
        "place", F.col("place") - F.min("place").over(Window.partitionBy("ride_id", "run")))
    paired = (F.col("place") % 2 == 1) | (F.col("next") == F.col("run"))
    return rows.groupBy(F.when(F.col("side") == 0, "rides").otherwise("fares").alias("feed"), "source_partition").agg(
        F.count("*").alias("rows"), F.count_if(F.col("ride_id").isNotNull() & paired).alias("pairs"))
