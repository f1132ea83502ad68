"""Fares: de-duplication, tip totals per driver and window, and the top-tipped driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_fares(fares: DataFrame) -> DataFrame:
    """One row per ride_id.  The feed's copies are exact, so ``distinct`` over the
    selected columns is the same and aggregates by hash even with string columns."""
    return fares.distinct()


def fares_view(fares: DataFrame) -> DataFrame:
    return distinct_fares(fares).select("ride_id", "taxi_id", "driver_id", "payment_type", "tip",
                                        "tolls", "total_fare", F.col("start_time").alias("event_time"))


def tips_per_driver(fares: DataFrame, size: str, time_col: str = "start_time") -> DataFrame:
    """Sum of tips (as double) and fare count per driver and tumbling window."""
    return (fares.groupBy(F.window(time_col, size).alias("w"), "driver_id")
            .agg(F.sum(F.col("tip").cast("double")).alias("tips"), F.count(F.lit(1)).alias("fares"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "driver_id", "tips", "fares"))


def top_driver_per_window(tips: DataFrame) -> DataFrame:
    """Per window, the driver with the largest tips; the lowest driver_id wins ties.

    Keyed by window, so it stays parallel (no single global task); the max over a
    struct merges partially before the shuffle.
    """
    best = F.max(F.struct(F.col("tips"), (-F.col("driver_id")).alias("neg_driver"))).alias("best")
    return (tips.groupBy("window_end").agg(best)
            .select("window_end", (-F.col("best.neg_driver")).alias("driver_id"),
                    F.col("best.tips").alias("tips")))


def top_tipped_driver(fares: DataFrame, size: str = "5 seconds") -> DataFrame:
    f = distinct_fares(fares.select("ride_id", "driver_id", "start_time", "tip"))
    return top_driver_per_window(tips_per_driver(f, size))
