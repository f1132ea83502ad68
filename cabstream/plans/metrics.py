"""Stream metrics as tables, fare quantiles and travel-time prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstream.operators import predict, stats
from cabstream.operators.fares import distinct_fares
from cabstream.operators.rides import both_points_inside, cleanse
from cabstream.sources.tables import read_table


def observed_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read, distinct events, and cleansed events of the ride cleansing job.

    One pass: copies collapse per (ride_id, is_start) with their multiplicity, and
    a single aggregate gives all three counts.
    """
    rides = read_table(spark, folder, "ride_events")
    per_event = rides.groupBy("ride_id", "is_start").agg(
        F.count(F.lit(1)).alias("copies"), F.max(both_points_inside()).alias("inside"))
    totals = per_event.agg(F.sum("copies").alias("read"), F.count(F.lit(1)).alias("distinct"),
                           F.count_if("inside").alias("cleansed"))
    return totals.select(F.expr("stack(3, 'read', `read`, 'distinct', `distinct`, "
                                "'cleansed', cleansed) AS (stage, rows)"))


def cleanse_with_observed_counts(spark: SparkSession, folder: str, out_path: str) -> dict[str, int]:
    """Write cleansed rides to ``out_path`` while counting rows at each stage of the same run."""
    rides = read_table(spark, folder, "ride_events")
    read, obs_read = stats.observe_count(rides, "read")
    distinct, obs_distinct = stats.observe_count(read.dropDuplicates(["ride_id", "is_start"]), "distinct")
    cleansed, obs_clean = stats.observe_count(cleanse(distinct), "cleansed")
    cleansed.write.mode("errorifexists").parquet(out_path)
    return {"read": obs_read.get["rows"], "distinct": obs_distinct.get["rows"],
            "cleansed": obs_clean.get["rows"]}


def cumulative_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered ride rows per arrival minute and the running total."""
    return stats.cumulative_volume(read_table(spark, folder, "ride_events").select("arrival_time"))


def event_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered ride rows per arrival minute and the per-second rate."""
    return stats.event_rate(read_table(spark, folder, "ride_events").select("arrival_time"))


def fare_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of distinct fares' totals."""
    fares = distinct_fares(read_table(spark, folder, "ride_fares").select("ride_id", "total_fare"))
    return stats.quantiles(fares, "total_fare")


def travel_time_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted travel minutes of every in-area START ride, learned from finished rides."""
    return predict.predict_travel_times(read_table(spark, folder, "ride_events"))
