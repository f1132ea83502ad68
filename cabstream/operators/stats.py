"""Stream statistics as tables: observed counts, cumulative volume, rates, histograms, quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F


def observe_count(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Pass ``df`` through unchanged while counting its rows as a side output of the same run."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def stage_counts(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], "stage string, rows bigint")


def cumulative_volume(rows: DataFrame, time_col: str = "arrival_time", bucket: str = "1 minute") -> DataFrame:
    """Rows per time bucket and the running total of rows up to each bucket.

    The running total is a window over the per-bucket table (one row per bucket),
    never over raw rows.
    """
    per = rows.groupBy(F.window(time_col, bucket).alias("w")).agg(F.count(F.lit(1)).alias("rows"))
    per = per.select(F.col("w.start").alias("bucket_start"), "rows")
    w = Window.orderBy("bucket_start").rowsBetween(Window.unboundedPreceding, 0)
    return per.withColumn("total", F.sum("rows").over(w))


def event_rate(rows: DataFrame, time_col: str = "arrival_time", size_seconds: int = 60) -> DataFrame:
    per = rows.groupBy(F.window(time_col, f"{size_seconds} seconds").alias("w")).agg(
        F.count(F.lit(1)).alias("cnt"))
    return per.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "cnt", (F.col("cnt") / F.lit(float(size_seconds))).alias("rate"))


def quantiles(df: DataFrame, col: str, qs=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (rank error about 1/accuracy of n) from mergeable sketches."""
    arr = F.percentile_approx(F.col(col).cast("double"), list(qs), accuracy).alias("__q")
    got = df.agg(arr)
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("__q").alias("v"))
    return got.select(F.inline(pairs)).select(F.col("q").alias("q"), F.col("v").alias("total_fare"))
