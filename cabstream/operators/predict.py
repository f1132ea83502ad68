"""Travel-time prediction learned from finished rides.

Features come from the pickup point, drop-off point and start time: straight-line
distance (km, equirectangular), its square, east-west and north-south distances,
and the hour of day and weekday as cyclic features.  A linear model is fitted with
Spark ML on finished in-area rides (distributed training), then applied to every
START event.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstream.operators.rides import both_points_inside
from cabstream.session import settle

KM_PER_DEG_LAT = 111.2
KM_PER_DEG_LON = 111.2 * math.cos(math.radians(40.75))
FEATURES = ["dist_km", "dist_km2", "dx_km", "dy_km", "hour_sin", "hour_cos", "dow_sin", "dow_cos"]


def with_features(rides: DataFrame) -> DataFrame:
    dx = F.abs(F.col("end_lon").cast("double") - F.col("start_lon").cast("double")) * F.lit(KM_PER_DEG_LON)
    dy = F.abs(F.col("end_lat").cast("double") - F.col("start_lat").cast("double")) * F.lit(KM_PER_DEG_LAT)
    hour = (F.hour("start_time") + F.minute("start_time") / 60.0) * (2 * math.pi / 24)
    dow = F.dayofweek("start_time").cast("double") * (2 * math.pi / 7)
    dist = F.sqrt(dx * dx + dy * dy)
    return rides.withColumns({
        "dx_km": dx, "dy_km": dy, "dist_km": dist, "dist_km2": dist * dist,
        "hour_sin": F.sin(hour), "hour_cos": F.cos(hour), "dow_sin": F.sin(dow), "dow_cos": F.cos(dow)})


def training_rides(rides: DataFrame) -> DataFrame:
    """Finished in-area rides with a non-negative duration, labelled in minutes."""
    ends = rides.filter(~F.col("is_start") & both_points_inside()).dropDuplicates(["ride_id"])
    ends = ends.filter(F.col("end_time") >= F.col("start_time"))
    label = (F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(60000000.0)
    return with_features(ends).withColumn("minutes", label)


def fit(train: DataFrame, reg: float = 0.01) -> PipelineModel:
    """Fit the model; the training rows are persisted while the solver passes over them."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="minutes", regParam=reg,
                          predictionCol="predicted_minutes")
    kept = train.select(*FEATURES, "minutes").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return Pipeline(stages=[assembler, lr]).fit(kept)
    finally:
        kept.unpersist()


def predict_travel_times(rides: DataFrame) -> DataFrame:
    """Predicted minutes for every in-area START event, from a model of finished rides."""
    model = fit(training_rides(rides))
    starts = rides.filter(F.col("is_start") & both_points_inside()).dropDuplicates(["ride_id"])
    scored = model.transform(with_features(starts))
    return scored.select("ride_id", "start_time", "dist_km",
                         F.greatest(F.col("predicted_minutes"), F.lit(0.0)).alias("predicted_minutes"))


def usual_time_features() -> Column:
    """What the usual time of a trip depends on: hour by working day or weekend, distance and direction."""
    dx = (F.col("end_lon").cast("double") - F.col("start_lon").cast("double")) * KM_PER_DEG_LON
    dy = (F.col("end_lat").cast("double") - F.col("start_lat").cast("double")) * KM_PER_DEG_LAT
    far, way = F.log(F.greatest(F.sqrt(dx * dx + dy * dy), F.lit(0.1))), F.atan2(dy, dx)
    hour = F.hour("start_time") + F.when(F.dayofweek("start_time").isin(1, 7), 24).otherwise(0)
    hours = F.transform(F.sequence(F.lit(0), F.lit(47)), lambda h: (h == hour).cast("double"))
    return array_to_vector(F.concat(hours, F.array(far, far * far, *[turn(way * n) for n in (1, 2, 4) for turn in (F.sin, F.cos)])))


def overlong_rides(rides: DataFrame, factor: float = 3.0) -> DataFrame:
    """Finished rides in the area with the usual time of such a trip, and whether they took over ``factor`` times as long.

    Rides are dealt into two halves, and the usual times of either half are learned from the
    other, so that a ride's own duration has no part in what is expected of it.  The model
    predicts the logarithm of the minutes, which keeps a few very long rides from raising it.
    Where the other half is empty, ``expected_minutes`` and ``overlong`` are null.
    """
    minutes = (F.unix_micros("end_time") - F.unix_micros("start_time")) / 60000000
    done = rides.where((F.col("end_time") > F.col("start_time")) & both_points_inside()).dropDuplicates(["ride_id"])
    known = settle(done.select("ride_id", minutes.alias("minutes"), F.log(minutes).alias("log_minutes"), usual_time_features().alias("features"),
                               F.pmod(F.xxhash64("ride_id"), F.lit(2)).alias("half")))
    learner = LinearRegression(featuresCol="features", labelCol="log_minutes", predictionCol="expected", regParam=0.0001, solver="normal")
    halves = []
    for half in (0, 1):
        others, own = known.where(F.col("half") != half), known.where(F.col("half") == half)
        halves.append(own.withColumn("expected", F.lit(None).cast("double")) if others.isEmpty() else learner.fit(others).transform(own))
    expected = F.exp("expected")
    return halves[0].unionByName(halves[1]).select("ride_id", "minutes", expected.alias("expected_minutes"), (F.col("minutes") > factor * expected).alias("overlong"))
