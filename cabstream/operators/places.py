"""Popular places: busy grid cells per sliding window, in the DataFrame API and in SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabstream.functions.geo import cell_id, cell_lat, cell_lon, register_sql_functions
from cabstream.operators.rides import both_points_inside, distinct_events, event_time

OUT = ["cell", "lon", "lat", "window_start", "window_end", "is_start", "pop_cnt"]


def event_cell() -> Column:
    """The pickup cell of a START, the drop-off cell of an END; null unless both points are in the area."""
    inside = both_points_inside()
    return F.when(inside & F.col("is_start"), cell_id("start_lon", "start_lat")).when(inside, cell_id("end_lon", "end_lat"))


def located_events(rides: DataFrame) -> DataFrame:
    """Distinct in-area events reduced to (ride_id, is_start, event_time, cell).

    The cell is the pickup cell on START and the drop-off cell on END.  Columns
    are cut to four before the de-duplicating shuffle.
    """
    located = rides.filter(both_points_inside()).select("ride_id", "is_start", event_time().alias("event_time"), event_cell().alias("cell"))
    return distinct_events(located)


def window_counts(events: DataFrame, size: str = "15 minutes", slide: str = "5 minutes", count: Column | None = None) -> DataFrame:
    """Located events per (cell, is_start, sliding window); ``count`` replaces the plain number of rows."""
    counted = events.groupBy(F.window("event_time", size, slide).alias("w"), "cell", "is_start").agg((F.count(F.lit(1)) if count is None else count).alias("pop_cnt"))
    return counted.select("cell", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "is_start", "pop_cnt")


def busy(counts: DataFrame, threshold: int = 20) -> DataFrame:
    """The window counts above ``threshold``, with the centre of each cell."""
    return counts.filter(F.col("pop_cnt") > threshold).select("cell", cell_lon("cell").alias("lon"), cell_lat("cell").alias("lat"), "window_start", "window_end", "is_start", "pop_cnt")


def count_places(events: DataFrame, threshold: int = 20, size: str = "15 minutes",
                 slide: str = "5 minutes") -> DataFrame:
    """Count located events per (cell, is_start, sliding window); keep counts above ``threshold``."""
    return busy(window_counts(events, size, slide), threshold)


def popular_places(rides: DataFrame, threshold: int = 20, size: str = "15 minutes",
                   slide: str = "5 minutes") -> DataFrame:
    return count_places(located_events(rides), threshold, size, slide)


# Busy cells as one grouped query over the ``taxi_rides`` view and the registered area functions.
POPULAR_PLACES_SQL = """
SELECT to_cell_id(if(is_start, start_lon, end_lon), if(is_start, start_lat, end_lat)) AS cell,
       cell_centre_lon(cell) AS lon, cell_centre_lat(cell) AS lat,
       window.start AS window_start, window.end AS window_end, is_start, count(*) AS pop_cnt
FROM taxi_rides
WHERE is_in_area(start_lon, start_lat) AND is_in_area(end_lon, end_lat)
GROUP BY cell, is_start, window(event_time, '{size}', '{slide}')
HAVING pop_cnt > {threshold}
"""


def popular_places_sql(spark: SparkSession, view: DataFrame, threshold: int = 20,
                       size: str = "15 minutes", slide: str = "5 minutes") -> DataFrame:
    """Register ``view`` as ``taxi_rides`` plus the geo functions and answer in SQL."""
    register_sql_functions(spark)
    view.createOrReplaceTempView("taxi_rides")
    return spark.sql(POPULAR_PLACES_SQL.format(size=size, slide=slide, threshold=int(threshold)))


def top_pickup_cells(rides: DataFrame, n: int = 3, size: str = "1 hour") -> DataFrame:
    """Per tumbling window of start_time, the ``n`` cells with most in-area START events."""
    starts = rides.filter(F.col("is_start") & both_points_inside()).select(
        "ride_id", "start_time", cell_id("start_lon", "start_lat").alias("cell"))
    starts = starts.dropDuplicates(["ride_id"])
    counts = starts.groupBy(F.window("start_time", size).alias("w"), "cell").agg(
        F.count(F.lit(1)).alias("starts"))
    # one partition per window holds at most one row per grid cell (bounded by the grid)
    rank = F.row_number().over(Window.partitionBy("w").orderBy(F.desc("starts"), "cell"))
    return counts.withColumn("rank", rank).filter(F.col("rank") <= n).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        F.col("rank").cast("int").alias("rank"), "cell", "starts")
