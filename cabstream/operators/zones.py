"""Busy cells over time: zones of neighbouring cells, and counts under a watermark."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstream.functions.geo import GRID_WIDTH, cell_lat, cell_lon
from cabstream.operators.places import event_cell
from cabstream.operators.rides import distinct_events, event_time

ZONES = "opened long, closed long, is_start boolean, zone int, cells long, pop_cnt long, peak_cell int"


def _zone_of(cells: list[int]) -> dict[int, int]:
    """The lowest cell that each cell reaches through neighbours, diagonal ones included."""
    zones, busy = {}, set(cells)
    for lowest in sorted(busy):
        reached = [] if lowest in zones else [lowest]
        for cell in reached:
            if cell in zones:
                continue
            zones[cell] = lowest
            x = cell % GRID_WIDTH
            reached += [cell + dx + dy for dx in (-1, 0, 1) if 0 <= x + dx < GRID_WIDTH for dy in (-GRID_WIDTH, 0, GRID_WIDTH)
                        if cell + dx + dy in busy and cell + dx + dy not in zones]
    return zones


def _merge(busy: pd.DataFrame) -> pd.DataFrame:
    busy = busy.assign(zone=busy["cell"].map(_zone_of(busy["cell"].tolist()))).sort_values(["pop_cnt", "cell"], ascending=[False, True])
    return busy.groupby(["opened", "closed", "is_start", "zone"], as_index=False).agg(
        cells=("cell", "size"), pop_cnt=("pop_cnt", "sum"), peak_cell=("cell", "first"))


def busy_zones(places: DataFrame) -> DataFrame:
    """Merge neighbouring busy cells (see ``places.popular_places``) of the same window and direction.

    One call sees the busy cells of one window and direction, at most one row for each
    cell of the grid, however many rides there are.
    """
    cells = places.select(F.unix_micros("window_start").alias("opened"), F.unix_micros("window_end").alias("closed"), "is_start", "cell", "pop_cnt")
    return cells.groupBy("opened", "closed", "is_start").applyInPandas(_merge, ZONES).select(
        F.timestamp_micros("opened").alias("window_start"), F.timestamp_micros("closed").alias("window_end"), "is_start", "zone", "cells", "pop_cnt", "peak_cell")


def places_under_watermark(rides: DataFrame, bound_seconds: int = 60, threshold: int = 20) -> DataFrame:
    """Popular places as a stream with a watermark reports them, and how many events each window lost.

    The watermark moves once per minute of arrival: it is the greatest event time that came
    in earlier minutes, less ``bound_seconds``.  An event misses the windows that ended by
    then.  The table of watermarks has one row per minute, whatever the number of rides.
    """
    minute = F.floor(F.unix_micros("arrival_time") / 60000000).alias("minute")
    latest = rides.select(minute, F.unix_micros(event_time()).alias("at")).groupBy("minute").agg(F.max("at").alias("at"))
    earlier = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    marks = latest.select("minute", (F.max("at").over(earlier) - int(bound_seconds) * 1000000).alias("watermark"))
    events = distinct_events(rides.select("ride_id", "is_start", minute, event_time().alias("event_time"), event_cell().alias("cell")).where("cell is not null"))
    missed = F.coalesce(F.unix_micros("w.end") <= F.col("watermark"), F.lit(False))
    return (events.join(marks, "minute").withColumn("w", F.window("event_time", "15 minutes", "5 minutes"))
            .groupBy("w", "cell", "is_start").agg(F.count_if(~missed).alias("pop_cnt"), F.count_if(missed).alias("late_cnt"))
            .where(F.col("pop_cnt") > threshold)
            .select("cell", cell_lon("cell").alias("lon"), cell_lat("cell").alias("lat"), F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "is_start", "pop_cnt", "late_cnt"))
