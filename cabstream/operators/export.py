"""Ride and fare rows as comma-separated text lines, and writing them as compressed text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstream.functions.geo import cell_id
from cabstream.functions.text import format_float, format_utc_time


def ride_line(layout: str = "display") -> Column:
    """The ride layout: start_time first in ``display`` layout; event time first in ``wire``."""
    if layout == "display":
        t1, t2 = F.col("start_time"), F.col("end_time")
    elif layout == "wire":
        t1 = F.when(F.col("is_start"), F.col("start_time")).otherwise(F.col("end_time"))
        t2 = F.when(F.col("is_start"), F.col("end_time")).otherwise(F.col("start_time"))
    else:
        raise ValueError("layout is 'display' or 'wire'")
    return F.concat_ws(
        ",", F.col("ride_id").cast("string"),
        F.when(F.col("is_start"), F.lit("START")).otherwise(F.lit("END")),
        format_utc_time(t1), format_utc_time(t2),
        format_float("start_lon"), format_float("start_lat"),
        format_float("end_lon"), format_float("end_lat"),
        F.col("passenger_cnt").cast("string"), F.col("taxi_id").cast("string"),
        F.col("driver_id").cast("string"))


def enriched_ride_line() -> Column:
    return F.concat_ws(",", ride_line("display"),
                       cell_id("start_lon", "start_lat").cast("string"),
                       cell_id("end_lon", "end_lat").cast("string"))


def fare_line() -> Column:
    """The fare input layout; payment_type is written unchanged."""
    return F.concat(
        F.concat_ws(",", F.col("ride_id").cast("string"), F.col("taxi_id").cast("string"),
                    F.col("driver_id").cast("string"), format_utc_time("start_time")),
        F.lit(","), F.coalesce(F.col("payment_type"), F.lit("")), F.lit(","),
        F.concat_ws(",", format_float("tip"), format_float("tolls"), format_float("total_fare")))


def ride_message_key() -> Column:
    """A stable broker key: UTF-8 bytes of ``ride_id,START|END``."""
    return F.encode(F.concat_ws(",", F.col("ride_id").cast("string"),
                                F.when(F.col("is_start"), F.lit("START")).otherwise(F.lit("END"))), "UTF-8")


def write_lines(lines: DataFrame, path: str, column: str = "line", compression: str = "gzip",
                mode: str = "errorifexists") -> None:
    """Write one text line per row into files under ``path``, compressed."""
    lines.select(column).write.mode(mode).option("compression", compression).text(path)
