"""Lateness audits: which rows a given watermark policy would call late.

For an arrival log ordered by ``seq`` within each source partition, each audit
adds the watermark in force *before* the row and ``is_late = event_time <=
watermark`` (false while there is no watermark).  The policies:

* bounded disorder: greatest earlier event time minus a bound;
* ascending order: the same with a bound of one millisecond;
* markers: greatest event time of earlier marker rows;
* declared: greatest producer-declared watermark of earlier marker rows;
* arrival lag: the row's own arrival time minus a fixed lag (stateless).

Prefix maxima come from the skew-safe ordered scan, so a feed partition with a
large share of rows is processed in blocks rather than in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstream.operators.scan import ROW_BLOCK, Scan, ordered_scan, row_block


# Narrow blocks, so that they can be dealt evenly to tasks.
FEED_BLOCK = 1 << 16


def _micros(seconds: float) -> int:
    return int(round(seconds * 1000000))


def prior_max(df: DataFrame, keys: list[str], value: Column, name: str,
              order: str = "seq", block_rows: int = ROW_BLOCK,
              copies_of: list[str] | None = None) -> DataFrame:
    """Add ``name``: the greatest ``value`` among earlier rows (by ``order``) of the same keys.

    ``copies_of`` drops exact copies inside the scan's own partitioning.
    """
    return ordered_scan(df, keys, [order], row_block(order, block_rows),
                        [Scan(name, "max", value, inclusive=False)], copies_of)


def _finish(df: DataFrame, wm: Column, cols: list[str]) -> DataFrame:
    d = df.withColumn("watermark", wm)
    late = F.coalesce(F.col("event_time") <= F.col("watermark"), F.lit(False))
    return d.withColumn("is_late", late).select(*cols, "watermark", "is_late")


AUDIT_COLS = ["seq", "source_partition", "event_time"]


def bounded_lateness(log: DataFrame, bound_seconds: float = 3.5,
                     block_rows: int = ROW_BLOCK) -> DataFrame:
    d = prior_max(log, ["source_partition"], F.col("event_time"), "__max", block_rows=block_rows)
    wm = F.timestamp_micros(F.unix_micros("__max") - F.lit(_micros(bound_seconds)))
    return _finish(d, wm, AUDIT_COLS)


def ascending_lateness(log: DataFrame, block_rows: int = ROW_BLOCK) -> DataFrame:
    return bounded_lateness(log, 0.001, block_rows)


def marker_lateness(log: DataFrame, block_rows: int = ROW_BLOCK) -> DataFrame:
    marker_time = F.when(F.col("has_watermark"), F.col("event_time"))
    d = prior_max(log, ["source_partition"], marker_time, "__wm", block_rows=block_rows)
    return _finish(d, F.col("__wm"), AUDIT_COLS)


def declared_lateness(log: DataFrame, block_rows: int = ROW_BLOCK) -> DataFrame:
    declared = F.when(F.col("has_watermark"), F.col("watermark_time"))
    d = prior_max(log, ["source_partition"], declared, "__wm", block_rows=block_rows)
    return _finish(d, F.col("__wm"), AUDIT_COLS)


def arrival_lag_lateness(log: DataFrame, lag_seconds: float = 5.0) -> DataFrame:
    wm = F.timestamp_micros(F.unix_micros("arrival_time") - F.lit(_micros(lag_seconds)))
    d = log.withColumn("watermark", wm)
    return d.select("seq", "arrival_time", "event_time", "watermark",
                    (F.col("event_time") <= F.col("watermark")).alias("is_late"))


def ride_event_lateness(events: DataFrame, bound_seconds: float = 60.0,
                        block_rows: int = FEED_BLOCK) -> DataFrame:
    """Ride events (with ``event_time``; exact copies allowed) audited per source partition."""
    d = prior_max(events, ["source_partition"], F.col("event_time"), "__max", block_rows=block_rows,
                  copies_of=["ride_id", "is_start"])
    wm = F.timestamp_micros(F.unix_micros("__max") - F.lit(_micros(bound_seconds)))
    return _finish(d, wm, ["ride_id", "is_start", "source_partition", "seq", "event_time"])


def lateness_summary(rows: DataFrame, bound_seconds: float = 60.0,
                     block_rows: int = FEED_BLOCK, copies_of: list[str] | None = None) -> DataFrame:
    """Per (feed, source_partition): rows, late rows and the largest lag among late rows."""
    d = prior_max(rows, ["feed", "source_partition"], F.col("event_time"), "__max",
                  block_rows=block_rows, copies_of=copies_of)
    lag_micros = F.unix_micros("__max") - F.unix_micros("event_time")
    late = F.coalesce(lag_micros >= F.lit(_micros(bound_seconds)), F.lit(False))
    lag = lag_micros / F.lit(1000000.0)
    return d.groupBy("feed", "source_partition").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"),
        F.max(F.when(late, lag)).alias("max_lag_seconds"))
