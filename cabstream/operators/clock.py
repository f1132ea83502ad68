"""Event-time ordering of a clock stream and millisecond offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstream.operators.audit import prior_max
from cabstream.operators.scan import ROW_BLOCK, numbered


def late_under_global_bound(events: DataFrame, bound_seconds: float = 1.0,
                            block_rows: int = ROW_BLOCK) -> DataFrame:
    """Mark rows late whose event time is at or below (greatest earlier event time - bound).

    The watermark is global across source partitions, as the sort job sees one stream.
    """
    d = prior_max(events, [], F.col("event_time"), "__max", block_rows=block_rows)
    wm = F.unix_micros("__max") - F.lit(int(round(bound_seconds * 1000000)))
    return d.withColumn("is_late", F.coalesce(F.unix_micros("event_time") <= wm, F.lit(False))) \
        .drop("__max")


def sorted_events(events: DataFrame, bound_seconds: float = 1.0,
                  block_rows: int = ROW_BLOCK) -> tuple[DataFrame, DataFrame]:
    """(kept rows with their position by (event_time, seq), dropped late rows)."""
    marked = late_under_global_bound(events.select("seq", "event_time"), bound_seconds, block_rows)
    kept = marked.filter(~F.col("is_late")).drop("is_late")
    dropped = marked.filter(F.col("is_late")).drop("is_late")
    return numbered(kept, ["event_time", "seq"]).select("seq", "event_time", "pos"), dropped


def subsecond_offsets(events: DataFrame) -> DataFrame:
    """The millisecond part of each event time (sign kept), as a timestamp after the epoch."""
    millis = F.expr("unix_micros(event_time) div 1000")
    return events.select("seq", "event_time", F.timestamp_millis(millis % F.lit(1000)).alias("offset_time"))
