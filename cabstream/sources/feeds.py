"""Parse raw ride and fare lines by their fixed layouts; invalid lines go to a quarantine.

Ride line, 11 comma fields (empty fields kept)::

    ride_id,START|END,time,time,start_lon,start_lat,end_lon,end_lat,passenger_cnt,taxi_id,driver_id

The first time is the event time: ``start_time`` on START, ``end_time`` on END.
Fare line, 8 fields after trailing empty fields are dropped (so an empty total is
invalid)::

    ride_id,taxi_id,driver_id,start_time,payment_type,tip,tolls,total_fare

Ids are optionally signed ASCII digits that fit their type, times are zero-padded
``yyyy-MM-dd HH:mm:ss`` UTC, empty coordinates, tips and tolls mean 0.0.
Validation and parsing are one projection of native expressions, so raw text
streams through whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstream.functions.text import computed_once, split_keep_inner, sql_is_decimal, sql_is_integer, sql_parse_utc_time

RIDE_FIELDS = 11
FARE_FIELDS = 8


def _money_or_zero(x: str, allow_nan: bool) -> tuple[str, str]:
    """(valid, value) SQL for a float field where empty means 0.0."""
    ok = f"(({x}) = '' OR {sql_is_decimal(x)}" + (f" OR ({x}) = 'NaN'" if allow_nan else "") + ")"
    val = f"CASE WHEN ({x}) = '' THEN CAST(0.0 AS FLOAT) ELSE try_cast({x} AS FLOAT) END"
    return f"coalesce({ok}, false)", val


def ride_split(line: Column) -> Column:
    """A ride line's fields: every comma separates, empty fields are kept."""
    return F.split(line, ",", -1)


def ride_fields(f: Column) -> tuple[Column, dict[str, Column]]:
    """(valid, parsed columns) for the split fields of a ride line (the ``__f`` column)."""
    g = lambda i: f"get(__f, {i})"
    t1, t2 = sql_parse_utc_time(g(2)), sql_parse_utc_time(g(3))
    coords = [_money_or_zero(g(i), True) for i in range(4, 8)]
    valid = " AND ".join([
        f"size(__f) = {RIDE_FIELDS}", sql_is_integer(g(0)), f"{g(1)} IN ('START', 'END')",
        f"({t1}) IS NOT NULL", f"({t2}) IS NOT NULL", *[ok for ok, _ in coords],
        sql_is_integer(g(8), "smallint"), sql_is_integer(g(9)), sql_is_integer(g(10))])
    start = f"{g(1)} = 'START'"
    cols = {
        "ride_id": f"try_cast({g(0)} AS BIGINT)",
        "is_start": start,
        "start_time": f"CASE WHEN {start} THEN {t1} ELSE {t2} END",
        "end_time": f"CASE WHEN {start} THEN {t2} ELSE {t1} END",
        "start_lon": coords[0][1], "start_lat": coords[1][1],
        "end_lon": coords[2][1], "end_lat": coords[3][1],
        "passenger_cnt": f"try_cast({g(8)} AS SMALLINT)",
        "taxi_id": f"try_cast({g(9)} AS BIGINT)",
        "driver_id": f"try_cast({g(10)} AS BIGINT)",
        "event_time": t1,
    }
    return _exprs(f, valid, cols)


def fare_split(line: Column) -> Column:
    """A fare line's fields: trailing empty fields are dropped."""
    return split_keep_inner(line, ",")


def fare_fields(f: Column) -> tuple[Column, dict[str, Column]]:
    """(valid, parsed columns) for the split fields of a fare line (the ``__f`` column)."""
    g = lambda i: f"get(__f, {i})"
    t = sql_parse_utc_time(g(3))
    tip_ok, tip = _money_or_zero(g(5), False)
    tolls_ok, tolls = _money_or_zero(g(6), False)
    valid = " AND ".join([
        f"size(__f) = {FARE_FIELDS}", sql_is_integer(g(0)), sql_is_integer(g(1)), sql_is_integer(g(2)),
        f"({t}) IS NOT NULL", tip_ok, tolls_ok, sql_is_decimal(g(7))])
    cols = {
        "ride_id": f"try_cast({g(0)} AS BIGINT)",
        "taxi_id": f"try_cast({g(1)} AS BIGINT)",
        "driver_id": f"try_cast({g(2)} AS BIGINT)",
        "start_time": t,
        "payment_type": g(4),
        "tip": tip, "tolls": tolls,
        "total_fare": f"try_cast({g(7)} AS FLOAT)",
        "event_time": t,
    }
    return _exprs(f, valid, cols)


def _exprs(f: Column, valid: str, cols: dict[str, str]) -> tuple[Column, dict[str, Column]]:
    """Turn SQL text over ``__f`` into columns; the fields must be in a column named ``__f``."""
    return F.expr(f"coalesce({valid}, false)"), {n: F.expr(e) for n, e in cols.items()}


def _split(lines: DataFrame, splitter, parser, id_cols: list[str],
           text_col: str) -> tuple[DataFrame, DataFrame]:
    tagged = computed_once(lines, "__f", splitter(F.col(text_col)))
    valid, cols = parser(F.col("__f"))
    good = tagged.filter(valid).select(*id_cols, *[c.alias(n) for n, c in cols.items()])
    bad = tagged.filter(~valid).select(*id_cols, text_col)
    return good, bad


def parse_ride_lines(lines: DataFrame, text_col: str = "line",
                     id_cols: tuple[str, ...] = ("file", "line_no")) -> tuple[DataFrame, DataFrame]:
    """(rides, quarantine) from a DataFrame of raw ride lines."""
    return _split(lines, ride_split, ride_fields, list(id_cols), text_col)


def parse_fare_lines(lines: DataFrame, text_col: str = "line",
                     id_cols: tuple[str, ...] = ("file", "line_no")) -> tuple[DataFrame, DataFrame]:
    """(fares, quarantine) from a DataFrame of raw fare lines."""
    return _split(lines, fare_split, fare_fields, list(id_cols), text_col)


def first_by_position(parsed: DataFrame, keys: list[str], position: list[str]) -> DataFrame:
    """Keep, per key, the row that comes first by ``position`` (such as file, line_no).

    Repeats of a key are rare and small, so a partial aggregate would not shrink
    the shuffle; one hash exchange on the key and a sort within it pick the row.
    """
    w = Window.partitionBy(*keys).orderBy(*position)
    return parsed.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def validation_counts(feed_lines: DataFrame) -> DataFrame:
    """Per file: lines, lines its parser accepts, and the rest."""
    fields = F.when(F.col("feed") == "rides", ride_split(F.col("line"))) \
        .when(F.col("feed") == "fares", fare_split(F.col("line")))
    tagged = computed_once(feed_lines.select("feed", "file", "line"), "__f", fields)
    ride_ok, _ = ride_fields(F.col("__f"))
    fare_ok, _ = fare_fields(F.col("__f"))
    ok = F.when(F.col("feed") == "rides", ride_ok).when(F.col("feed") == "fares", fare_ok) \
        .otherwise(F.lit(False))
    return (tagged.groupBy("feed", "file")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if(ok).alias("valid"))
            .withColumn("invalid", F.col("lines") - F.col("valid")))
