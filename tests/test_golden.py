"""Small hand-made cases with known answers for each operator's tricky rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cabstream.functions.geo import cell_id, cell_lat, cell_lon, in_area
from cabstream.functions.text import scaled_hash, split_keep_inner
from cabstream.operators import audit, clock, fares, pairing, places, rides as ride_ops
from cabstream.operators.patterns import action_pattern_matches
from cabstream.schemas import ACTION_LOG, ACTION_RULES, CLOCK_EVENTS, RIDE_EVENTS, RIDE_FARES
from cabstream.sources.actions import parse_action_log
from cabstream.sources.feeds import parse_fare_lines, parse_ride_lines

T0 = dt.datetime(2013, 1, 1, 0, 0, 0)
EPOCH_T = dt.datetime(1970, 1, 1)


def ts(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def ride(ride_id, is_start, start, end, slon, slat, elon, elat, driver=201, seq=0, arrival=None,
         partition=0):
    return (ride_id, is_start, start, end, slon, slat, elon, elat, 1, 100 + driver, driver,
            arrival or (start if is_start else end), partition, seq)


def test_area_and_cells(spark):
    df = spark.createDataFrame([(-73.7, 40.75), (-74.05, 40.75), (-74.0, 41.0), (-74.0, 40.5),
                                (float("nan"), 40.75), (None, 40.75)], "lon float, lat float")
    got = df.select(in_area("lon", "lat").alias("i"), cell_id("lon", "lat").alias("c")).collect()
    assert [r.i for r in got] == [False, False, True, True, False, False]
    assert got[2].c == 35 and got[3].c == 100035
    centre = spark.range(1).select(cell_lon(F.lit(48296)).alias("lon"), cell_lat(F.lit(48296)).alias("lat")).first()
    assert (centre.lon, centre.lat) == (spark.range(1).select(F.lit(-73.9849).cast("float"),
                                                              F.lit(40.758125).cast("float")).first()[0:2])


# made-up ride lines for the test
SAMPLE_RIDE_LINES = [
    "1,START,2013-01-01 00:00:00,1970-01-01 00:00:00,-73.9855,40.758,-73.7781,40.6413,2,101,201",
    "1,END,2013-01-01 00:30:59,2013-01-01 00:00:00,-73.9855,40.758,-73.7781,40.6413,2,101,201",
    "2,START,2013-01-01 00:31:00,1970-01-01 00:00:00,,,,,1,102,202",
]


def _lines(spark, lines):
    return spark.createDataFrame([("f", i + 1, s) for i, s in enumerate(lines)],
                                 "file string, line_no bigint, line string")


def test_sample_rides_cleanse_enrich_duration(spark):
    parsed, bad = parse_ride_lines(_lines(spark, SAMPLE_RIDE_LINES))
    assert bad.count() == 0
    parsed = parsed.withColumn("seq", F.col("line_no")).withColumn("arrival_time", F.col("event_time")) \
        .withColumn("source_partition", F.lit(0))
    enriched = ride_ops.enrich(parsed).collect()
    assert {r.ride_id for r in enriched} == {1}
    assert {(r.start_cell, r.end_cell) for r in enriched} == {(48296, 71694)}
    kept, rejects = ride_ops.ride_durations(parsed)
    assert [(r.start_cell, r.minutes) for r in kept.collect()] == [(48296, 30)]
    assert rejects.count() == 0
    counts = {r.driver_id: r.cnt for r in ride_ops.driver_event_counts(parsed).collect()}
    assert counts == {201: 2, 202: 1}


def test_ride_line_rejections(spark):
    # deliberately broken variants of a made-up line
    good = SAMPLE_RIDE_LINES[0]
    cases = [good + ",", ",".join(good.split(",")[:10]), good.replace("START", "start"),
             "1,START,2013-01-01 00:00:00,1970-01-01 00:00:00,-73.9855,40.758,-73.7781,40.6413,,101,201",
             good + "\r", "1,START,2013-1-1 00:00:00,1970-01-01 00:00:00,1,1,1,1,1,1,1",
             "1,START,2013-02-30 00:00:00,1970-01-01 00:00:00,1,1,1,1,1,1,1", " 1" + good[1:], ""]
    parsed, bad = parse_ride_lines(_lines(spark, cases))
    assert parsed.count() == 0 and bad.count() == len(cases)


def test_fare_lines(spark):
    # made-up fare lines for the test, some deliberately invalid
    lines = ["1,101,201,2013-01-01 00:00:00,CRD,10.5,5.25,67.75",
             "2,102,202,2013-01-01 00:31:00,CSH,,,8.0",
             "3,102,202,2013-01-01 00:31:00,CSH,1,1,8.0,",
             "4,102,202,2013-01-01 00:31:00,CSH,1,1,",
             "5,102,202,2013-01-01 00:31:00,CSH,NaN,1,3"]
    parsed, bad = parse_fare_lines(_lines(spark, lines))
    got = {r.ride_id: (r.tip, r.tolls, r.total_fare) for r in parsed.collect()}
    assert got == {1: (10.5, 5.25, 67.75), 2: (0.0, 0.0, 8.0), 3: (1.0, 1.0, 8.0)}
    assert bad.count() == 2


def test_action_log_parsing(spark):
    # made-up log lines for the test
    log = spark.createDataFrame([(1, T0, "7 login x"), (2, T0, "7  login"), (3, T0, " 7 login"),
                                 (4, T0, "7"), (5, T0, "7 "), (6, T0, "x login"), (7, T0, "7\tlogin")],
                                ACTION_LOG)
    good, bad = parse_action_log(log)
    assert sorted((r.seq, r.user_id, r.action) for r in good.collect()) == [(1, 7, "login"), (2, 7, "")]
    assert bad.count() == 5


def test_top_tipped_driver_two_stage(spark):
    rows = [(i, 0, d, EPOCH_T + dt.timedelta(seconds=s), "CRD", float(tip), 0.0, 1.0, EPOCH_T, 0, i)
            for i, (d, s, tip) in enumerate([(1, 0, 2), (1, 4, 2), (2, 3, 3), (2, 5, 1)])]
    got = fares.top_tipped_driver(spark.createDataFrame(rows, RIDE_FARES), "5 seconds").collect()
    assert sorted((int((r.window_end - EPOCH_T).total_seconds()), r.driver_id, r.tips) for r in got) == \
        [(5, 1, 4.0), (10, 2, 1.0)]


def test_popular_places_threshold(spark):
    def starts(n):
        t = ts(7 * 60)
        return [ride(i, True, t, EPOCH_T, -73.9855, 40.758, -73.7781, 40.6413, seq=i) for i in range(n)]
    got = places.popular_places(spark.createDataFrame(starts(21), RIDE_EVENTS)).collect()
    assert sorted(r.window_start for r in got) == [ts(-5 * 60), ts(0), ts(5 * 60)]
    assert places.popular_places(spark.createDataFrame(starts(20), RIDE_EVENTS)).count() == 0


def _pair_inputs(spark, order):
    """order: list of 'S', 'E', 'F' arrivals for ride 1, one second apart."""
    r, f = [], []
    for i, tag in enumerate(order):
        t = ts(i)
        if tag == "F":
            f.append((1, 101, 201, T0, "CRD", 1.0, 0.0, 5.0, t, 0, i))
        else:
            r.append(ride(1, tag == "S", T0, T0, -73.98, 40.75, -73.9, 40.7, seq=i, arrival=t))
    return spark.createDataFrame(r, RIDE_EVENTS), spark.createDataFrame(f, RIDE_FARES)


def test_pair_once_cases(spark):
    for order, expect in [("SFE", [(True, 0, 1)]), ("FSE", [(True, 1, 0)]), ("SEF", [(False, 1, 2)])]:
        got = pairing.pair_once(*_pair_inputs(spark, order)).collect()
        assert [(r.is_start, r.ride_seq, r.fare_seq) for r in got] == expect, order


def test_action_patterns(spark):
    rules = spark.createDataFrame([(1, "a", "a", T0)], ACTION_RULES)
    acts = spark.createDataFrame([(i, ts(i), 7, "a") for i in range(1, 4)],
                                 "seq bigint, logged_at timestamp, user_id bigint, action string")
    assert action_pattern_matches(acts, rules).count() == 2
    rules2 = spark.createDataFrame([(1, "a", "b", ts(5))], ACTION_RULES)
    acts2 = spark.createDataFrame([(1, ts(1), 7, "a"), (2, ts(10), 7, "b")],
                                  "seq bigint, logged_at timestamp, user_id bigint, action string")
    assert action_pattern_matches(acts2, rules2).count() == 1


def test_bounded_lateness(spark):
    rows = [(i, 0, T0, ts(s), False, None) for i, s in enumerate([10, 7, 6, 12])]
    got = audit.bounded_lateness(spark.createDataFrame(rows, CLOCK_EVENTS)).orderBy("seq").collect()
    assert [r.is_late for r in got] == [False, False, True, False]


def test_hash_and_split(spark):
    words = ["", "a", "hello", "artisans", "\U0001F600", "Straße"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r.h for r in df.select(scaled_hash(F.col("w"), 12).alias("h")).collect()]
    assert got == [0, 1164, 1189947864, -1856028756, 21274788, -222638584]
    texts = ["a  b  ", " a", "", "  "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.s for r in df.select(split_keep_inner(F.col("t"), " ").alias("s")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], []]


def test_subsecond_offsets(spark):
    df = spark.createDataFrame([(1, EPOCH_T + dt.timedelta(milliseconds=1356998400123)),
                                (2, EPOCH_T + dt.timedelta(milliseconds=-1001))],
                               "seq bigint, event_time timestamp")
    got = [r.offset_time for r in clock.subsecond_offsets(df).orderBy("seq").collect()]
    assert got == [EPOCH_T + dt.timedelta(milliseconds=123), EPOCH_T - dt.timedelta(milliseconds=1)]
