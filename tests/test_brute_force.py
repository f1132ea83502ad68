"""Jobs checked against straightforward Python models of the same rule."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cabstream.operators import pairing, predict, scan
from cabstream.operators.scan import Scan, numbered, ordered_scan, row_block
from cabstream.plans import exports, metrics
from cabstream.schemas import RIDE_EVENTS, RIDE_FARES
from cabstream.sources.tables import read_table
from tests.conftest import folder

T0 = dt.datetime(2013, 1, 1)


def test_blocked_scan_equals_plain_window(spark):
    rng = random.Random(7)
    # made-up rows for the test: one hot key holding about a third of the rows, values with nulls
    rows = [(i, "hot" if rng.random() < 0.34 else (None if rng.random() < 0.05 else f"k{rng.randrange(20)}"),
             None if rng.random() < 0.1 else rng.randrange(-50, 50)) for i in range(600)]
    df = spark.createDataFrame(rows, "seq bigint, key string, v int")
    got = ordered_scan(df, ["key"], ["seq"], row_block("seq", 17), [
        Scan("cnt", "sum", F.lit(1).cast("long")), Scan("s", "sum", F.col("v").cast("long")),
        Scan("mx", "max", F.col("v"), inclusive=False), Scan("prev", "lag", F.col("v"))])
    w = Window.partitionBy("key").orderBy("seq")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    ref = df.select("seq", F.count(F.lit(1)).over(upto).alias("cnt"), F.sum("v").over(upto).alias("s"),
                    F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("mx"),
                    F.lag("v").over(w).alias("prev"))
    a = sorted(tuple(r) for r in got.select("seq", "cnt", "s", "mx", "prev").collect())
    b = sorted(tuple(r) for r in ref.collect())
    assert a == b
    # exact copies dropped inside the scan's partitioning give the same result
    doubled = df.unionByName(df.filter(F.col("seq") % 7 == 0))
    again = ordered_scan(doubled, ["key"], ["seq"], row_block("seq", 17), [
        Scan("cnt", "sum", F.lit(1).cast("long")), Scan("s", "sum", F.col("v").cast("long")),
        Scan("mx", "max", F.col("v"), inclusive=False), Scan("prev", "lag", F.col("v"))], copies_of=["seq"])
    assert sorted(tuple(r) for r in again.select("seq", "cnt", "s", "mx", "prev").collect()) == b


def test_numbers_follow_the_full_order(spark):
    rng = random.Random(8)
    # made-up rows for the test: a third share one time, some have none
    rows = [(i, 7 if rng.random() < 0.34 else (None if rng.random() < 0.05 else rng.randrange(50)), f"g{rng.randrange(3)}") for i in range(900)]
    df = spark.createDataFrame(rows, "id bigint, time int, g string").repartition(5)
    by_time = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[0]))
    got = numbered(df, ["time", "id"]).orderBy("pos").collect()
    assert [(r.id, r.pos) for r in got] == [(r[0], k + 1) for k, r in enumerate(by_time)]
    got = numbered(df, ["time", "id"], within=["g"], name="place").collect()
    for g in ("g0", "g1", "g2"):
        assert [r.id for r in sorted((r for r in got if r.g == g), key=lambda r: r.place)] == [r[0] for r in by_time if r[2] == g]
        assert sorted(r.place for r in got if r.g == g) == list(range(1, sum(r[2] == g for r in rows) + 1))
    assert numbered(df.where("false"), ["time", "id"]).count() == 0


def pair_model(events, ttl=None):
    """Sequential pair-once rule over (arrival, side, seq, is_start) sorted events of one ride."""
    waiting = {0: None, 1: None}
    out = []
    for arrival, side, seq, is_start in sorted(events, key=lambda e: (e[0], e[1], e[2])):
        if ttl is not None:
            for s in (0, 1):
                if waiting[s] is not None and waiting[s][0] < arrival - ttl:
                    waiting[s] = None
        other = waiting[1 - side]
        if other is not None:
            ride_row = other if side == 1 else (arrival, side, seq, is_start)
            fare_row = (arrival, side, seq, is_start) if side == 1 else other
            out.append((ride_row[3], ride_row[2], fare_row[2], arrival))
            waiting[1 - side] = None
        else:
            waiting[side] = (arrival, side, seq, is_start)
    return out


@pytest.mark.parametrize("ttl", [None, 5])
def test_pair_once_matches_sequential_model(spark, ttl):
    # made-up rides and fares for the test
    rng = random.Random(11 if ttl is None else 12)
    rides, fares, expected = [], [], []
    seq = 0
    for rid in range(300):
        events = []
        for is_start in (True, False):
            if rng.random() < 0.8:
                seq += 1
                events.append((rng.randrange(12), 0, seq, is_start))
        for _ in range(rng.choice([0, 1, 1, 2])):
            seq += 1
            events.append((rng.randrange(12), 1, seq, None))
        # a fare row per ride is unique, so keep only the first fare
        fare_seen = False
        kept = []
        for e in events:
            if e[1] == 1:
                if fare_seen:
                    continue
                fare_seen = True
            kept.append(e)
        for arrival, side, s, is_start in kept:
            at = T0 + dt.timedelta(seconds=arrival)
            if side == 0:
                rides.append((rid, is_start, T0, T0, 0.0, 0.0, 0.0, 0.0, 1, 1, 1, at, 0, s))
            else:
                fares.append((rid, 1, 1, T0, "CRD", 0.0, 0.0, 1.0, at, 0, s))
        expected += [(rid, p[0], p[1], p[2], T0 + dt.timedelta(seconds=p[3]))
                     for p in pair_model(kept, ttl)]
    got = pairing.pair_once(spark.createDataFrame(rides, RIDE_EVENTS), spark.createDataFrame(fares, RIDE_FARES),
                            ttl_seconds=ttl)
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)


def shortest_float(x) -> str:
    if x is None:
        return None
    if math.isnan(x):
        return "NaN"
    return np.format_float_positional(np.float32(x), unique=True, trim="0")


def utc(t: dt.datetime) -> str:
    return t.strftime("%Y-%m-%d %H:%M:%S")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_export_lines_match_python_layout(spark, scale):
    path = folder(scale)
    raw = read_table(spark, path, "ride_events").dropDuplicates(["ride_id", "is_start"]).collect()
    expected = {(r.ride_id, r.is_start): ",".join([
        str(r.ride_id), "START" if r.is_start else "END", utc(r.start_time), utc(r.end_time),
        *[shortest_float(v) for v in (r.start_lon, r.start_lat, r.end_lon, r.end_lat)],
        str(r.passenger_cnt), str(r.taxi_id), str(r.driver_id)]) for r in raw}
    got = {(r.ride_id, r.is_start): r.line for r in exports.export_ride_lines(spark, path).collect()}
    assert got == expected
    fares = read_table(spark, path, "ride_fares").dropDuplicates(["ride_id"]).collect()
    expected_f = {r.ride_id: ",".join([str(r.ride_id), str(r.taxi_id), str(r.driver_id), utc(r.start_time),
                                       r.payment_type, *[shortest_float(v) for v in (r.tip, r.tolls, r.total_fare)]])
                  for r in fares}
    got_f = {r.ride_id: r.line for r in exports.export_fare_lines(spark, path).collect()}
    assert got_f == expected_f
    enriched = {(r.ride_id, r.is_start): r.line for r in exports.export_enriched_ride_lines(spark, path).collect()}
    for k, line in enriched.items():
        assert line.startswith(expected[k] + ",")
    msgs = exports.cleansed_rides_to_topic(spark, path).collect()
    assert len(msgs) == len(enriched)
    for m in msgs:
        rid, tag = bytes(m.key).decode().split(",")
        assert bytes(m.value).decode() == expected[(int(rid), tag == "START")]


def java_hash(s: str) -> int:
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) % (1 << 32)
    return h


def wrap32(x: int) -> int:
    x %= 1 << 32
    return x - (1 << 32) if x >= 1 << 31 else x


def test_fare_quantiles_rank_error(spark):
    path = folder("sf0.01")
    totals = sorted(r.total_fare for r in read_table(spark, path, "ride_fares")
                    .dropDuplicates(["ride_id"]).select("total_fare").collect())
    n = len(totals)
    for r in metrics.fare_quantiles_approx(spark, path).collect():
        le = sum(1 for t in totals if t <= r.total_fare)
        lt = sum(1 for t in totals if t < r.total_fare)
        assert le >= (r.q - 0.01) * n and lt <= (r.q + 0.01) * n
        assert any(abs(t - r.total_fare) < 1e-6 for t in totals)


def _held_out_errors(data):
    train, test = data.randomSplit([0.8, 0.2], seed=3)
    model = predict.fit(train)
    scored = model.transform(test)
    mean = train.agg(F.avg("minutes")).first()[0]
    return scored.agg(F.avg((F.col("predicted_minutes") - F.col("minutes")) ** 2).alias("m"),
                      F.avg((F.lit(mean) - F.col("minutes")) ** 2).alias("b")).first()


def test_travel_time_model_learns_distance(spark):
    # made-up rides for the test: duration grows with distance plus noise
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        slon, slat = -74.0 + rng.random() * 0.25, 40.6 + rng.random() * 0.3
        elon, elat = -74.0 + rng.random() * 0.25, 40.6 + rng.random() * 0.3
        start = T0 + dt.timedelta(minutes=rng.randrange(7 * 24 * 60))
        km = math.hypot((elon - slon) * 84.3, (elat - slat) * 111.2)
        end = start + dt.timedelta(minutes=3 + 2.5 * km + rng.gauss(0, 2) ** 2)
        rows.append((i, False, start, end, slon, slat, elon, elat, 1, 1, 1, end, 0, i))
    data = predict.training_rides(spark.createDataFrame(rows, RIDE_EVENTS))
    err = _held_out_errors(data)
    assert err.m < 0.2 * err.b


def test_travel_time_model_no_worse_than_mean_on_tables(spark):
    data = predict.training_rides(read_table(spark, folder("sf0.01"), "ride_events"))
    err = _held_out_errors(data)
    assert err.m <= 1.02 * err.b


def test_float_layout_across_magnitudes(spark):
    from cabstream.functions.text import format_float
    rng = random.Random(9)
    # made-up floats from 1e-28 to 1e6, plus zero, negative zero and NaN
    xs = [float(np.float32(rng.uniform(-1, 1) * 10 ** rng.randint(-28, 6))) for _ in range(3000)]
    xs += [0.0, -0.0, 1e-4, 0.001, 0.00099999, 5.25, -73.9855, float("nan")]
    df = spark.createDataFrame([(x,) for x in xs], "v float")
    for r in df.select("v", format_float("v").alias("s")).collect():
        assert r.s == shortest_float(r.v), r.v


def test_feed_audits_use_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(scan, "TASK_ROWS", 100)
    rows = spark.range(1000).selectExpr("id % 700 AS ride_id", "id % 2 = 0 AS is_start", "int(id % 3) AS source_partition", "id AS seq", "timestamp_seconds(id) AS arrival_time")
    assert scan.dealt(rows, "ride_id").rdd.getNumPartitions() == 11
    fares = rows.where("seq < 700").drop("is_start")
    got = {(r.feed, r.source_partition): (r.rows, r.pairs) for r in pairing.pairs_by_partition(rows, fares).collect()}
    assert sum(n for (feed, _), (n, _) in got.items() if feed == "fares") == 700
    assert sum(n for (feed, _), (_, n) in got.items() if feed == "rides") == sum(n for (feed, _), (_, n) in got.items() if feed == "fares") == pairing.pair_once(rows, fares).count()
