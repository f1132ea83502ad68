"""Zones of neighbouring busy cells, late ends and shifts on small cases made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from cabstream.operators import trips, zones
from cabstream.plans import reports, taxi
from tests.conftest import folder

NOON = dt.datetime(2013, 1, 1, 12)
PLACES = "cell int, pop_cnt long, window_start timestamp, window_end timestamp, is_start boolean"
RIDES = ("ride_id long, is_start boolean, start_time timestamp, end_time timestamp, start_lon float, start_lat float, end_lon float, end_lat float, "
         "passenger_cnt short, taxi_id long, driver_id long, arrival_time timestamp, source_partition int, seq long")
FARES = "ride_id long, total_fare float, tip float"


def at(minutes: float) -> dt.datetime:
    return NOON + dt.timedelta(minutes=minutes)


def ride(ride_id: int, start: float, end: float, arrival: float, is_start: bool = False) -> tuple:
    return ride_id, is_start, at(start), at(end), -73.9, 40.7, -73.9, 40.7, 1, 5, 7, at(arrival), 0, ride_id


def test_zones_join_neighbours_but_not_across_the_edge(spark):
    busy = [(50040, 30, True), (50041, 50, True), (50292, 50, True), (249, 21, True), (250, 22, True), (50040, 40, False)]
    busy += [(1000 + 251 * k, 21, False) for k in range(40)]
    df = spark.createDataFrame([(cell, n, at(0), at(15), start) for cell, n, start in busy], PLACES)
    got = {(r.is_start, r.zone, r.cells, r.pop_cnt, r.peak_cell) for r in zones.busy_zones(df).collect()}
    assert got == {(True, 50040, 3, 130, 50041), (True, 249, 1, 21, 249), (True, 250, 1, 22, 250), (False, 50040, 1, 40, 50040), (False, 1000, 40, 840, 1000)}
    assert zones.busy_zones(df.limit(0)).collect() == []


def test_zones_hold_every_busy_cell(spark):
    path = folder("sf0.01")
    assert reports.busy_zones(spark, path).agg({"cells": "sum"}).first()[0] == taxi.popular_places(spark, path).count()


def test_late_ends_raise_an_alert(spark):
    rows = [ride(1, 0, 0, 1, True), ride(1, 0, 100, 120), ride(2, 0, 0, 1, True), ride(2, 0, 100, 120.5), ride(3, 0, 0, 1, True),
            ride(4, 0, 0, 150, True), ride(4, 0, 100, 140), ride(5, 0, 10, 500)]
    got = {(r.ride_id, r.alert_time, r.end_arrival) for r in trips.long_ride_alerts(spark.createDataFrame(rows + rows[:3], RIDES)).collect()}
    assert got == {(2, at(120), at(120.5)), (3, at(120), None)}


def test_shifts_end_with_a_pause_after_all_earlier_rides(spark):
    rides = [ride(1, 0, 100, 101), ride(2, 10, 20, 21), ride(3, 129, 140, 141), ride(4, 170, 180, 181), ride(5, 300, 290, 301)]
    fares = [(1, 10.0, 1.0), (1, 10.0, 1.0), (3, -4.0, 0.5), (9, 7.0, 7.0)]
    got = trips.driver_shifts(spark.createDataFrame(rides + rides[:2], RIDES), spark.createDataFrame(fares, FARES)).collect()
    assert {(r.shift_start, r.shift_end, r.rides, r.takings, r.tips) for r in got} == {(at(0), at(140), 3, 6.0, 1.5), (at(170), at(180), 1, 0.0, 0.0)}


def plain_shifts(rides: list[tuple], gap: float) -> Counter:
    """The shifts of made-up rides one after the other: (driver, start, end, rides)."""
    shifts, busy = {}, {}
    for number, _, start, end, *rest in sorted(set(rides), key=lambda r: (r[2], r[0])):
        driver = rest[6]
        mine = shifts.setdefault(driver, [])
        if not mine or start >= busy[driver] + dt.timedelta(seconds=gap):
            mine.append([start, end, 0])
        busy[driver] = max(busy.get(driver, end), end)
        mine[-1][1], mine[-1][2] = max(mine[-1][1], end), mine[-1][2] + 1
    return Counter((driver, *shift) for driver, mine in shifts.items() for shift in mine)


@pytest.mark.parametrize("gap", [0, 1800])
def test_shifts_go_on_over_many_hours(spark, gap):
    rng = random.Random(gap)
    rides = []
    for n in range(400):
        start = rng.randrange(0, 6000, 5)
        # rides without length, usual ones, and a few that outlast others in later hours
        end = start + rng.choice([0, 0, 5, 10, 20, 300 if n % 20 == 0 else 15])
        rides.append((*ride(n, start, end, end)[:10], rng.choice([1, 1, 1, 2, 3, None]), at(end), 0, n))
    fares = spark.createDataFrame([(n, 2.0, None) for n in range(0, 400, 2)], FARES)
    got = trips.driver_shifts(spark.createDataFrame(rides + rides[:50], RIDES), fares, gap).collect()
    assert Counter((r.driver_id, r.shift_start, r.shift_end, r.rides) for r in got) == plain_shifts(rides, gap)
    assert sum(r.takings for r in got) == 400 and {r.tips for r in got} == {0.0}


def test_shifts_move_each_ride_few_times(spark):
    shifts = trips.driver_shifts(spark.createDataFrame([ride(1, 0, 10, 11)], RIDES), spark.createDataFrame([(1, 10.0, 1.0)], FARES))
    # rides and fares by ride, then rides by driver and hour, then what is left of each hour by driver
    assert shifts._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 4
