"""Fleet, funnel and overlong rides on small cases made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cabstream.operators import patterns, predict
from cabstream.plans import reports
from cabstream.schemas import RIDE_HISTORY
from tests.conftest import folder

NOON = dt.datetime(2013, 1, 1, 12)


def at(minutes: float) -> dt.datetime:
    return NOON + dt.timedelta(minutes=minutes)


def ride(ride_id, taxi, is_start, start, end, start_point=(-73.9, 40.7), end_point=(-73.9, 40.7)) -> tuple:
    return ride_id, is_start, at(start), at(end), *start_point, *end_point, 1, taxi, 7, at(end), 0, ride_id


def plain_utilisation(rides: list[tuple]) -> dict:
    """Taxis, busy minutes and peak of each hour of made-up rides in whole minutes, counted minute by minute."""
    under_way = Counter((minute, r[9]) for r in set(rides) if not r[1] for minute in range(int((r[2] - NOON).total_seconds()) // 60, int((r[3] - NOON).total_seconds()) // 60))
    out = {}
    for hour in {minute // 60 for minute, _ in under_way}:
        here = {k: n for k, n in under_way.items() if k[0] // 60 == hour}
        peak = max(sum(n for (m, _), n in here.items() if m == minute) for minute, _ in here)
        out[at(60 * hour)] = len({taxi for _, taxi in here}), float(len(here)), peak
    return out


def km_between(a, b) -> float:
    lon, lat, to_lon, to_lat = map(math.radians, (*a, *b))
    return 2 * 6371 * math.asin(math.sqrt(math.sin((to_lat - lat) / 2) ** 2 + math.cos(lat) * math.cos(to_lat) * math.sin((to_lon - lon) / 2) ** 2))


def funnel_by_hand(actions, path, limit):
    """Tries every chain of steps."""
    reached = {}
    for user, seq, when, action in actions:
        if action != path[0]:
            continue
        chains = [(seq, when)]
        reached.setdefault((when.date(), 1), set()).add(user)
        for step, wanted in enumerate(path[1:], 2):
            chains = [(s, t) for u, s, t, a in actions if u == user and a == wanted and any(s > before for before, _ in chains)]
            reached.setdefault((when.date(), step), set())
            if any(t <= when + limit for _, t in chains):
                reached[when.date(), step].add(user)
    return {(day, step, path[step - 1], len(users)) for (day, step), users in reached.items()}


@pytest.mark.parametrize("path", [("login", "view", "book", "pay"), ("login", "view", "view"), ("login",)])
def test_funnel_equals_all_chains(spark, path):
    rng = random.Random(7)
    # times are out of order now and then
    actions = [(rng.randint(1, 12), n, NOON + dt.timedelta(minutes=20 * n + rng.choice([0, 0, 0, -900, 900])), rng.choice(["login", "view", "book", "pay", "share"])) for n in range(300)]
    df = spark.createDataFrame(actions, "user_id long, seq long, logged_at timestamp, action string")
    got = patterns.booking_funnel(df, path, limit_seconds=10 * 3600, block_rows=40)
    assert {tuple(r) for r in got.collect()} == funnel_by_hand(actions, path, dt.timedelta(hours=10))


def test_usual_times_are_close_and_long_rides_stand_out(spark):
    got = reports.overlong_rides(spark, folder("sf0.001"))
    assert got.where("expected_minutes is null or expected_minutes <= 0 or overlong != (minutes > 3 * expected_minutes)").count() == 0
    middle = got.agg(F.median("minutes")).first()[0]
    off, spread = got.agg(F.median(F.abs(F.col("minutes") - F.col("expected_minutes"))), F.median(F.abs(F.col("minutes") - middle))).first()
    assert off <= 0.4 * spread


def test_a_ride_has_no_part_in_its_own_usual_time(spark):
    rng = random.Random(3)

    def trip(n: int, minutes: float | None = None) -> tuple:
        dx, dy, start = rng.uniform(-0.1, 0.1), rng.uniform(-0.1, 0.1), n * 37
        usual = 3 + 300 * math.hypot(dx, dy)
        return n, at(start), at(start + (minutes or usual)), -73.9, 40.7, -73.9 + dx, 40.7 + dy

    rows = [trip(n) for n in range(400)]
    rows[7] = (*rows[7][:2], rows[7][1] + dt.timedelta(hours=9), *rows[7][3:])
    longer = [*rows]
    longer[7] = (*rows[7][:2], rows[7][1] + dt.timedelta(hours=19), *rows[7][3:])
    results = [{r.ride_id: r for r in predict.overlong_rides(spark.createDataFrame(t, RIDE_HISTORY)).collect()} for t in (rows, longer)]
    assert results[0][7].expected_minutes == pytest.approx(results[1][7].expected_minutes, rel=1e-9)
    assert results[0][7].overlong and sum(r.overlong for r in results[0].values()) == 1
    one = predict.overlong_rides(spark.createDataFrame(rows[:1], RIDE_HISTORY)).collect()
    assert len(one) == 1 and one[0].expected_minutes is None
