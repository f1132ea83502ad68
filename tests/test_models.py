"""Randomised inputs with a hot key, small scan blocks, and sequential Python models giving the expected rows.

All rows here are made up for the tests by seeded random generators.
"""

from __future__ import annotations

import bisect
import datetime as dt
import random
from decimal import Decimal

from cabstream.operators import audit
from cabstream.operators.patterns import action_pattern_matches
from cabstream.schemas import ACTION_RULES, CLOCK_EVENTS

T0 = dt.datetime(2013, 1, 1)


def _key(rng):
    return "hot" if rng.random() < 0.35 else rng.choice(["a", "b", "B", " b", "c"])


def test_action_pattern_model(spark):
    rng = random.Random(2)
    acts = ["a", "b", "A", ""]
    rules = [(i + 1, rng.choice(acts), rng.choice(acts), T0 + dt.timedelta(seconds=50 * i + 10)) for i in range(6)]
    log = [(s, T0 + dt.timedelta(seconds=s // 2), 7 if rng.random() < 0.4 else rng.randrange(5), rng.choice(acts))
           for s in range(1, 700)]
    starts = [r[3] for r in rules]
    last, expected = {}, []
    for seq, at, user, action in log:
        i = bisect.bisect_right(starts, at) - 1
        if user in last and i >= 0 and (last[user], action) == (rules[i][1], rules[i][2]):
            expected.append((seq, user, rules[i][0], rules[i][1], rules[i][2]))
        last[user] = action
    actions = spark.createDataFrame(log, "seq bigint, logged_at timestamp, user_id bigint, action string")
    got = action_pattern_matches(actions, spark.createDataFrame(rules, ACTION_RULES), block_rows=23)
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)


def _readings(rng, n=900):
    rows, t = [], {}
    for rid in range(1, n + 1):
        key = _key(rng)
        t[key] = t.get(key, 0) + rng.choice([100, 300, 900, 1000, 1500])
        value = None if rng.random() < 0.05 else float(rng.randrange(-20, 20))
        amount = None if rng.random() < 0.05 else rng.randrange(-1000, 5000)
        rows.append((rid, key, T0 + dt.timedelta(milliseconds=t[key]), value, amount))
    return rows


def test_audit_models(spark):
    rng = random.Random(6)
    rows, now = [], 0.0
    for seq in range(1, 900):
        now += rng.random()
        part = 0 if rng.random() < 0.4 else rng.randrange(1, 4)
        ev = now - (rng.random() * 120 if rng.random() < 0.05 else rng.random())
        marker = rng.random() < 0.05
        declared = T0 + dt.timedelta(seconds=now - rng.random() * 30) if marker and rng.random() < 0.8 else None
        rows.append((seq, part, T0 + dt.timedelta(seconds=now), T0 + dt.timedelta(seconds=ev), marker, declared))
    df = spark.createDataFrame(rows, CLOCK_EVENTS)

    def model(value_of, bound):
        prior, out = {}, {}
        for r in rows:
            wm = prior.get(r[1])
            wm = None if wm is None else wm - bound
            out[r[0]] = (wm, wm is not None and r[3] <= wm)
            v = value_of(r)
            if v is not None and (r[1] not in prior or v > prior[r[1]]):
                prior[r[1]] = v
        return out

    zero = dt.timedelta(0)
    cases = [(audit.bounded_lateness(df, 3.5, block_rows=37), model(lambda r: r[3], dt.timedelta(seconds=3.5))),
             (audit.ascending_lateness(df, block_rows=37), model(lambda r: r[3], dt.timedelta(milliseconds=1))),
             (audit.marker_lateness(df, block_rows=37), model(lambda r: r[3] if r[4] else None, zero)),
             (audit.declared_lateness(df, block_rows=37), model(lambda r: r[5] if r[4] else None, zero))]
    for got, expected in cases:
        assert {r.seq: (r.watermark, r.is_late) for r in got.collect()} == expected
