"""Per-key state machines for ``applyInPandasWithState``.

Each function receives one key's new rows of a micro-batch, sorts them into
arrival order and advances the key's small state (a waiting row, a last action or
the best line so far).  State is kept in the checkpointed state store, so a restarted
query resumes exactly where it stopped.  Rows of one key are few per batch (one ride
or one user), so the per-row loop stays a small helper around Spark's keyed shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd

# kind is 'pair' for a completed pair, 'expired' for a waiting row evicted by its time-to-live
PAIR_OUT = "kind string, ride_id long, is_start boolean, ride_seq long, fare_seq long, paired_at_us long"
PAIR_STATE = "side int, seq long, is_start boolean, arrival_us long"


def pair_once_step(ttl_us: int | None):
    """State machine of the pair-once rule for one ride_id, with optional expiry.

    With a time-to-live the waiting row also carries an event-time timeout at its
    arrival plus the ttl; when the arrival-time watermark passes it, the row is
    evicted and reported as ``expired``, so rides that never complete hold no state.  A row
    that another one finds expired on arrival is reported in the same way.
    """
    cols = ["kind", "ride_id", "is_start", "ride_seq", "fare_seq", "paired_at_us"]

    def expired(ride_id, waiting) -> tuple:
        side, seq, is_start, arrival = waiting
        return "expired", ride_id, is_start, None if side else seq, seq if side else None, arrival

    def step(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            waiting = state.get
            state.remove()
            yield pd.DataFrame([expired(key[0], waiting)], columns=cols)
            return
        rows = pd.concat(list(batches), ignore_index=True)
        rows = rows.sort_values(["arrival_us", "side", "seq"], kind="mergesort")
        waiting = state.get if state.exists else None
        out = []
        for side, seq, is_start, arrival in zip(rows["side"], rows["seq"], rows["is_start"], rows["arrival_us"]):
            side, seq, arrival = int(side), int(seq), int(arrival)
            is_start = None if pd.isna(is_start) else bool(is_start)
            if ttl_us is not None and waiting is not None and waiting[3] < arrival - ttl_us:
                out.append(expired(key[0], waiting))
                waiting = None
            if waiting is not None and waiting[0] != side:
                if side == 1:
                    out.append(("pair", key[0], waiting[2], waiting[1], seq, arrival))
                else:
                    out.append(("pair", key[0], is_start, seq, waiting[1], arrival))
                waiting = None
            else:
                waiting = (side, seq, is_start, arrival)
        if waiting is None:
            state.remove()
        else:
            state.update(waiting)
            if ttl_us is not None:
                due_ms = (waiting[3] + ttl_us) // 1000
                state.setTimeoutTimestamp(max(due_ms, state.getCurrentWatermarkMs() + 1))
        yield pd.DataFrame(out, columns=cols)

    return step


PARTITION_OUT = "feed string, source_partition int, rows long, pairs long"
# arrival, seq and source partition of a ride's START, its END and its fare
PARTITION_STATE = ", ".join(f"{row}_{c} long" for row in ("start", "end", "fare") for c in ("us", "seq", "partition"))


def _rows_and_pairs(known: list) -> Counter:
    """How much a ride adds to the rows and pairs of each feed partition.

    Its fare pairs with the last event that arrived before it, else with the first one after it.
    """
    events, fare = [row for row in known[:2] if row], known[2]
    earlier = [row for row in events if fare and row[0] <= fare[0]]
    partner = None if not fare or not events else max(earlier) if earlier else min(events)
    counts = Counter()
    for feed, row in [*(("rides", row) for row in events), ("fares", fare)]:
        if row:
            counts[feed, row[2], "rows"] += 1
            counts[feed, row[2], "pairs"] += partner is not None and row in (partner, fare)
    return counts


def partition_pairs_step(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Correct the counts of feed partitions by what a ride's new rows change, in whatever order they arrive."""
    held = state.get if state.exists else (None,) * 9
    known = [None if held[i] is None else tuple(held[i:i + 3]) for i in (0, 3, 6)]
    before = _rows_and_pairs(known)
    for row in pd.concat(list(batches), ignore_index=True).itertuples(index=False):
        known[int(row.part)] = known[int(row.part)] or (int(row.arrival_us), int(row.seq), int(row.source_partition))
    state.update(tuple(x for row in known for x in (row or (None,) * 3)))
    after = _rows_and_pairs(known)
    changed = {(feed, partition) for feed, partition, _ in [*before, *after]}
    out = [(feed, partition, *[after[feed, partition, c] - before[feed, partition, c] for c in ("rows", "pairs")]) for feed, partition in sorted(changed)]
    yield pd.DataFrame([row for row in out if any(row[2:])], columns=["feed", "source_partition", "rows", "pairs"]).astype({"source_partition": "int32", "rows": "int64", "pairs": "int64"})


PREV_OUT = "seq long, logged_at timestamp, user_id long, action string, prev_action string"
PREV_STATE = "last_action string"


def previous_action_step(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Attach each action's previous action of the same user; the last one waits in state."""
    rows = pd.concat(list(batches), ignore_index=True).sort_values("seq", kind="mergesort")
    last = state.get[0] if state.exists else None
    actions = rows["action"].tolist()
    prev = [last] + actions[:-1]
    rows = rows.assign(prev_action=prev)
    state.update((actions[-1],))
    yield rows[["seq", "logged_at", "user_id", "action", "prev_action"]]


# What counts of a ride event or a fare: when, for whom (a cell or a driver), and how much.
FIRST_IN = ["ride_id", "is_start", "place", "number", "at_us", "who", "amount"]
FIRST_OUT = "is_start boolean, at_us long, who long, amount double, sign int"
FIRST_STATE = "place string, number long, at_us long, who long, amount double"


def first_line_step(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Count the line of a key that comes first by (place, number), taking back an earlier choice."""
    rows = [tuple(None if pd.isna(x) else x for x in row) for b in batches for row in b[FIRST_IN[2:]].itertuples(index=False)]
    best = min(rows, key=lambda row: row[:2])
    before = state.get if state.exists else None
    out = []
    if before is None or best[:2] < tuple(before[:2]):
        if before is not None:
            out.append((key[1], *before[2:], -1))
        out.append((key[1], *best[2:], 1))
        state.update((best[0], int(best[1]), int(best[2]), None if best[3] is None else int(best[3]), float(best[4])))
    yield pd.DataFrame(out, columns=["is_start", "at_us", "who", "amount", "sign"]).astype({"at_us": "Int64", "who": "Int64", "amount": "float64", "sign": "int32"})


ALERT_OUT = "ride_id long, taxi_id long, driver_id long, start_us long, alert_us long, end_us long"
ALERT_STATE = "taxi_id long, driver_id long, start_us long, alert_us long, end_us long"


def late_end_step(limit_us: int):
    """Alert when a ride's END has not arrived by its time, and again, with its arrival, when it does."""
    def step(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        taxi, driver, start, alert, end = state.get if state.exists else (None,) * 5
        known = end
        if not state.hasTimedOut:
            for row in pd.concat(list(batches), ignore_index=True).sort_values("arrival_us").itertuples(index=False):
                if not row.is_start:
                    end = int(row.arrival_us) if end is None else min(end, int(row.arrival_us))
                elif alert is None:
                    taxi, driver, start = int(row.taxi_id), int(row.driver_id), int(row.start_us)
                    alert = max(start + limit_us, int(row.arrival_us))
            # copies may follow, so what is known of a ride stays
            state.update((taxi, driver, start, alert, end))
        if alert is not None and end is None and not state.hasTimedOut:
            state.setTimeoutTimestamp(max(alert // 1000 + 1, state.getCurrentWatermarkMs() + 1))
        late = alert is not None and (state.hasTimedOut if end is None else end > alert)
        out = [(key[0], taxi, driver, start, alert, end)] if late and (end is None or end != known or state.hasTimedOut) else []
        yield pd.DataFrame(out, columns=["ride_id", "taxi_id", "driver_id", "start_us", "alert_us", "end_us"]).astype("Int64")

    return step
