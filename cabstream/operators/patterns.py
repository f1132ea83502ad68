"""Two-step action patterns under a broadcast rule that is replaced over time.

An action matches when the user's immediately previous action equals the rule's
first action and this action equals its second, for the rule in force at the
action's time (the latest ``valid_from`` at or before it).  The previous action
comes from a skew-safe ordered scan per user; rules become validity intervals and
join on (first_action, second_action) plus the interval, so each action meets at
most the one rule in force.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstream.operators.scan import ROW_BLOCK, Scan, ordered_scan, row_block


def rule_intervals(rules: DataFrame) -> DataFrame:
    """Each rule with ``valid_to``, the next rule's ``valid_from`` (null for the last)."""
    w = Window.orderBy("valid_from", "rule_id")
    return rules.withColumn("valid_to", F.lead("valid_from").over(w))


def with_previous_action(actions: DataFrame, block_rows: int = ROW_BLOCK) -> DataFrame:
    return ordered_scan(actions, ["user_id"], ["seq"], row_block("seq", block_rows),
                        [Scan("prev_action", "lag", F.col("action")),
                         Scan("__i", "sum", F.lit(1).cast("long"))])


def action_pattern_matches(actions: DataFrame, rules: DataFrame,
                           block_rows: int = ROW_BLOCK) -> DataFrame:
    prev = with_previous_action(actions, block_rows).filter(F.col("__i") > 1)
    intervals = rule_intervals(rules).select("rule_id", "first_action", "second_action",
                                             "valid_from", "valid_to")
    cond = ((prev["prev_action"] == intervals["first_action"])
            & (prev["action"] == intervals["second_action"])
            & (prev["logged_at"] >= intervals["valid_from"])
            & (intervals["valid_to"].isNull() | (prev["logged_at"] < intervals["valid_to"])))
    return prev.join(intervals, cond, "inner").select(
        "seq", "user_id", "rule_id", "first_action", "second_action")


def booking_funnel(actions: DataFrame, path: tuple[str, ...] = ("login", "view", "book", "pay"), limit_seconds: int = 86400,
                   block_rows: int = ROW_BLOCK) -> DataFrame:
    """Per day, how many users get from a login (the first step of ``path``) to each later step.

    Other actions may lie between the steps; the last one comes at most ``limit_seconds`` after
    the login.  Going backwards through a user's actions, each row learns how soon after it a
    step can be reached: first the step alone, then with the step before it, and so on.
    """
    known = actions.where(F.col("action").isin(*path)).select("user_id", "action", "logged_at", (-F.col("seq")).alias("back"))
    # the scans keep maxima, so times are negative
    soonest = {last: -F.unix_micros("logged_at") for last in range(1, len(path))}
    for length in range(1, len(path)):
        scans = [Scan(f"{length}_steps_to_{last}", "max", F.when(F.col("action") == path[last - length + 1], soonest[last]), inclusive=False)
                 for last in range(length, len(path))]
        known = ordered_scan(known, ["user_id"], ["back"], row_block("back", block_rows), scans)
        soonest |= {last: F.col(f"{length}_steps_to_{last}") for last in range(length + 1, len(path))}
    reached = [F.lit(True)] + [F.coalesce(-F.col(f"{step}_steps_to_{step}") <= F.unix_micros("logged_at") + int(limit_seconds) * 1000000, F.lit(False))
                               for step in range(1, len(path))]
    day = F.date_from_unix_date(F.floor(F.unix_micros("logged_at") / 86400000000).cast("int"))
    users = known.where(F.col("action") == path[0]).groupBy(day.alias("day"), "user_id").agg(*[F.max(r).alias(f"reached_{i}") for i, r in enumerate(reached)])
    steps = F.array(*[F.struct(F.lit(i + 1).alias("step"), F.lit(action).alias("action"), F.count_if(f"reached_{i}").alias("users")) for i, action in enumerate(path)])
    return users.groupBy("day").agg(steps.alias("steps")).select("day", F.inline("steps"))
