"""Parse the user action log: ``user_id action [ignored...]`` split on single spaces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstream.functions.text import computed_once, is_integer, split_keep_inner


def parse_action_log(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(actions, quarantine).

    Lines split at every single space (so double spaces give empty tokens and a
    leading space gives an empty user); trailing empty tokens are dropped; tabs
    are ordinary characters.  A line is valid with at least two tokens and an
    integer user id.
    """
    tagged = computed_once(log, "__tok", split_keep_inner(F.col("line"), " "))
    tokens = F.col("__tok")
    valid = F.coalesce((F.size(tokens) >= 2) & is_integer(F.get(tokens, 0)), F.lit(False))
    good = tagged.filter(valid).select(
        "seq", "logged_at", F.get("__tok", 0).try_cast("bigint").alias("user_id"),
        F.get("__tok", 1).alias("action"))
    bad = tagged.filter(~valid).select("seq", "line")
    return good, bad
