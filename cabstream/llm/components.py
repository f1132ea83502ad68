"""Connected components of a graph of links, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstream.llm.texts import settle


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id`` (the smallest id reachable) of every id in the links (a, b).

    Each round points the neighbours of every id to the least of them, first those
    larger than the id and then those smaller; components become stars after a number
    of rounds that grows with the logarithm of their size.  Minima are aggregated
    before they are joined back, so an id with very many links is no burden to one task.
    """
    links = links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("to")).where("id > to").distinct()
    before = None
    while True:
        both = links.union(links.select("to", "id"))
        least = both.groupBy("id").agg(F.least(F.min("to"), F.col("id")).alias("least"))
        large = both.where("to > id").join(least, "id").select(F.col("to").alias("id"), F.col("least").alias("to")).where("id > to").distinct()
        least = large.groupBy("id").agg(F.min("to").alias("least"))
        small = large.join(least, "id")
        links = settle(small.select("id", F.col("least").alias("to")).union(small.where("to > least").select("to", "least")).distinct())
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "to"))).first()
        if state == before:
            break
        before = state
    return links.select("id", F.col("to").alias("component_id")).union(links.select("to", "to").distinct())
