"""Give "not modified" captures of a web archive the content they stand for.

A crawler that is told that a page has not changed archives a revisit without a body.
This finds the latest earlier full response for the same canonical URL, checks that it is
the version that the server confirmed, and merges the headers that such an answer may update.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstream.llm.texts import settle
from cabstream.operators.scan import Scan, ordered_scan, time_block

# Headers that a "not modified" answer may renew; all others describe the stored body.
RENEWED = ("age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: Column) -> Column:
    """One form for the usual spellings of an address; null counts as empty.

    Scheme, "www.", default port, fragment and a final slash do not matter, nor do the case of the
    host and the order of parameters.
    """
    url = F.regexp_replace(F.trim(F.coalesce(url, F.lit(""))), r"^(?i:https?)://(?i:www\.)?|#.*$", "")
    host = F.lower(F.regexp_replace(F.regexp_extract(url, r"^[^/?]*", 0), r":(80|443)$", ""))
    path = F.regexp_replace(F.regexp_extract(url, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(url, r"\?(.*)$", 1), "&")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _header(headers: str, name: str) -> Column:
    return F.try_element_at(F.col(headers), F.lit(name))


def _lower_names(headers: Column) -> Column:
    """Headers by lower-case name; of names that differ in case alone, the first in order counts."""
    pairs = F.array_sort(F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))))
    names = F.array_distinct(F.transform(pairs, lambda e: F.lower(e["key"])))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.get(F.filter(pairs, lambda e: F.lower(e["key"]) == n), F.lit(0))["value"]))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Every revisit with the response it refers to.

    ``captures`` has ``record_id``, ``url``, ``captured_at``, ``status``, ``headers`` (map) and
    ``body``; other columns are ignored.  Status 200 is a full response and 304 a revisit; others
    play no part.  Returns ``record_id``, ``url``, ``captured_at``, ``outcome``, ``response_id``,
    ``headers`` and ``body``.  The outcome is

    - ``resolved``: an ETag (weak or strong) that both have is equal or, if not both have one, a
      Last-Modified that both have;
    - ``unconfirmed``: there is an earlier response, but no validator confirms it;
    - ``missing``: there is none.

    Only resolved revisits have headers and a body.  Of responses at one time, the one with the
    greater record_id is later; a response at the revisit's own time counts if its record_id is
    smaller.  Record ids must be unique; captures without an id or a time are left out, and exact
    copies of a capture give one row.
    """
    known = captures.where("record_id is not null and captured_at is not null and status in (200, 304)")
    slim = settle(known.select("record_id", "captured_at", "status", F.xxhash64(canonical_url(F.col("url"))).alias("page")).distinct())
    response = F.when(F.col("status") == 200, F.struct("captured_at", "record_id"))
    # the scan cuts the history of a page into stretches of time, so that one busy page is no single task
    found = (ordered_scan(slim, ["page"], ["captured_at", "record_id"], time_block("captured_at", 86_400_000_000), [Scan("latest", "max", response, inclusive=False)])
             .where("status = 304").select("record_id", F.col("latest.record_id").alias("response_id")))

    full = known.where("status = 200").select(F.col("record_id").alias("response_id"), canonical_url(F.col("url")).alias("page"), _lower_names(F.col("headers")).alias("stored"), "body").dropDuplicates(["response_id"])
    revisits = known.where("status = 304").select("record_id", "url", "captured_at", _lower_names(F.col("headers")).alias("fresh")).dropDuplicates(["record_id"])
    joined = revisits.join(found, "record_id").join(full, "response_id", "left")

    def tag(headers: str) -> Column:
        return F.regexp_replace(_header(headers, "etag"), r"^W/", "")

    same = F.coalesce(tag("stored") == tag("fresh"), _header("stored", "last-modified") == _header("fresh", "last-modified"), F.lit(False))
    same = same & (F.col("page") == canonical_url(F.col("url")))
    outcome = F.when(F.col("response_id").isNull(), "missing").when(same, "resolved").otherwise("unconfirmed")
    renewed = F.map_filter("fresh", lambda k, v: k.isin(*RENEWED))
    merged = F.map_concat(F.map_filter("stored", lambda k, v: ~F.map_contains_key(renewed, k)), renewed)
    resolved = F.col("outcome") == "resolved"
    return joined.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "outcome", "response_id", F.when(resolved, merged).alias("headers"), F.when(resolved, F.col("body")).alias("body"))
