"""Streams that correct themselves: earlier lines that arrive later, completed trips and alerts, and their tables."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from cabstream.operators import trips
from cabstream.plans import feeds as feed_jobs
from cabstream.schemas import TABLES
from cabstream.sources.tables import read_table
from cabstream.streaming import feeds, jobs
from cabstream.streaming.keyed_table import FOLD_AFTER, add_changes, latest, read_current, totals
from tests.conftest import folder, norm_rows
from tests.test_streaming import run, split_table

INSIDE, OUTSIDE = "-73.98,40.75,-73.98,40.75", "-70.0,40.75,-73.98,40.75"


def write_files(root: str, files: dict[str, list[str]]) -> list[tuple]:
    """Text files that arrive in the given order, and their lines as (file, line_no, line)."""
    os.makedirs(root)
    for k, (name, lines) in enumerate(files.items()):
        path = os.path.join(root, name)
        with open(path, "w") as out:
            out.write("\n".join(lines) + "\n")
        os.utime(path, (time.time() - 1000 + k,) * 2)
    return [(name, k + 1, line) for name, lines in files.items() for k, line in enumerate(lines)]


def lines_table(spark, path, rides: list[tuple], fares: list[tuple]) -> str:
    rows = [("rides", *r) for r in rides] + [("fares", *r) for r in fares]
    spark.createDataFrame(rows, TABLES["feed_lines"]).write.parquet(str(path / "feed_lines.parquet"))
    return str(path)


def ride(ride_id: int, where: str, minute: int = 0, driver: int = 1, tag: str = "START") -> str:
    """A made-up ride line."""
    return f"{ride_id},{tag},2013-01-01 00:{minute:02d}:00,1970-01-01 00:00:00,{where},1,{driver},{driver}"


def fare(ride_id: int, tip: float, driver: int = 1, second: int = 0) -> str:
    """A made-up fare line."""
    return f"{ride_id},{driver},{driver},2013-01-01 00:00:{second:02d},CSH,{tip},0.0,9.5"


# b.csv arrives before a.csv, whose lines come first
RIDES = {"b.csv": [ride(1, INSIDE), ride(2, INSIDE), ride(3, INSIDE, 1), ride(3, INSIDE, 2), ride(4, INSIDE, 3), "junk", ride(6, OUTSIDE)],
         "a.csv": [ride(1, OUTSIDE), ride(2, INSIDE, 20, 7), ride(5, INSIDE)], "c.csv": [ride(4, OUTSIDE), ride(5, INSIDE, 40), ride(6, INSIDE), ride(1, INSIDE)]}
FARES = {"b.csv": [fare(1, 5.0, 2), fare(2, 1.0, 3), fare(3, 0.0, 4, 30)], "a.csv": [fare(1, 0.5, 2), fare(2, 2.0, 1, 10), "1,2"], "c.csv": [fare(1, 99.0, 9), fare(9, 1.0)]}


@pytest.fixture
def lines(spark, tmp_path):
    return lines_table(spark, tmp_path, write_files(str(tmp_path / "rides"), RIDES), write_files(str(tmp_path / "fares"), FARES))


def test_first_ride_line_counts_in_any_order_of_arrival(spark, tmp_path, lines):
    out = str(tmp_path / "places")
    for query in feeds.popular_places_from_files(spark, str(tmp_path / "rides"), out, str(tmp_path / "bad"), str(tmp_path / "ck"), max_files_per_trigger=1):
        run(query)
    got = jobs.read_places(spark, out, threshold=0).groupBy("window_start").agg(F.sum("pop_cnt").alias("n")).collect()
    # ride 1 lies outside by its first line; 2 moved to minute 20; 3, 4 and 5 stay
    assert sorted((r.window_start.minute, r.n) for r in got) == [(0, 3), (10, 1), (15, 1), (20, 1), (50, 3), (55, 3)]
    from cabstream.operators import places
    from cabstream.sources.feeds import first_by_position, parse_ride_lines
    table = read_table(spark, lines, "feed_lines").where("feed = 'rides'")
    first = first_by_position(parse_ride_lines(table)[0], ["ride_id", "is_start"], ["file", "line_no"]).withColumn("cell", places.event_cell()).where("cell is not null")
    assert norm_rows(jobs.read_places(spark, out, threshold=0).collect()) == norm_rows(places.count_places(first, threshold=0).collect())


def test_first_fare_line_counts_in_any_order_of_arrival(spark, tmp_path, lines):
    for query in feeds.top_tipped_driver_from_files(spark, str(tmp_path / "fares"), str(tmp_path / "tips"), str(tmp_path / "bad"), str(tmp_path / "ck"), max_files_per_trigger=1):
        run(query)
    batch = feed_jobs.top_tipped_driver_from_files(spark, lines)
    got = jobs.read_first_tips(spark, str(tmp_path / "tips")).select(*batch.columns)
    assert norm_rows(got.collect()) == norm_rows(batch.collect())
    for query in feeds.rides_with_fares_from_files(spark, str(tmp_path / "rides"), str(tmp_path / "fares"), str(tmp_path / "pairs"), str(tmp_path / "bad2"), str(tmp_path / "ck2"), max_files_per_trigger=1):
        run(query)
    batch = feed_jobs.rides_with_fares_from_files(spark, lines)
    got = {r.ride_id: r for r in feeds.read_pairs(spark, str(tmp_path / "pairs")).collect()}
    assert norm_rows(feeds.read_pairs(spark, str(tmp_path / "pairs")).select(*batch.columns).collect()) == norm_rows(batch.collect())
    assert (got[1].start_lon, got[1].tip, got[2].driver_id) == (-70.0, 0.5, 7)


def stop_early(query) -> None:
    """Stop a query after its first micro-batch."""
    while query.isActive and not query.recentProgress:
        time.sleep(0.05)
    query.stop()


def test_ledger_and_alerts_are_completed_later(spark, tmp_path):
    src = folder("sf0.001")
    rides, fares = str(tmp_path / "rides"), str(tmp_path / "fares")
    far = read_table(spark, src, "ride_events").agg(F.max("arrival_time")).first()[0].replace(year=2014)
    last = {c: None for c in TABLES["ride_events"].names} | {"ride_id": -1, "is_start": False, "arrival_time": far}
    bounds = split_table(src, "ride_events", rides, "arrival_time", extra_rows=[last])
    split_table(src, "ride_fares", fares, "arrival_time", bounds=bounds)
    stop_early(jobs.trip_ledger(spark, rides, fares, str(tmp_path / "ledger"), str(tmp_path / "ck"), max_files_per_trigger=1))
    run(jobs.trip_ledger(spark, rides, fares, str(tmp_path / "ledger"), str(tmp_path / "ck"), max_files_per_trigger=1))
    batch = trips.trip_ledger(read_table(spark, src, "ride_events"), read_table(spark, src, "ride_fares"))
    got = jobs.read_upserted(spark, str(tmp_path / "ledger"), ["ride_id"]).where("ride_id != -1")
    assert norm_rows(got.select(*batch.columns).collect()) == norm_rows(batch.collect())

    # a short limit, so that many ENDs come after their alert
    stop_early(jobs.long_ride_alerts(spark, rides, str(tmp_path / "alerts"), str(tmp_path / "ck2"), limit_seconds=300, max_files_per_trigger=1))
    run(jobs.long_ride_alerts(spark, rides, str(tmp_path / "alerts"), str(tmp_path / "ck2"), limit_seconds=300, max_files_per_trigger=1))
    batch = trips.long_ride_alerts(read_table(spark, src, "ride_events"), limit_seconds=300)
    assert batch.where("end_arrival is not null").count() > 10 and batch.where("end_arrival is null").count() > 1
    got = jobs.read_upserted(spark, str(tmp_path / "alerts"), ["ride_id"]).select(*batch.columns)
    assert norm_rows(got.collect()) == norm_rows(batch.collect())


def test_keyed_table_folds_its_changes(spark, tmp_path):
    root, batches = str(tmp_path / "table"), 2 * FOLD_AFTER + 3
    with pytest.raises(FileNotFoundError):
        read_current(spark, root, latest(["k"]))
    for batch_id in range(batches):
        changes = spark.createDataFrame([("hot", batch_id), (None, batch_id), (f"k{batch_id % 3}", batch_id)], "k string, v long").coalesce(1)
        add_changes(changes, root, batch_id, latest(["k"]))
        add_changes(changes, root, batch_id, latest(["k"]))  # replayed
        add_changes(changes, root + "2", batch_id, totals(["k"], ["v"]))
    assert {tuple(r) for r in read_current(spark, root, latest(["k"])).collect()} == {("hot", 18), (None, 18), ("k0", 18), ("k1", 16), ("k2", 17)}
    sums = dict(map(tuple, read_current(spark, root + "2", totals(["k"], ["v"])).collect()))
    assert sums["hot"] == sums[None] == sum(range(batches)) == sums["k0"] + sums["k1"] + sums["k2"] + 0
    # a commit whose writer died halfway is passed over
    commits = sorted(f for f in os.listdir(root + "/_commits") if not f.startswith("."))
    with open(f"{root}/_commits/{int(commits[-1]) + 1:012d}", "w") as out:
        out.write('{"folders": [')
    assert read_current(spark, root, latest(["k"])).count() == 5
    add_changes(spark.createDataFrame([("new", 1)], "k string, v long"), root, batches, latest(["k"]))
    assert read_current(spark, root, latest(["k"])).count() == 6
    # what remains on disk doesn't grow with the number of batches
    assert len([f for f in os.listdir(root) if f != "_commits"]) <= 2 * FOLD_AFTER + 2
