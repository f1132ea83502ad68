"""Streaming jobs equal their batch forms; state and sinks survive a stop and restart."""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cabstream.operators import fares as fare_ops
from cabstream.operators import pairing, places, rides as ride_ops
from cabstream.schemas import TABLES
from cabstream.sources.tables import read_table, table_path
from cabstream.streaming import jobs
from tests.conftest import folder, norm_rows

PARTS = 4


def split_table(src: str, name: str, out: str, order: str, bounds=None, extra_rows=None) -> list:
    """Write ``name`` as PARTS files ordered by ``order`` with increasing modification times."""
    table = pq.read_table(table_path(src, name)).sort_by(order)
    os.makedirs(out, exist_ok=True)
    col = table.column(order).to_pylist()
    if bounds is None:
        bounds = [col[min(len(col) - 1, (i * len(col)) // PARTS)] for i in range(1, PARTS)]
    idx, start = [], 0
    for b in bounds:
        end = start
        while end < len(col) and col[end] < b:
            end += 1
        idx.append((start, end))
        start = end
    idx.append((start, len(col)))
    now = time.time() - 1000
    for i, (a, b) in enumerate(idx):
        path = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(a, b - a), path)
        os.utime(path, (now + i, now + i))
    if extra_rows is not None:
        path = os.path.join(out, f"part-{len(idx):03d}.parquet")
        pq.write_table(pa.Table.from_pylist(extra_rows, schema=table.schema), path)
        os.utime(path, (now + len(idx), now + len(idx)))
    return bounds


def run(query, timeout=240):
    query.awaitTermination(timeout)
    assert query.exception() is None, query.exception()


@pytest.fixture
def src():
    return folder("sf0.01")


def test_archive_survives_restart(spark, src, tmp_path):
    inp, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    split_table(src, "ride_events", inp, "seq")
    q = jobs.archive_rides(spark, inp, out, ck, max_files_per_trigger=1)
    deadline = time.time() + 120
    while len(q.recentProgress) < 2 and q.isActive and time.time() < deadline:
        time.sleep(0.2)
    q.stop()
    run(jobs.archive_rides(spark, inp, out, ck, max_files_per_trigger=1))
    got = spark.read.parquet(out)
    assert norm_rows(got.collect()) == norm_rows(read_table(spark, src, "ride_events").collect())


def _sentinel_ride(schema_row):
    far = dt.datetime(2014, 1, 1, tzinfo=dt.timezone.utc)
    return [dict(ride_id=-1, is_start=True, start_time=far, end_time=dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc),
                 start_lon=-73.98, start_lat=40.75, end_lon=-73.98, end_lat=40.75, passenger_cnt=1,
                 taxi_id=-1, driver_id=-1, arrival_time=far, source_partition=0, seq=10 ** 12)]


def test_popular_places_stream_equals_batch(spark, src, tmp_path):
    inp, out = str(tmp_path / "in"), str(tmp_path / "out")
    split_table(src, "ride_events", inp, "seq", extra_rows=_sentinel_ride(None))
    run(jobs.popular_places(spark, inp, out, str(tmp_path / "ck"), max_files_per_trigger=1, delay="1 day"))
    batch = places.popular_places(read_table(spark, src, "ride_events"))
    assert norm_rows(spark.read.parquet(out).collect()) == norm_rows(batch.collect())


def test_cleanse_stream_equals_batch(spark, src, tmp_path):
    inp, out = str(tmp_path / "in"), str(tmp_path / "out")
    split_table(src, "ride_events", inp, "seq")
    run(jobs.cleanse_rides(spark, inp, out, str(tmp_path / "ck"), max_files_per_trigger=2))
    batch = ride_ops.cleanse(read_table(spark, src, "ride_events"))
    assert norm_rows(spark.read.parquet(out).collect()) == norm_rows(batch.collect())


def test_driver_counts_upserts(spark, src, tmp_path):
    inp, table = str(tmp_path / "in"), str(tmp_path / "table")
    split_table(src, "ride_events", inp, "seq")
    ck = str(tmp_path / "ck")
    q = jobs.driver_event_counts(spark, inp, table, ck, max_files_per_trigger=1)
    deadline = time.time() + 120
    while len(q.recentProgress) < 2 and q.isActive and time.time() < deadline:
        time.sleep(0.2)
    q.stop()
    run(jobs.driver_event_counts(spark, inp, table, ck, max_files_per_trigger=1))
    got = jobs.read_upserted(spark, table, ["driver_id"])
    batch = ride_ops.driver_event_counts(read_table(spark, src, "ride_events"))
    assert norm_rows(got.select("driver_id", "cnt").collect()) == norm_rows(batch.collect())


def test_taxi_status_board_survives_a_restart(spark, src, tmp_path):
    inp, table, ck = str(tmp_path / "in"), str(tmp_path / "table"), str(tmp_path / "ck")
    split_table(src, "ride_events", inp, "seq")
    q = jobs.taxi_status_board(spark, inp, table, ck, max_files_per_trigger=1)
    deadline = time.time() + 60
    while len(q.recentProgress) < 2 and q.isActive and time.time() < deadline:
        time.sleep(0.2)
    q.stop()
    run(jobs.taxi_status_board(spark, inp, table, ck, max_files_per_trigger=1))
    batch = ride_ops.taxi_status(read_table(spark, src, "ride_events"))
    got = jobs.read_upserted(spark, table, ["taxi_id"]).select(batch.columns)
    assert norm_rows(got.collect()) == norm_rows(batch.collect())


def test_top_tipped_chained_windows_stream_equals_batch(spark, src, tmp_path):
    inp, out = str(tmp_path / "in"), str(tmp_path / "out")
    far = dt.datetime(2014, 1, 1, tzinfo=dt.timezone.utc)
    sentinel = [dict(ride_id=-1, taxi_id=-1, driver_id=-1, start_time=far, payment_type="CSH", tip=0.0,
                     tolls=0.0, total_fare=1.0, arrival_time=far, source_partition=0, seq=10 ** 12)]
    split_table(src, "ride_fares", inp, "seq", extra_rows=sentinel)
    run(jobs.top_tipped_driver(spark, inp, out, str(tmp_path / "ck"), size="1 hour", delay="1 day",
                               max_files_per_trigger=1))
    batch = fare_ops.top_tipped_driver(read_table(spark, src, "ride_fares"), "1 hour")
    assert norm_rows(spark.read.parquet(out).collect()) == norm_rows(batch.collect())


def test_pair_once_stream_equals_batch(spark, src, tmp_path):
    rin, fin, out = str(tmp_path / "rides"), str(tmp_path / "fares"), str(tmp_path / "out")
    bounds = split_table(src, "ride_events", rin, "arrival_time")
    split_table(src, "ride_fares", fin, "arrival_time", bounds=bounds)
    run(jobs.pair_once(spark, rin, fin, out, str(tmp_path / "ck"), max_files_per_trigger=1))
    batch = pairing.pair_once(read_table(spark, src, "ride_events"), read_table(spark, src, "ride_fares"))
    assert norm_rows(jobs.pairs_only(spark.read.parquet(out)).collect()) == norm_rows(batch.collect())


def test_pair_once_with_ttl_evicts_state(spark, src, tmp_path):
    rin, fin, out = str(tmp_path / "rides"), str(tmp_path / "fares"), str(tmp_path / "out")
    bounds = split_table(src, "ride_events", rin, "arrival_time")
    split_table(src, "ride_fares", fin, "arrival_time", bounds=bounds)
    q = jobs.pair_once(spark, rin, fin, out, str(tmp_path / "ck"), ttl_seconds=120,
                       max_files_per_trigger=1, dedupe_delay="10 minutes")
    run(q)
    written = spark.read.parquet(out)
    got = norm_rows(jobs.pairs_only(written).collect())
    rides, fares = read_table(spark, src, "ride_events"), read_table(spark, src, "ride_fares")
    batch = norm_rows(pairing.pair_once(rides, fares, ttl_seconds=120).collect())
    # every streamed pair is a pair of the batch rule; the stream can only miss pairs
    # whose rows arrived later than the watermark delay
    assert not (got - batch)
    assert sum(got.values()) >= 0.95 * sum(batch.values())
    expired = {(r.ride_id, r.fare_seq if r.ride_seq is None else r.ride_seq) for r in written.filter("kind = 'expired'").collect()}
    batch = pairing.expired_waiting_rows(rides, fares, ttl_seconds=120).collect()
    # the last ten minutes are still open in the stream
    end = max(r.arrival_time for r in batch) - dt.timedelta(minutes=10)
    assert expired and len(expired - {(r.ride_id, r.seq) for r in batch}) <= 0.02 * len(expired)
    assert len(expired) >= 0.95 * sum(r.arrival_time < end for r in batch)


@pytest.mark.parametrize("order", ["seq", "source_partition"])
def test_pairs_by_partition_in_any_interleaving(spark, src, tmp_path, order):
    rin, fin, table = str(tmp_path / "r"), str(tmp_path / "f"), str(tmp_path / "table")
    split_table(src, "ride_events", rin, order)
    split_table(src, "ride_fares", fin, order)
    run(jobs.pairs_by_partition(spark, rin, fin, table, str(tmp_path / "ck"), max_files_per_trigger=1))
    batch = pairing.pairs_by_partition(read_table(spark, src, "ride_events"), read_table(spark, src, "ride_fares"))
    assert norm_rows(jobs.read_pairs_by_partition(spark, table).select(*batch.columns).collect()) == norm_rows(batch.collect())


def test_sorted_clock_stream_is_ordered(spark, src, tmp_path):
    inp, out = str(tmp_path / "in"), str(tmp_path / "out")
    split_table(src, "clock_events", inp, "seq")
    run(jobs.sorted_clock_events(spark, inp, out, str(tmp_path / "ck"), max_files_per_trigger=1))
    rows = spark.read.parquet(out).orderBy("batch_id", "event_time", "seq").collect()
    times = [r.event_time for r in rows]
    assert times == sorted(times)
    seqs = [r.seq for r in rows]
    assert len(seqs) == len(set(seqs)) and len(seqs) > 0.9 * read_table(spark, src, "clock_events").count()


def write_feed_files(spark, src: str, feed: str, out: str) -> None:
    """Write the feed's lines back as gzip text files, one per original file, in name order."""
    import gzip
    rows = read_table(spark, src, "feed_lines").filter(F.col("feed") == feed).orderBy("file", "line_no").collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file, []).append(r.line)
    now = time.time() - 1000
    for i, (name, lines) in enumerate(sorted(by_file.items())):
        path = os.path.join(out, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with gzip.open(path, "wt", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
        os.utime(path, (now + i, now + i))


@pytest.mark.parametrize("feed", ["rides", "fares"])
def test_feed_file_ingest_equals_batch(spark, src, tmp_path, feed):
    from cabstream.plans import feeds as feed_jobs
    from cabstream.streaming.feeds import ingest_feed
    inp = str(tmp_path / "in")
    write_feed_files(spark, src, feed, inp)
    run(ingest_feed(spark, inp, feed, str(tmp_path / "valid"), str(tmp_path / "bad"), str(tmp_path / "ck"), max_files_per_trigger=1))
    good, bad = (feed_jobs.ride_lines if feed == "rides" else feed_jobs.fare_lines)(spark, src)
    assert norm_rows(spark.read.parquet(str(tmp_path / "valid")).drop("run", "batch_id").collect()) == norm_rows(good.collect())
    assert norm_rows(spark.read.parquet(str(tmp_path / "bad")).drop("run", "batch_id").collect()) == norm_rows(bad.collect())


def test_tasks_share_a_plain_file_and_keep_its_line_numbers(spark, tmp_path):
    from cabstream.streaming.feeds import ingest_feed, number_lines, split_lines
    # lines made up for the test, none of which is a ride
    texts = {"a.csv": [f"{n}," + "x" * (n % 70) for n in range(1, 4001)], "b/c.csv": ["", "one\r", "", "last"], "empty.csv": []}
    for name, lines in texts.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("\n".join(lines).encode())
    expected = {(name, n, line) for name, lines in texts.items() for n, line in enumerate(lines, 1)}
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        raw = split_lines(spark.read, str(tmp_path / "in"))
        assert raw.where("file = 'a.csv'").select(F.spark_partition_id()).distinct().count() > 3
        lines, kept = number_lines(raw)
        assert {tuple(r) for r in lines.collect()} == expected
        kept.unpersist()
        run(ingest_feed(spark, str(tmp_path / "in"), "rides", str(tmp_path / "valid"), str(tmp_path / "bad"), str(tmp_path / "ck")))
        bad = spark.read.parquet(str(tmp_path / "bad")).select("file", "line_no", "line")
        assert sorted(map(tuple, bad.collect())) == sorted(expected)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_popular_places_from_files_stream_equals_batch(spark, src, tmp_path):
    from cabstream.plans import feeds as feed_jobs
    from cabstream.streaming.feeds import popular_places_from_files
    inp = str(tmp_path / "in")
    write_feed_files(spark, src, "rides", inp)
    # a far-future line closes every window
    extra = os.path.join(inp, "rides", "zz-sentinel.csv")
    with open(extra, "w") as fh:
        fh.write("-1,START,2014-01-01 00:00:00,1970-01-01 00:00:00,-73.98,40.75,-73.98,40.75,1,1,1\n")
    os.utime(extra, (time.time(), time.time()))
    q, qq = popular_places_from_files(spark, inp, str(tmp_path / "out"), str(tmp_path / "bad"),
                                      str(tmp_path / "ck"), delay="1 day", max_files_per_trigger=1)
    run(q)
    run(qq)
    batch = feed_jobs.popular_places_from_files(spark, src)
    assert norm_rows(spark.read.parquet(str(tmp_path / "out")).collect()) == norm_rows(batch.collect())


def test_rides_with_fares_stream_equals_batch(spark, src, tmp_path):
    rin, fin, out = str(tmp_path / "rides"), str(tmp_path / "fares"), str(tmp_path / "out")
    bounds = split_table(src, "ride_events", rin, "arrival_time")
    split_table(src, "ride_fares", fin, "arrival_time", bounds=bounds)
    run(jobs.rides_with_fares(spark, rin, fin, out, str(tmp_path / "ck"),
                              max_files_per_trigger=1))
    batch = pairing.rides_with_fares(read_table(spark, src, "ride_events"), read_table(spark, src, "ride_fares"))
    assert norm_rows(spark.read.parquet(out).collect()) == norm_rows(batch.collect())


def test_running_driver_counts_stream_equals_batch(spark, src, tmp_path):
    inp, out = str(tmp_path / "in"), str(tmp_path / "out")
    split_table(src, "ride_events", inp, "seq")
    run(jobs.running_driver_counts(spark, inp, out, str(tmp_path / "ck"), max_files_per_trigger=1))
    batch = ride_ops.running_driver_counts(read_table(spark, src, "ride_events"))
    assert norm_rows(spark.read.parquet(out).drop("run", "batch_id").collect()) == norm_rows(batch.collect())


def test_action_patterns_stream_equals_batch(spark, src, tmp_path):
    from cabstream.operators.patterns import action_pattern_matches
    from cabstream.sources.actions import parse_action_log
    inp, out = str(tmp_path / "in"), str(tmp_path / "out")
    split_table(src, "action_log", inp, "seq")
    rules = read_table(spark, src, "action_rules")
    run(jobs.action_pattern_matches(spark, inp, table_path(src, "action_rules"), out, str(tmp_path / "ck"), max_files_per_trigger=1))
    batch = action_pattern_matches(parse_action_log(read_table(spark, src, "action_log"))[0], rules)
    assert norm_rows(spark.read.parquet(out).drop("run", "batch_id").collect()) == norm_rows(batch.collect())


def test_late_reading_takes_its_place_in_the_average(spark, tmp_path):
    inp, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    start = dt.datetime(2013, 1, 1, tzinfo=dt.timezone.utc)
    batches = [[(1, 0, 2), (2, 1800, 6)], [(3, 900, 4), (3, 900, 4)], [(4, 30000, 1)], [(5, 2700, 0), (6, 30900, 3)], [(7, 90000, 1)]]
    os.makedirs(inp)
    got = {}
    for i, rows in enumerate(batches):
        table = pa.Table.from_pylist([{"reading_id": n, "key": "a", "event_time": start + dt.timedelta(milliseconds=ms), "value": None, "amount": amount}
                                      for n, ms, amount in rows], schema=pa.schema([("reading_id", pa.int64()), ("key", pa.string()),
                                                                                    ("event_time", pa.timestamp("us", "UTC")), ("value", pa.float64()), ("amount", pa.int64())]))
        pq.write_table(table, os.path.join(inp, f"part-{i}.parquet"))
        # every file is a run of its own, so what a key has so far must survive a restart
        run(jobs.expiring_average(spark, inp, out, ck, delay="20 seconds"))
        if os.path.exists(out):
            got = {r.reading_id: r.running_avg for r in spark.read.parquet(out).collect()}
    # the fifth reading is later than the delay
    assert got == {1: 2.0, 3: 3.0, 2: 4.0, 4: 1.0, 6: 2.0}


def test_topic_word_counts_upserts(spark, src, tmp_path):
    from cabstream.plans import topics as topic_jobs
    inp, table = str(tmp_path / "in"), str(tmp_path / "table")
    split_table(src, "topic_messages", inp, "offset")
    msgs = spark.readStream.schema(TABLES["topic_messages"]).option("maxFilesPerTrigger", 1).parquet(inp)
    run(jobs.topic_word_counts(msgs, table, str(tmp_path / "ck")))
    got = jobs.read_upserted(spark, table, ["name"])
    assert norm_rows(got.select("name", "cnt").collect()) == norm_rows(topic_jobs.topic_word_counts(spark, src).collect())


def test_ingest_writes_valid_and_quarantine(spark, src, tmp_path):
    from cabstream.plans import feeds as feed_jobs
    valid, quarantine = feed_jobs.write_ingested_feed(spark, src, "fares", str(tmp_path / "fares"))
    good, bad = feed_jobs.fare_lines(spark, src)
    assert norm_rows(spark.read.parquet(valid).collect()) == norm_rows(good.collect())
    assert norm_rows(spark.read.parquet(quarantine).collect()) == norm_rows(bad.collect())
    lines = read_table(spark, src, "feed_lines").filter("feed = 'fares'").count()
    assert good.count() + bad.count() == lines


def test_watermarked_windows_stream_reports_drops(spark, src, tmp_path):
    from cabstream.plans import audits as audit_jobs
    inp, out = str(tmp_path / "in"), str(tmp_path / "out")
    split_table(src, "ride_events", inp, "seq", extra_rows=_sentinel_ride(None))
    q = jobs.watermarked_ride_windows(spark, inp, out, str(tmp_path / "ck"), max_files_per_trigger=1)
    run(q)
    got = {r.window_start: r.events for r in spark.read.parquet(out).collect()}
    batch = {r.window_start: r.events for r in audit_jobs.watermarked_ride_windows(spark, src).collect()}
    # the table is one file, so the batch job drops nothing; kept and dropped rows of the stream add up to the same
    assert sum(got.get(k, 0) for k in batch) + jobs.dropped_by_watermark(q) == sum(batch.values())
    assert all(got.get(k, 0) <= events for k, events in batch.items())


def test_cleansing_observes_stage_counts(spark, src, tmp_path):
    from cabstream.plans import metrics as metric_jobs
    counts = metric_jobs.cleanse_with_observed_counts(spark, src, str(tmp_path / "clean"))
    expected = {r.stage: r.rows for r in metric_jobs.observed_row_counts(spark, src).collect()}
    assert counts == expected
    assert spark.read.parquet(str(tmp_path / "clean")).count() == expected["cleansed"]


def test_popular_places_sql_over_stream_equals_batch(spark, src, tmp_path):
    inp, out = str(tmp_path / "in"), str(tmp_path / "out")
    split_table(src, "ride_events", inp, "seq", extra_rows=_sentinel_ride(None))
    run(jobs.popular_places_sql(spark, inp, out, str(tmp_path / "ck"), delay="1 day", max_files_per_trigger=1))
    batch = places.popular_places(read_table(spark, src, "ride_events"))
    assert norm_rows(spark.read.parquet(out).collect()) == norm_rows(batch.collect())


def test_fare_stream_view_windows(spark, src, tmp_path):
    inp, out = str(tmp_path / "in"), str(tmp_path / "out")
    far = dt.datetime(2014, 1, 1, tzinfo=dt.timezone.utc)
    sentinel = [dict(ride_id=-1, taxi_id=-1, driver_id=-1, start_time=far, payment_type="CSH", tip=0.0,
                     tolls=0.0, total_fare=1.0, arrival_time=far, source_partition=0, seq=10 ** 12)]
    split_table(src, "ride_fares", inp, "seq", extra_rows=sentinel)
    jobs.register_fare_stream_view(spark, inp, delay="1 day", max_files_per_trigger=1)
    hourly = spark.sql("""SELECT window(event_time, '1 hour').end AS window_end, count(*) AS fares
                          FROM taxi_fares GROUP BY window(event_time, '1 hour')""")
    q = (hourly.writeStream.format("parquet").option("path", out).option("checkpointLocation", str(tmp_path / "ck"))
         .outputMode("append").trigger(availableNow=True).start())
    run(q)
    got = {r.window_end: r.fares for r in spark.read.parquet(out).collect()}
    ref = {r.window_end: r.fares for r in fare_ops.tips_per_driver(
        fare_ops.distinct_fares(read_table(spark, src, "ride_fares")), "1 hour")
        .groupBy("window_end").agg(F.sum("fares").alias("fares")).collect()}
    assert {k: v for k, v in got.items() if k in ref} == ref


def test_late_rows_count_by_default(spark, src, tmp_path):
    rides, fares = str(tmp_path / "rides"), str(tmp_path / "fares")
    split_table(src, "ride_events", rides, "seq")
    split_table(src, "ride_fares", fares, "seq")
    run(jobs.popular_places(spark, rides, str(tmp_path / "places"), str(tmp_path / "ck1"), max_files_per_trigger=1))
    got = jobs.read_upserted(spark, str(tmp_path / "places"), jobs.PLACE_KEYS).select(*places.OUT)
    assert norm_rows(got.collect()) == norm_rows(places.popular_places(read_table(spark, src, "ride_events")).select(*places.OUT).collect())
    run(jobs.top_tipped_driver(spark, fares, str(tmp_path / "tips"), str(tmp_path / "ck2"), max_files_per_trigger=1))
    got = jobs.read_top_tipped_driver(spark, str(tmp_path / "tips"))
    assert norm_rows(got.collect()) == norm_rows(fare_ops.top_tipped_driver(read_table(spark, src, "ride_fares")).collect())


def test_rules_that_land_later_apply_to_later_actions(spark, tmp_path):
    # actions and rules are made up for the test
    def land(name, *rows):
        spark.createDataFrame(list(rows), TABLES[name]).coalesce(1).write.mode("append").parquet(str(tmp_path / name))

    def action(seq, hour, line):
        return {"seq": seq, "logged_at": dt.datetime(2013, 1, 1, hour), "line": line}

    def rule(number, second, hour):
        return {"rule_id": number, "first_action": "login", "second_action": second, "valid_from": dt.datetime(2013, 1, 1, hour)}

    land("action_rules", rule(1, "pay", 1))
    land("action_log", action(1, 2, "7 login"), action(2, 2, "7 pay"))
    query = jobs.action_pattern_matches(spark, str(tmp_path / "action_log"), str(tmp_path / "action_rules"), str(tmp_path / "out"),
                                        str(tmp_path / "ck"), available_now=False)
    try:
        query.processAllAvailable()
        land("action_rules", rule(2, "quit", 3))
        land("action_log", action(3, 4, "7 login"), action(4, 4, "7 quit"), action(5, 4, "7 login"), action(6, 4, "7 pay"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert {(r.seq, r.rule_id) for r in spark.read.parquet(str(tmp_path / "out")).collect()} == {(2, 1), (4, 2)}


def test_pairs_from_raw_files_and_action_tables(spark, src, tmp_path):
    from cabstream.plans import feeds as feed_jobs
    from cabstream.streaming import feeds
    for feed in ("rides", "fares"):
        write_feed_files(spark, src, feed, str(tmp_path / feed))
    for query in feeds.rides_with_fares_from_files(spark, str(tmp_path / "rides"), str(tmp_path / "fares"), str(tmp_path / "pairs"), str(tmp_path / "bad"), str(tmp_path / "ck")):
        run(query)
    batch = feed_jobs.rides_with_fares_from_files(spark, src)
    assert norm_rows(feeds.read_pairs(spark, str(tmp_path / "pairs")).select(*batch.columns).collect()) == norm_rows(batch.collect())
    assert spark.read.parquet(str(tmp_path / "bad/rides")).count() == feed_jobs.ride_line_quarantine(spark, src).count()
    for query in feeds.ingest_actions(spark, table_path(src, "action_log") + "*", str(tmp_path / "actions"), str(tmp_path / "bad_actions"), str(tmp_path / "ck2")):
        run(query)
    assert norm_rows(spark.read.parquet(str(tmp_path / "actions")).drop("seq", "logged_at").collect()) == \
        norm_rows(feed_jobs.ingest_action_log(spark, src).drop("seq", "logged_at").collect())
    assert spark.read.parquet(str(tmp_path / "bad_actions")).count() == feed_jobs.action_log_quarantine(spark, src).count()


def test_broker_flagship_on_captured_messages(spark, src, tmp_path):
    from cabstream.plans import topics as topic_jobs
    inp, out = str(tmp_path / "in"), str(tmp_path / "out")
    far = dt.datetime(2014, 1, 1, tzinfo=dt.timezone.utc)
    sentinel = [dict(topic="rides", partition=0, offset=10 ** 12, timestamp=far, key=None,
                     value=b"-1,START,2014-01-01 00:00:00,1970-01-01 00:00:00,-73.98,40.75,-73.98,40.75,1,1,1")]
    split_table(src, "topic_messages", inp, "offset", extra_rows=sentinel)
    msgs = spark.readStream.schema(TABLES["topic_messages"]).option("maxFilesPerTrigger", 1).parquet(inp)
    q = jobs.popular_places_from_messages(msgs, out, str(tmp_path / "ck"), delay="1 day", topic="rides")
    run(q)
    batch = topic_jobs.kafka_popular_places(spark, src)
    assert norm_rows(spark.read.parquet(out).collect()) == norm_rows(batch.collect())
    skipped = sum(p.observedMetrics["rides_topic"]["skipped"] for p in q.recentProgress
                  if "rides_topic" in p.observedMetrics)
    assert skipped == topic_jobs.rides_topic_skipped(spark, src).count()


def test_cleansed_messages_and_words_view_on_streams(spark, src, tmp_path):
    from cabstream.plans import exports as export_jobs
    from cabstream.plans import topics as topic_jobs
    rin, out = str(tmp_path / "rides"), str(tmp_path / "out")
    split_table(src, "ride_events", rin, "seq")
    rides = spark.readStream.schema(TABLES["ride_events"]).option("maxFilesPerTrigger", 1).parquet(rin)
    q = (jobs.cleansed_ride_messages(rides).writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", str(tmp_path / "ck1")).trigger(availableNow=True).start())
    run(q)
    assert norm_rows(spark.read.parquet(out).collect()) == \
        norm_rows(export_jobs.cleansed_rides_to_topic(spark, src).collect())
    tin, wout = str(tmp_path / "topic"), str(tmp_path / "words")
    split_table(src, "topic_messages", tin, "offset")
    msgs = spark.readStream.schema(TABLES["topic_messages"]).option("maxFilesPerTrigger", 1).parquet(tin)
    jobs.register_words_view(msgs)
    q = (spark.sql("SELECT partition, offset, id, name FROM words").writeStream.format("parquet")
         .option("path", wout).option("checkpointLocation", str(tmp_path / "ck2")).trigger(availableNow=True).start())
    run(q)
    assert norm_rows(spark.read.parquet(wout).collect()) == \
        norm_rows(topic_jobs.words_topic_table(spark, src).collect())
