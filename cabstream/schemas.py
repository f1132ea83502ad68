"""Fixed schemas of the input tables; nothing is inferred from data."""

from pyspark.sql import types as T

L, I, S, B = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType()
F32, F64, TS, SH = T.FloatType(), T.DoubleType(), T.TimestampType(), T.ShortType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RIDE_EVENTS = _struct(
    ("ride_id", L), ("is_start", B), ("start_time", TS), ("end_time", TS),
    ("start_lon", F32), ("start_lat", F32), ("end_lon", F32), ("end_lat", F32),
    ("passenger_cnt", SH), ("taxi_id", L), ("driver_id", L),
    ("arrival_time", TS), ("source_partition", I), ("seq", L))

RIDE_FARES = _struct(
    ("ride_id", L), ("taxi_id", L), ("driver_id", L), ("start_time", TS),
    ("payment_type", S), ("tip", F32), ("tolls", F32), ("total_fare", F32),
    ("arrival_time", TS), ("source_partition", I), ("seq", L))

FEED_LINES = _struct(("feed", S), ("file", S), ("line_no", L), ("line", S))

ACTION_LOG = _struct(("seq", L), ("logged_at", TS), ("line", S))

ACTION_RULES = _struct(("rule_id", L), ("first_action", S), ("second_action", S),
                       ("valid_from", TS))

WORD_STREAM = _struct(("seq", L), ("arrival_time", TS), ("channel", S), ("word", S), ("n", I))

READINGS = _struct(("reading_id", L), ("key", S), ("event_time", TS), ("value", F64),
                   ("amount", L))

LOOKUP_STORE = _struct(("key", S), ("fields", T.MapType(S, S, True)))

TOPIC_MESSAGES = _struct(("topic", S), ("partition", I), ("offset", L), ("timestamp", TS),
                         ("key", T.BinaryType()), ("value", T.BinaryType()))

CLOCK_EVENTS = _struct(("seq", L), ("source_partition", I), ("arrival_time", TS),
                       ("event_time", TS), ("has_watermark", B), ("watermark_time", TS))

RIDE_HISTORY = _struct(("ride_id", L), ("start_time", TS), ("end_time", TS),
                       ("start_lon", F32), ("start_lat", F32), ("end_lon", F32), ("end_lat", F32))

TABLES = {
    "ride_events": RIDE_EVENTS,
    "ride_fares": RIDE_FARES,
    "feed_lines": FEED_LINES,
    "action_log": ACTION_LOG,
    "action_rules": ACTION_RULES,
    "word_stream": WORD_STREAM,
    "readings": READINGS,
    "lookup_store": LOOKUP_STORE,
    "topic_messages": TOPIC_MESSAGES,
    "clock_events": CLOCK_EVENTS,
    "ride_history": RIDE_HISTORY,
}

# Parsed ride rows (the wire layout plus the event time).
RIDE_COLUMNS = ["ride_id", "is_start", "start_time", "end_time", "start_lon", "start_lat",
                "end_lon", "end_lat", "passenger_cnt", "taxi_id", "driver_id"]
FARE_COLUMNS = ["ride_id", "taxi_id", "driver_id", "start_time", "payment_type", "tip",
                "tolls", "total_fare"]
