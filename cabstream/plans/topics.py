"""Jobs over broker messages: text values, the words table and counts, rides off a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstream.operators import places
from cabstream.sources import topics
from cabstream.sources.feeds import first_by_position, parse_ride_lines
from cabstream.sources.tables import read_table


def _messages(spark, folder):
    return read_table(spark, folder, "topic_messages")


def topic_text_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every message's value decoded as UTF-8 (null for null or invalid values)."""
    return topics.text_values(_messages(spark, folder))


def words_topic_table(spark: SparkSession, folder: str) -> DataFrame:
    """Valid ``id,name`` messages of the words topic, registered as the SQL table ``words``."""
    topics.word_rows(_messages(spark, folder)).createOrReplaceTempView("words")
    return spark.table("words")


def topic_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many valid words-topic messages carry each name."""
    return topics.word_counts(topics.word_rows(_messages(spark, folder)))


def ride_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed rides keyed by partition/offset, skipped messages) of the rides topic."""
    rides_topic = messages.filter(F.col("topic") == "rides")
    raw = F.col("value").cast("string")
    decoded = rides_topic.select("partition", "offset", F.when(
        F.col("value").isNotNull() & F.is_valid_utf8(raw), raw).alias("line"))
    undecodable = decoded.filter(F.col("line").isNull()).select("partition", "offset", "line")
    rides, rejected = parse_ride_lines(decoded.filter(F.col("line").isNotNull()),
                                       id_cols=("partition", "offset"))
    return rides, undecodable.unionByName(rejected)


def kafka_popular_places(spark: SparkSession, folder: str) -> DataFrame:
    """Popular places from ride lines on the rides topic (first message per event by partition, offset)."""
    rides, _skipped = ride_messages(_messages(spark, folder))
    located = rides.select("partition", "offset", "ride_id", "is_start", "event_time", places.event_cell().alias("cell"))
    events = first_by_position(located, ["ride_id", "is_start"], ["partition", "offset"])
    return places.count_places(events.where("cell is not null"))


def rides_topic_skipped(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of the rides topic that are null, not UTF-8 or not a valid ride line."""
    return ride_messages(_messages(spark, folder))[1]
