"""Broker messages: read a topic with explicit options, decode values, parse word rows.

The decoding works on any DataFrame shaped like a broker record
(topic, partition, offset, timestamp, key, value), whether it came from
``spark.readStream.format("kafka")`` or from a table of captured messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstream.functions.text import is_integer


def read_topic(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
               **options) -> DataFrame:
    """An unbounded stream of one topic.  Broker options are required, never defaulted."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def text_values(messages: DataFrame) -> DataFrame:
    """Values decoded as UTF-8 text; keys ignored.

    ``text`` is null for null values and for invalid UTF-8; ``is_utf8`` is false
    only for the latter.
    """
    raw = F.col("value").cast("string")
    ok = F.is_valid_utf8(raw)
    return messages.select(
        "topic", "partition", "offset",
        F.when(ok, raw).alias("text"),
        F.when(F.col("value").isNull(), F.lit(True)).otherwise(F.coalesce(ok, F.lit(False)))
        .alias("is_utf8"))


def valid_text(messages: DataFrame, topic: str) -> DataFrame:
    """Messages of ``topic`` with a non-null, valid UTF-8 value, as ``text``."""
    raw = F.col("value").cast("string")
    return (messages.filter((F.col("topic") == topic) & F.col("value").isNotNull())
            .withColumn("text", raw).filter(F.is_valid_utf8(F.col("text"))))


def word_rows(messages: DataFrame, topic: str = "words") -> DataFrame:
    """``id,name`` messages as (partition, offset, id, name); other messages are skipped."""
    t = valid_text(messages, topic)
    f = F.split(F.col("text"), ",", -1)
    ok = (F.size(f) == 2) & is_integer(F.get(f, 0), "int")
    return t.filter(ok).select("partition", "offset", F.get(f, 0).try_cast("int").alias("id"),
                               F.get(f, 1).alias("name"))


def word_counts(words: DataFrame) -> DataFrame:
    return words.groupBy("name").agg(F.count(F.lit(1)).alias("cnt"))
