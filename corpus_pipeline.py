"""From crawled documents to a training mix, one operator after the other.

Each stage reads what the stage before it has written.  Rows without a ``doc_id`` can't be
told apart and are left out by every stage; rows that repeat one count as one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabstream.llm.leaks import drop_leaks
from cabstream.llm.mixing import training_order
from cabstream.llm.near_copies import drop_near_copies
from cabstream.llm.quality import drop_low_quality
from cabstream.llm.secrets import mask_secrets
from cabstream.llm.texts import settle
from cabstream.sources.tables import table_path


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or unlike their language and source."""
    return drop_low_quality(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return drop_near_copies(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_leaks(docs, spark.read.parquet(table_path(folder, "benchmark")))


def secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask secrets in the texts."""
    return mask_secrets(docs.where("doc_id is not null"))


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the documents in training order, with sources at their target weights."""
    return training_order(docs)


STAGES = [
    ("quality", quality),
    ("near_copies", near_copies),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("mixing", mixing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for _, stage in STAGES[:-1]:
        docs = settle(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
