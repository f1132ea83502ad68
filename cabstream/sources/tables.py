"""Read the input tables with their fixed schemas, as batch or as a stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cabstream.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of ``<folder>/<name>.parquet`` with the table's explicit schema."""
    schema = TABLES.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, path: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a folder of Parquet files holding table ``name``.

    New files are picked up as they land; each micro-batch takes at most
    ``max_files_per_trigger`` files so state crosses batch boundaries.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)
