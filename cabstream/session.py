"""Session settings the jobs rely on, and where lineage-cutting data may go."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC rendering of times, adaptive execution with
# skew-join splitting and partition coalescing, and no web UI.  What streams remember lies on
# disk, with logs of its changes, so it may outgrow the executors' memory.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "cabstream", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


# private checkpoint folders of local sessions, per SparkContext
_LOCAL_ROOTS: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` from the session.  Only a local session (tests,
    a laptop) may run without it: there one fresh private folder is created per
    SparkContext and reused by later calls (the setting itself cannot change at
    runtime).  On a cluster an unset value is an error, because a machine-local
    folder would not survive a lost executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        key = id(spark.sparkContext)
        if key not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="cabstream-ckpt-")
        root = _LOCAL_ROOTS[key]
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


# folders this process keeps tables of its own in, per SparkContext
_SETTLED: dict[int, str] = {}


def new_table_path(spark: SparkSession) -> str:
    """A new place under the shared checkpoint folder, which :func:`clear_settled` removes."""
    folder = _SETTLED.setdefault(id(spark.sparkContext), f"{checkpoint_root(spark).rstrip('/')}/tables-{uuid.uuid4().hex}")
    return f"{folder}/{uuid.uuid4().hex}"


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Later steps then neither repeat the work nor depend on shuffle files of
    executors that may be lost.
    """
    path = new_table_path(df.sparkSession)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def clear_settled(spark: SparkSession) -> None:
    """Remove the tables this session keeps for itself.  Call it when their results have been written elsewhere."""
    folder = _SETTLED.pop(id(spark.sparkContext), None)
    if folder:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
