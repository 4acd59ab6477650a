"""Session construction and the shared folder used for checkpoints and scratch output."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Streaming state (running totals, seen positions) lives in RocksDB on local disk, with a fixed share
# of memory per executor however many keys there are, and each batch checkpoints only its changes.
# Counting the state's rows would cost another lookup for every update.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Settings every job relies on: UTC session time, adaptive execution with skew handling, and a
# broadcast threshold that only applies to sides whose size Spark has measured.
DEFAULT_CONF = {
    # ANSI arithmetic: a 64-bit sum that overflows fails the job instead of wrapping around.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ui.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    **STATE_CONF,
    # Checkpoint files of finished iterations are removed once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


# Added on a cluster (any master other than local). Shuffles start with many partitions, which
# adaptive execution coalesces toward the advisory size, so a large shuffle never has to fit in
# a few hundred tasks and a small one does not run thousands of empty tasks. Scan splits are
# large because every row is parsed by regular expressions anyway.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "16000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1g",
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
}


def build_session(master: str | None = None, app_name: str = "tallyloom",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for the jobs; ``master`` is only set when given.

    Settings in ``conf`` win over the defaults. When the session runs on a cluster, the cluster
    settings are applied too, except those already set by ``conf`` or ``spark-submit``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if not spark.sparkContext.master.startswith("local"):
        submitted = spark.sparkContext.getConf()
        for key, value in CLUSTER_CONF.items():
            if key not in (conf or {}) and not submitted.contains(key):
                spark.conf.set(key, value)
    return spark


@contextmanager
def session_settings(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Apply ``conf`` to the session for the length of a ``with`` block."""
    before = spark.conf.getAll
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in conf:
            if key in before:
                spark.conf.set(key, before[key])
            else:
                spark.conf.unset(key)


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints, taken from ``spark.checkpoint.dir``.

    When the setting is absent and the session runs in local mode, a fresh local folder is made
    and registered as the checkpoint folder. On a cluster the setting is required, because a
    machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyloom-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused location under the shared folder for one run's intermediate output."""
    return f"{shared_dir(spark).rstrip('/')}/tallyloom-{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet under the shared folder, and read from there.

    This cuts its lineage: a lost executor costs a read of the stored rows, not the work behind
    them. The files are removed when the application ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
