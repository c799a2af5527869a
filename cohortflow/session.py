"""Spark session defaults and the shared folder for written tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings that suit the registry jobs: AQE re-plans joins and partition
# counts at run time and splits skewed join partitions; timestamps are UTC.  Streams
# keep their growing state in RocksDB, on disk, instead of in the executors' heaps.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}

WORK_DIR_CONF = "cohortflow.work.dir"


def build_session(app: str = "cohortflow", master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the defaults above, overridable by ``conf``."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none and runs in local mode, a fresh folder is
    created and set; on a cluster the setting is required, since a
    machine-local folder would not be shared by the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="cohortflow-checkpoints-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for tables that jobs write and read back: ``cohortflow.work.dir``
    if set, else a ``cohortflow`` folder under ``spark.checkpoint.dir``, the same
    in every session; without either, one under this session's own folder."""
    base = spark.conf.get(WORK_DIR_CONF, None)
    if not base:
        base = f"{(spark.conf.get('spark.checkpoint.dir', None) or checkpoint_dir(spark)).rstrip('/')}/cohortflow"
    return "/".join([base.rstrip("/"), *parts])
