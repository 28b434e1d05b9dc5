"""Session defaults and the shared work folder that jobs write into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]",
    app_name: str = "keyfold",
    shuffle_partitions: int = 8,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the settings every keyfold job assumes.

    UTC session time (log timestamps are UTC), AQE on so that shuffle
    partition counts and skewed joins are re-planned at run time, RocksDB for
    streaming state so that state larger than memory spills to disk, a few
    concurrent file writers per task so that writes split into a handful of
    outputs (topics, quarantine) need not sort their rows first, and the web
    UI off.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.maxConcurrentOutputFileWriters", "8")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for k, v in (extra_conf or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without that
    setting gets a fresh temporary folder, which is then set as its checkpoint
    folder; on a cluster a machine-local folder would be wrong, so the setting
    is required there.
    """
    conf = spark.sparkContext.getConf()
    configured = conf.get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder every executor can reach before running keyfold jobs"
        )
    local = tempfile.mkdtemp(prefix="keyfold-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def workspace(spark: SparkSession, job: str) -> str:
    """A path of its own for one run of ``job`` under the shared folder; Spark creates it on writing."""
    root = shared_dir(spark)
    return f"{root}/keyfold/{job}/{uuid.uuid4().hex}"
