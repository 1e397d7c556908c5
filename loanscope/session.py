"""Session settings and the shared working folder.

Jobs that write intermediate tables, checkpoints or outputs put them under the
folder the cluster names in ``spark.checkpoint.dir`` (a shared file system on a
cluster). The setting is read from the session; only a local session without
it gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(
    master: str | None = None,
    app_name: str = "loanscope",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
):
    """A session with the settings the reports assume (AQE on, UTC, no UI, RocksDB state).

    ``checkpoint_dir`` sets ``spark.checkpoint.dir`` when the deployment has
    not named a shared folder already.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Streaming dedupe and count state lives in RocksDB (off-heap, spills to
        # local disk, incremental checkpoints) rather than in executor memory.
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_KEY, checkpoint_dir)
    return builder.getOrCreate()


def _configured_root(spark: SparkSession) -> str | None:
    root = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if root:
        return root
    try:
        return spark.conf.get(CHECKPOINT_KEY, None)
    except Exception:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared working folder of this session, also registered as its checkpoint dir.

    Reads ``spark.checkpoint.dir`` from the session (or a directory already set
    on the SparkContext). A local-mode session without one gets a new folder
    under the system temp directory; a cluster session without one is an
    error, since executors need a shared folder.
    """
    sc = spark.sparkContext
    root = _configured_root(spark)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    existing = sc.getCheckpointDir()
    if existing:
        return existing
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder on a shared file system")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="loanscope-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the working folder for one run of ``name``."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
