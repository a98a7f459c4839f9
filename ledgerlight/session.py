"""Session settings and shared storage locations.

The caller owns the :class:`SparkSession`.  Jobs that need scratch storage
(lineage cuts, streaming checkpoints, intermediate tables) take it from the
session's ``spark.checkpoint.dir`` so that on a cluster everything lands in the
shared folder the cluster names.  Only a local session without that setting
gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings the jobs are designed for: UTC clock, adaptive execution with
# runtime broadcast conversion and skew-join splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.shuffle.partitions": "200",
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "ledgerlight", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    try:
        master = spark.sparkContext.master
    except Exception:  # Spark Connect sessions have no SparkContext
        master = spark.conf.get("spark.master", "")
    return str(master).startswith("local")


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:  # Spark Connect sessions have no SparkContext
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session (or the checkpoint folder
    already set on its SparkContext).  Only a local session with neither gets
    a fresh temporary folder of its own; a cluster session without one is an
    error, because a machine-local folder is not visible to other executors.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or _context_checkpoint_dir(spark)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="ledgerlight-")
        try:
            spark.conf.set(CHECKPOINT_DIR_KEY, root)
        except Exception:
            pass
    try:
        sc = spark.sparkContext
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
    except Exception:
        pass
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def join_path(*parts: str) -> str:
    """Join path parts with '/', keeping any URI scheme of the first part."""
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])
