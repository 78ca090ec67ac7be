"""Session settings the jobs rely on, and the shared work folder.

The library never creates a session; callers pass theirs. ``tune`` sets the
runtime SQL options that matter for these jobs: adaptive execution (runtime
re-planning, partition coalescing and skew-join splitting), run-time bloom
filters, a RocksDB state store for streaming state and the session time
zone. The shuffle partition count is left to the caller: set it high for
large inputs (about one partition per 128 MB of shuffled data) and adaptive
execution coalesces what turns out smaller. ``work_folder`` hands out fresh folders under the checkpoint
directory the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RUNTIME_OPTIONS = {
    # Re-plan at stage boundaries: coalesce small shuffle partitions towards
    # the advisory size, split skewed join partitions, switch joins to
    # broadcast when a side turns out small at run time.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let a selective join side prune the other side's scan at run time.
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    # Keep streaming state (dedup keys, aggregates) in RocksDB
    # on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Counting the rows of the state costs a look-up before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.session.timeZone": "UTC",
}


def tune(spark: SparkSession) -> SparkSession:
    for key, value in RUNTIME_OPTIONS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or an earlier ``setCheckpointDir``).
    Only a local-mode session without one gets a fresh folder of its own; a
    cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="crimelens-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job, under the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"
