"""Session helpers: scratch locations and table loading.

Every job that writes takes its storage root as an argument.  Jobs that
need a private working area ask :func:`run_root` for a fresh folder under
the cluster's shared checkpoint directory (``spark.checkpoint.dir``), so
that executors on any host see the same files.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is unset (a local test session) a private folder is
    made and recorded in the session; a cluster session must set it.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="spokewise-")
        spark.conf.set(CHECKPOINT_CONF, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(path, "rdd"))
    return path


def run_root(spark: SparkSession, label: str) -> str:
    """A new, unused folder for one run of a job, under the shared folder."""
    return os.path.join(shared_dir(spark), "runs", f"{label}-{uuid.uuid4().hex[:12]}")


def run_tag(label: str) -> str:
    """A catalog-safe unique name for one run (database prefixes, views)."""
    return f"{label}_{uuid.uuid4().hex[:10]}"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


# Session settings the jobs are designed for.  They are applied when a
# session is built (``configure``), never changed on a running session.
SCALE_CONF = {
    # Re-plan at run time: coalesce small shuffle partitions, split skewed
    # ones, switch joins to broadcast when a side turns out small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # Aim shuffle partitions and written files at about 128 MB.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    # Broadcast only sides the optimizer estimates under 64 MB.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # Stream state (per day and station, per trip id) kept off-heap in RocksDB.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(builder, shuffle_partitions: int | None = None, extra: dict | None = None):
    """Apply :data:`SCALE_CONF` (and ``extra``) to a session builder.

    ``shuffle_partitions`` is the starting partition count before adaptive
    coalescing; size it so that one partition of the largest shuffle stays
    well inside an executor's memory (e.g. input bytes / 128 MB).
    """
    for key, value in {**SCALE_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
