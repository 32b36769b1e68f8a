"""Spark session settings and the shared work folder.

Jobs that write tables or stream state need a folder every executor can
reach.  On a cluster that is the folder named by ``spark.checkpoint.dir``;
the library only reads it and never invents a machine-local one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings the library relies on: UTC for every timestamp, adaptive execution
# so shuffle partitions coalesce and skewed join partitions split at runtime.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # The alert stream keeps the keys of its alerts as state; RocksDB holds
    # them on local disk of the executors instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "perpscope",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def configure(spark: SparkSession) -> None:
    """Apply the runtime-settable part of the recommended settings."""
    for key in ("spark.sql.session.timeZone",
                "spark.sql.sources.partitionOverwriteMode"):
        spark.conf.set(key, RECOMMENDED_CONF[key])


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` or from the folder set with
    ``SparkContext.setCheckpointDir``.  On a cluster, raise when neither is
    set, because a guessed local path would not be visible to the other
    executors; only a local-mode session gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = sc.getConf().get("spark.checkpoint.dir", None)
        if folder:
            sc.setCheckpointDir(folder)
            folder = sc.getCheckpointDir()
    if not folder and sc.master.startswith("local"):
        # A single-machine session has no other executors to share with;
        # give it a fresh folder of its own.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir=tempfile.gettempdir()))
        folder = sc.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors before running jobs that write or stream")
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused sub-folder of the shared folder for one run."""
    return f"{shared_dir(spark)}/perpscope/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in
    the shared checkpoint folder.

    Used where one intermediate feeds several branches of a plan (a self
    join), so the branches read the stored rows instead of each recomputing
    the scan and shuffles behind them.  The rows are persisted while the
    checkpoint is written so they are computed only once; the checkpointed
    frame keeps the partitioning and ordering of ``df``, so later joins and
    windows on the same keys need no new shuffle.  A lost executor rereads
    the checkpoint files rather than the original input.
    """
    shared_dir(df.sparkSession)
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = df.checkpoint(eager=True)
    df.unpersist()
    return out


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
