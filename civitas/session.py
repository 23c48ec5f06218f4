"""Session settings the jobs are tuned for, and where jobs may write intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Settings every job benefits from: adaptive execution re-plans joins and partition counts
# from runtime sizes and splits skewed shuffle partitions (one municipality holds about a
# tenth of all payments); decimal arithmetic stays ANSI so bad casts fail loudly.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming counters keep one state entry per (municipality, person) pair ever seen.
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
    # Checkpointed intermediate data is removed once unused.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "civitas",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    On a cluster leave ``master`` unset and let the submitter choose it; size
    ``shuffle_partitions`` so one shuffle partition holds roughly 128-256 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory); jobs that
    cut lineage or stage intermediate tables write below it. Raises when none is set,
    because a machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the context's checkpoint directory at :func:`checkpoint_root` if it has none."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def delete_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job has made itself, on whatever file system it lies."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def kept_meanwhile(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` computed once and kept as a table in the checkpoint folder until the block ends.

    Every step inside the block reads the table, and a lost executor recomputes nothing before it.
    """
    spark = df.sparkSession
    folder = f"{checkpoint_root(spark)}/batch-{uuid.uuid4().hex}"
    try:
        df.write.parquet(folder)
        yield spark.read.schema(df.schema).parquet(folder)
    finally:
        delete_folder(spark, folder)


def use_rocksdb_state_store(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) rather than in the JVM heap.

    The choice is recorded in a query's checkpoint, so a query must keep it across restarts.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
