"""Spark session and shared working-folder helpers.

Every job that has to persist intermediate state (checkpoints, stored tables,
saved models, stream progress) writes below one shared root: the folder the
cluster names in ``spark.checkpoint.dir``. On a cluster that setting must be
present, because executors can be lost at any time and only a shared file
system survives that. Only a local-mode session without the setting gets a
private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app: str = "quarry", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored state.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local-mode session without one gets a fresh private folder; any other
    session must be configured, since a machine-local folder would not survive
    the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, S3, ...) before running iterative or stateful jobs")
        root = tempfile.mkdtemp(prefix="quarry-checkpoints-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path below the shared root (not yet created)."""
    return f"{checkpoint_root(spark)}/quarry-work/{label}-{uuid.uuid4().hex}"


def materialize(df, label: str = "stage"):
    """Write ``df`` once as Parquet into the shared folder and read it back.

    This cuts the lineage (later steps never recompute the input, and a lost
    executor only costs re-reading files) and gives the planner exact sizes.
    Unlike an eager RDD checkpoint, the input is computed only once.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def materialize_in_small_batches(df, label: str = "stage", batch_bytes: int = 1 << 20):
    """``materialize`` for long rows that pass through Python on their way, such as whole pages.

    Every Python worker holds two Arrow batches at once and keeps their memory for later
    ones, so batches are cut at ``batch_bytes`` and not just at Spark's number of rows.
    """
    conf, key = df.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    before = conf.get(key, None)
    conf.set(key, str(batch_bytes))
    try:
        return materialize(df, label)
    finally:
        if before is None:
            conf.unset(key)
        else:
            conf.set(key, before)


def bucketed(df, path: str, key: str, buckets: int):
    """Write ``df`` as a table bucketed by ``key`` at ``path`` and read it back.

    Joins and aggregations of two tables bucketed the same way on their keys
    need no shuffle, so a table joined in every round of an iteration is
    shuffled once, here. The data lands in the shared folder, which also cuts
    the lineage and survives the loss of executors.
    """
    spark = df.sparkSession
    name = "quarry_" + uuid.uuid4().hex
    (df.repartition(buckets, key).write.mode("overwrite")
     .bucketBy(buckets, key).option("path", path).saveAsTable(name))
    return spark.table(name)
