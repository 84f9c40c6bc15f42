"""Session settings and shared working folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for. They are applied only where the
# session has no value of its own, so a cluster's configuration wins.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Fill in the settings of RECOMMENDED_CONF that the session lacks."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh temporary folder; a
    cluster session must name a shared folder itself.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="crmlake-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark)
    return os.path.join(root, "crmlake", job, uuid.uuid4().hex)


class RoundTables:
    """The written table of an iterative job's latest round.

    Every round goes to a new folder. Once that is complete, the folder of the
    round before is deleted, so the shared folder holds one round at a time.
    """

    def __init__(self, job: str):
        self._job = job
        self._folder: str | None = None

    def write(self, df: DataFrame) -> DataFrame:
        """Write the next round, which may read the last one, and return it as written."""
        spark = df.sparkSession
        before, self._folder = self._folder, work_dir(spark, self._job)
        df.write.parquet(self._folder)
        if before:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(before)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        return spark.read.schema(df.schema).parquet(self._folder)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and return a DataFrame reading it.

    This cuts the lineage, so later stages and recomputation after a lost
    executor start from the written data. The rows are persisted while being
    checkpointed, since writing a checkpoint otherwise computes them twice.
    """
    checkpoint_root(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new working folder as Parquet and return the written table.

    Spark plans joins with it from its real size, so a small lookup is
    broadcast and a large one is not.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
