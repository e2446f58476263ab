"""Spark session helpers: a sensible local session and the shared checkpoint folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for timestamp_ntz arithmetic,
# adaptive execution (runtime broadcast decisions, partition coalescing to
# about 128 MB per shuffle partition, and skew-join splitting), 256 MB scan
# splits, and Arrow for the few pandas-backed operators. On a cluster, start
# ``spark.sql.shuffle.partitions`` high (a few per core) and let adaptive
# execution coalesce it.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "faultscope",
                  driver_memory: str = "8g") -> SparkSession:
    """A local session for tests and single-machine runs.

    On a cluster, build the session with the cluster's own settings instead;
    the jobs only read ``spark.checkpoint.dir`` from it.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", driver_memory)
        .config("spark.driver.bindAddress", "127.0.0.1")
        .config("spark.driver.host", "127.0.0.1")
    )
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a scratch one only when none is configured.

    A cluster names a shared, fault-tolerant folder in ``spark.checkpoint.dir``;
    jobs write their lineage cuts and run outputs below it. Only a session with
    no such setting (a test or a laptop) gets a fresh temporary folder, and only with a local
    master: the executors of a cluster could not see it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if configured:
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    if current:
        return current
    if not re.fullmatch(r"local(\[[^]]*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="faultscope-ckpt-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the checkpoint folder for one run of a job's outputs."""
    return os.path.join(ensure_checkpoint_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df):
    """Reliable checkpoint of ``df`` into the shared checkpoint folder (eager).

    Used where a result feeds several jobs or an iterative algorithm, so a
    lost executor recomputes from the checkpoint, not from the raw tables.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


# With this setting Spark removes the shuffle files of a query when the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_freed(spark: SparkSession):
    """Each query of the ``with`` block removes its shuffle files when it ends, not when Spark's driver next collects garbage."""
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def _write_table(df, folder: str, by: list[str] = ()):
    """Write ``df`` to the new ``folder`` and read it from there; the shuffle files of the write go when it ends."""
    with shuffles_freed(df.sparkSession):
        df.write.partitionBy(*by).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)


def stored(df, by: list[str] = ()):
    """``df`` written as a table to a new run folder, and read from there.

    For large tables that several jobs read in part: each job then reads only the columns it uses and, with
    ``by``, only the groups it asks for, where :func:`cut_lineage` keeps and reads whole rows.
    """
    return _write_table(df, run_folder(df.sparkSession, "stored"), by)


@contextmanager
def stored_meanwhile(df):
    """``df`` as :func:`stored` keeps it, but only for the ``with`` block: the table is removed at its end."""
    folder = run_folder(df.sparkSession, "stored")
    try:
        yield _write_table(df, folder)
    finally:
        remove_folder(df.sparkSession, folder)


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through Hadoop's file system API (local, HDFS or object stores)."""
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path``, in order; none if it does not exist."""
    fs, hpath = _file_system(spark, path)
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hpath) if entry.isDirectory()) if fs.exists(hpath) else []


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller wrote in this run."""
    fs, hpath = _file_system(spark, path)
    fs.delete(hpath, True)
