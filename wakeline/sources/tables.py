"""Readers for the typed input tables and the shared scratch location."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pins the session time zone to UTC, the zone of all report times."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads the Parquet table ``name`` stored under ``data_dir``."""
    use_utc(spark)
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def read_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed position reports: one row per received report."""
    return read_table(spark, data_dir, "positions")


def read_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Circular areas of interest (id, name, centre, radius in NM)."""
    return read_table(spark, data_dir, "areas")


def read_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV exports as one row per physical line: file_name, line_no, line."""
    return read_table(spark, data_dir, "report_lines")


def read_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery manifest: one row per delivery of a raw file."""
    return read_table(spark, data_dir, "report_files")


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder for this run under the cluster's shared checkpoint location.

    The location is the session's ``spark.checkpoint.dir`` (or the context's
    checkpoint directory). When neither is set, a folder on the default Hadoop
    file system is used; on a cluster whose default file system is each
    machine's own disk there is no shared place, which is an error.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        default_fs = context._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///")
        if default_fs.startswith("file:") and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = f"{default_fs.rstrip('/')}/tmp/wakeline" if not default_fs.startswith("file:") else "/tmp/wakeline"
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Writes a table once to the shared location and reads it back.

    Cuts lineage: later steps and retries after a lost executor read the files
    instead of computing the table again.
    """
    path = shared_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
