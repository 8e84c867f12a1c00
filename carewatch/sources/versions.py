"""Tables kept as numbered versions: each write adds a folder, nothing is removed.

A job run writes ``<table>/v000001``, the next run ``v000002``, and readers
take the highest version whose write finished. Rerunning a job therefore replaces what readers
see without deleting or appending to an earlier run's files, and a run that
fails half-way leaves the previous version whole. Folders are listed
through Hadoop's file-system API, so the same code works on local disks,
HDFS and object stores.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

VERSION = re.compile(r"^v(\d{6})$")


def subfolders(spark: SparkSession, folder: str, marker: str = "") -> list[str]:
    """Names of the folders below ``folder`` that hold ``marker``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(path) if status.isDirectory()
            and (not marker or fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), marker)))]


def versions(spark: SparkSession, table_dir: str, finished: bool = True) -> list[int]:
    """Version numbers below a table folder, ascending; by default those whose write finished."""
    found = (VERSION.match(name) for name in subfolders(spark, table_dir, "_SUCCESS" if finished else ""))
    return sorted(int(m.group(1)) for m in found if m)


def latest_path(spark: SparkSession, table_dir: str) -> str:
    """Folder of the newest version; raises if the table has none."""
    present = versions(spark, table_dir)
    if not present:
        raise FileNotFoundError(f"no version of {table_dir}")
    return f"{table_dir.rstrip('/')}/v{present[-1]:06d}"


def write_version(df: DataFrame, table_dir: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write a DataFrame as the next version of a table; returns its folder.

    The write refuses to touch an existing folder, so two concurrent writers
    cannot overwrite each other.
    """
    spark = df.sparkSession
    present = versions(spark, table_dir, finished=False)
    path = f"{table_dir.rstrip('/')}/v{(present[-1] + 1 if present else 1):06d}"
    df.write.mode("error").parquet(path, partitionBy=list(partition_by) or None)
    return path


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest version of a table."""
    return spark.read.parquet(latest_path(spark, table_dir))
