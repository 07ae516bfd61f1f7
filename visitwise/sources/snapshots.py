"""Versioned tables on plain parquet: each write is a new folder, committed by Spark's ``_SUCCESS``.

A reader only ever opens a version whose ``_SUCCESS`` marker exists, so a
write that fails half-way is invisible.  Rerunning a failed write reuses the
same version number and overwrites the partial files, so the outcome is the
same as if the first attempt had succeeded.  Old versions stay as history;
nothing here deletes data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PREFIX = "version="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` whose write has committed, ascending."""
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[len(PREFIX):]))
    return sorted(out)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{PREFIX}{version:08d}"


def write_version(df: DataFrame, root: str, version: int | None = None, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as the next version under ``root`` (or as ``version``) and return its path."""
    spark = df.sparkSession
    if version is None:
        done = committed_versions(spark, root)
        version = (done[-1] + 1) if done else 1
    path = version_path(root, version)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest committed version under ``root``, or None when there is none."""
    done = committed_versions(spark, root)
    if not done:
        return None
    return spark.read.parquet(version_path(root, done[-1]))
