"""Shared working folders and tables written to cut a job's lineage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def working_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run, on storage that every executor and the driver share.

    It lies under ``spark.checkpoint.dir``.  A session on a single machine may
    leave that unset and then uses the warehouse folder; on a cluster an unset
    folder is an error, because a machine-local one would lose data.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_working"
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back, so that later steps never recompute it."""
    path = working_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
