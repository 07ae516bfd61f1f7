"""An upsert table on plain parquet: an append-only log of absolute values, read as latest-per-key.

Each micro-batch writes its rows into its own ``batch_id`` partition with
dynamic partition overwrite, so rewriting a batch after a failure replaces
exactly that batch's files.  Readers take, per key, the row of the largest
``batch_id``; a batch never holds two rows of one key because it comes from
an aggregation on that key.  Writes cost the size of the batch, not of the
table.  Every so often :func:`compact` folds the log into a snapshot; readers
start from the newest one and skip the files of the batches that it covers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from visitwise.operators.windows import first_per_key
from visitwise.sources.snapshots import read_latest, write_version

BATCH = "batch_id"
#: Folder of the snapshots inside a log; Spark skips names with an underscore when it reads the log.
SNAPSHOTS = "_snapshots"
COMPACT_EVERY = 50


def append_batch(df: DataFrame, root: str, batch_id: int, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write one batch's rows into the log at ``root``; returns them as stored."""
    out = df.withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, BATCH)
        .parquet(root)
    )
    spark = df.sparkSession
    return spark.read.schema(out.schema).parquet(root).where(F.col(BATCH) == int(batch_id)).drop(BATCH)


def _log(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Every row ever written to the log, with its ``batch_id``; a log without rows reads as empty."""
    full = StructType([*schema.fields, StructField(BATCH, LongType())])
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(root).select(*full.names)


def all_rows(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The rows of all batches, for logs whose rows never replace each other."""
    return _log(spark, root, schema).drop(BATCH)


def rows_before(spark: SparkSession, root: str, batch_id: int, schema: StructType) -> DataFrame:
    """The rows written by batches before ``batch_id``, so that a repeated batch does not see its own."""
    return _log(spark, root, schema).where(F.col(BATCH) < int(batch_id)).drop(BATCH)


def _latest(spark: SparkSession, root: str, keys: Sequence[str], schema: StructType) -> DataFrame:
    log = _log(spark, root, schema)
    snapshot = read_latest(spark, f"{root}/{SNAPSHOTS}")
    if snapshot is not None:
        # The last batch that a snapshot covers has its rows in it, as nothing newer replaced them.
        covered = snapshot.agg(F.max(BATCH)).first()[0]
        log = snapshot.select(*log.columns).union(log.where(F.col(BATCH) > covered)) if covered is not None else log
    return first_per_key(log, list(keys), [F.col(BATCH).desc()])


def current_rows(spark: SparkSession, root: str, keys: Sequence[str], schema: StructType) -> DataFrame:
    """The latest row of every key: from the newest snapshot, if there is one, and the batches after it.

    ``schema`` is that of the rows.  Where the log is partitioned, ``keys``
    should hold its partition columns, so that a filter on them spares files.
    """
    return _latest(spark, root, keys, schema).drop(BATCH)


def compact(spark: SparkSession, root: str, keys: Sequence[str], schema: StructType, partition_by: tuple[str, ...] = ()) -> str:
    """Write the current rows as a new snapshot inside the log's folder, for later reads to start from; returns its path."""
    return write_version(_latest(spark, root, keys, schema), f"{root}/{SNAPSHOTS}", partition_by=partition_by)


def compact_regularly(
    spark: SparkSession, root: str, batch_id: int, keys: Sequence[str], schema: StructType, partition_by: tuple[str, ...] = ()
) -> None:
    """Compact the log after every ``COMPACT_EVERY`` batches."""
    if (batch_id + 1) % COMPACT_EVERY == 0:
        compact(spark, root, keys, schema, partition_by)
