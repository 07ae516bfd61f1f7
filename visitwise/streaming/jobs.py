"""Structured Streaming jobs over the appointment extracts and the change feed.

Stateful jobs keep their exact running state in Spark's state store (the
aggregation state is checkpointed with the query) and emit, per micro-batch,
the *absolute* new values of the keys that changed.  Those rows are appended
to an upsert log, one partition per batch id, written with dynamic partition
overwrite: replaying a batch after a failure rewrites the same partition with
the same rows, so nothing is applied twice.  The current table is the latest
row per key of that log (see :mod:`visitwise.streaming.upsert_log`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from visitwise.config import ReportConfig
from visitwise.schemas import AFTER_IMAGE_COLUMNS, APPOINTMENT, APPOINTMENT_UPDATES
from visitwise.sources.tables import new_run_dir
from visitwise.streaming.upsert_log import all_rows, append_batch, compact_regularly, current_rows, rows_before

UNTIL_CAUGHT_UP = {"availableNow": True}


def stream_path(location: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a one-file glob."""
    if location.endswith("/") or os.path.isdir(location) or not os.path.exists(location):
        return location
    head, tail = os.path.split(location)
    return os.path.join(head, tail[:-1] + f"[{tail[-1]}]")


def read_stream(spark: SparkSession, location: str, schema, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(location))


def _dirs(spark: SparkSession, purpose: str, sink: str | None, checkpoint: str | None) -> tuple[str, str]:
    base = None if (sink and checkpoint) else new_run_dir(spark, purpose)
    return sink or os.path.join(base, "sink"), checkpoint or os.path.join(base, "checkpoint")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def appointment_ingest_stream(
    spark: SparkSession,
    source: str,
    sink: str | None = None,
    checkpoint: str | None = None,
    trigger: dict = UNTIL_CAUGHT_UP,
    max_files: int | None = None,
) -> DataFrame:
    """Append appointment extracts to a raw table, writing each distinct row once.

    Each batch appends those of its rows that no earlier batch has written.
    Equal rows were loaded in the same month, so it is compared only with the
    stored rows of the months that it holds, and no state grows with the
    stream.  No row is dropped for lateness.
    """
    sink, checkpoint = _dirs(spark, "appointment-ingest", sink, checkpoint)
    month = F.date_format("loaded_at", "yyyy-MM")
    schema = StructType([*APPOINTMENT.fields, StructField("loaded_month", StringType())])

    def append(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("loaded_month", F.coalesce(month, F.lit("none")))
        months = [r[0] for r in batch.select("loaded_month").distinct().collect()]
        earlier = rows_before(spark, sink, batch_id, schema).where(F.col("loaded_month").isin(months))
        append_batch(batch.subtract(earlier), sink, batch_id, partition_by=("loaded_month",))

    q = (
        read_stream(spark, source, APPOINTMENT, max_files)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(append)
        .trigger(**trigger)
        .start()
    )
    _run(q)
    return all_rows(spark, sink, schema).select(*APPOINTMENT.names)


CHANGE_COLUMNS = ("csn", "change_id", "changed_at", *AFTER_IMAGE_COLUMNS)


def appointment_change_stream(
    spark: SparkSession,
    source: str,
    sink: str | None = None,
    checkpoint: str | None = None,
    trigger: dict = UNTIL_CAUGHT_UP,
    max_files: int | None = None,
) -> DataFrame:
    """Keep the current state of every changed encounter from the change feed as a stream.

    The state store holds, per ``csn``, the change with the largest
    ``change_id`` seen so far, so replayed rows and changes arriving after a
    later change of the same encounter do not alter it.  Deleted encounters
    are kept in the log as tombstones and left out of the current table.
    """
    sink, checkpoint = _dirs(spark, "appointment-changes", sink, checkpoint)
    changes = read_stream(spark, source, APPOINTMENT_UPDATES, max_files)
    latest = changes.groupBy("csn").agg(
        F.max(F.struct("change_id", "change_op", "changed_at", *AFTER_IMAGE_COLUMNS)).alias("__c")
    )
    flat = latest.select("csn", *[F.col(f"__c.{c}").alias(c) for c in ("change_id", "change_op", "changed_at", *AFTER_IMAGE_COLUMNS)])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, sink, batch_id)
        compact_regularly(spark, sink, batch_id, ["csn"], flat.schema)

    q = (
        flat.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
        .trigger(**trigger)
        .start()
    )
    _run(q)
    current = current_rows(spark, sink, ["csn"], flat.schema)
    return current.where(F.col("change_op") != F.lit("DELETE")).select(*CHANGE_COLUMNS)


def patient_visit_totals_stream(
    spark: SparkSession,
    source: str,
    sink: str | None = None,
    checkpoint: str | None = None,
    cfg: ReportConfig | None = None,
    trigger: dict = UNTIL_CAUGHT_UP,
    max_files: int | None = None,
) -> DataFrame:
    """Running completed-visit totals and first and last visit per patient, upserted by ``mrn``."""
    cfg = cfg or ReportConfig()
    sink, checkpoint = _dirs(spark, "patient-visit-totals", sink, checkpoint)
    rows = read_stream(spark, source, APPOINTMENT, max_files).where(
        (F.col("appt_status") == F.lit(cfg.completed_status)) & F.col("mrn").isNotNull()
    )
    totals = rows.groupBy("mrn").agg(
        F.count("csn").alias("completed_visits"),
        F.min("appt_date").alias("first_visit"),
        F.max("appt_date").alias("last_visit"),
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, sink, batch_id)
        compact_regularly(spark, sink, batch_id, ["mrn"], totals.schema)

    q = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
        .trigger(**trigger)
        .start()
    )
    _run(q)
    return current_rows(spark, sink, ["mrn"], totals.schema).select("mrn", "completed_visits", "first_visit", "last_visit")


def daily_completed_visits_stream(
    spark: SparkSession,
    source: str,
    sink: str | None = None,
    checkpoint: str | None = None,
    cfg: ReportConfig | None = None,
    trigger: dict = UNTIL_CAUGHT_UP,
    max_files: int | None = None,
) -> DataFrame:
    """Daily completed visits and distinct patients per center, updated as late rows arrive.

    The state store counts rows per (day, center, patient).  Each batch
    upserts the changed counts into a patient-day log and recomputes only the
    (day, center) rows it touched from that log, so a late row revises its
    own day and nothing else, and only the log's files of that month are read.
    No watermark: late rows count in full.
    """
    cfg = cfg or ReportConfig()
    sink, checkpoint = _dirs(spark, "daily-completed-visits", sink, checkpoint)
    detail, days = os.path.join(sink, "patient_days"), os.path.join(sink, "days")
    rows = read_stream(spark, source, APPOINTMENT, max_files).where(
        (F.col("appt_status") == F.lit(cfg.completed_status)) & F.col("appt_date").isNotNull()
    )
    cells = rows.groupBy(F.to_date("appt_date").alias("visit_day"), "center_name", "mrn").agg(
        F.count(F.lit(1)).alias("rows")
    )
    keys = ["visit_month", "visit_day", "center_name", "mrn"]
    result = StructType.fromDDL("visit_day date, center_name string, completed_rows bigint, patients bigint")

    cells = cells.withColumn("visit_month", F.trunc("visit_day", "MM"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = append_batch(batch, detail, batch_id, partition_by=("visit_month",))
        log = current_rows(spark, detail, keys, batch.schema)
        touched = batch.select("visit_month", "visit_day", "center_name").distinct()
        cond = (log["visit_month"] == touched["visit_month"]) & (log["visit_day"] == touched["visit_day"])
        cond &= log["center_name"].eqNullSafe(touched["center_name"])
        changed = log.join(touched, cond, "left_semi")
        per_day = changed.groupBy("visit_day", "center_name").agg(
            F.sum("rows").cast("long").alias("completed_rows"), F.count("mrn").alias("patients")
        )
        append_batch(per_day, days, batch_id)
        compact_regularly(spark, detail, batch_id, keys, batch.schema, ("visit_month",))
        compact_regularly(spark, days, batch_id, ["visit_day", "center_name"], result)

    q = (
        cells.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
        .trigger(**trigger)
        .start()
    )
    _run(q)
    return current_rows(spark, days, ["visit_day", "center_name"], result).select(
        "visit_day", "center_name", "completed_rows", "patients"
    )
