"""The appointment change feed: validating it and merging it by encounter key.

Per encounter only the change with the largest ``change_id`` counts; replayed
copies carry the same ``change_id`` and collapse into it.  The merge is a
join on ``csn`` plus a union, so it partitions by encounter and no encounter
is ever large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitwise.schemas import AFTER_IMAGE_COLUMNS, APPOINTMENT
from visitwise.operators.windows import first_per_key

APPOINTMENT_COLUMNS = tuple(f.name for f in APPOINTMENT.fields)


def distinct_changes(updates: DataFrame) -> DataFrame:
    """One row per change: replayed deliveries (equal ``change_id``) are copies of one change."""
    return first_per_key(updates, "change_id", [F.col("changed_at").asc()])


def latest_changes(updates: DataFrame) -> DataFrame:
    """The change with the largest ``change_id`` of every encounter in the feed."""
    return first_per_key(updates, "csn", [F.col("change_id").desc()])


def after_images(latest: DataFrame) -> DataFrame:
    """Appointment rows written by INSERT and UPDATE changes: the after-image, loaded when changed."""
    live = latest.where(F.col("change_op") != F.lit("DELETE"))
    return live.select(
        *[
            F.col("changed_at").alias("loaded_at") if c == "loaded_at" else F.col(c)
            for c in APPOINTMENT_COLUMNS
        ]
    )


def merge_changes(appointment: DataFrame, updates: DataFrame) -> DataFrame:
    """The current appointment table after applying the feed.

    Rows whose encounter is not in the feed (or has no ``csn``) pass through
    unchanged, repeats included; those without a ``csn`` stay out of the join.  Every row of an encounter in the feed is
    replaced by its latest change's after-image, or removed by a DELETE.
    Applying the same feed to the result again changes nothing.
    """
    latest = latest_changes(updates)
    touched = latest.select("csn")
    keyed, unkeyed = appointment.where("csn is not null"), appointment.where("csn is null")
    kept = keyed.join(touched, "csn", "left_anti").select(*APPOINTMENT_COLUMNS)
    return kept.unionByName(unkeyed.select(*APPOINTMENT_COLUMNS)).unionByName(after_images(latest))


def check_change_feed(appointment: DataFrame, updates: DataFrame) -> DataFrame:
    """Problems of the feed against the table it changes, one row per (change_id, problem).

    "Earlier INSERT" and "earlier DELETE" are tested against the first INSERT
    and first DELETE of each encounter, computed as map-side combined
    aggregates and joined back, so an encounter with very many changes is
    never ordered inside one task.
    """
    changes = distinct_changes(updates)
    op = F.col("change_op")
    firsts = changes.groupBy("csn").agg(
        F.min(F.when(op == "INSERT", F.col("change_id"))).alias("__first_insert"),
        F.min(F.when(op == "DELETE", F.col("change_id"))).alias("__first_delete"),
    )
    known = appointment.where(F.col("csn").isNotNull()).select("csn").distinct().withColumn("__on_table", F.lit(True))
    changes = changes.join(firsts, "csn", "left").join(known, "csn", "left")
    on_table = F.coalesce(F.col("__on_table"), F.lit(False))
    insert_before = F.coalesce(F.col("__first_insert") < F.col("change_id"), F.lit(False))
    delete_before = F.coalesce(F.col("__first_delete") < F.col("change_id"), F.lit(False))
    targets = op.isin("UPDATE", "DELETE")
    problems = {
        "insert_existing": (op == "INSERT") & on_table,
        "unknown_target": targets & ~on_table & ~insert_before,
        "after_delete": targets & delete_before,
        "missing_image": op.isin("INSERT", "UPDATE")
        & (F.col("mrn").isNull() | F.col("appt_status").isNull() | F.col("appt_date").isNull()),
    }
    found = F.array(*[F.when(cond, F.lit(name)) for name, cond in problems.items()])
    out = changes.select("change_id", "csn", F.explode(F.array_compact(found)).alias("problem"))
    return out.select("change_id", "problem", "csn")


def current_changed_encounters(updates: DataFrame) -> DataFrame:
    """Current state of every encounter in the feed whose latest change is not a DELETE."""
    latest = latest_changes(updates).where(F.col("change_op") != F.lit("DELETE"))
    return latest.select("csn", "change_id", "changed_at", *AFTER_IMAGE_COLUMNS)


def versions(appointment: DataFrame) -> DataFrame:
    """Distinct appointment rows with ``copies``, their number, and ``is_current``, after restoring leading zeros that patient keys lost.

    Of each encounter the rows loaded last are current, all of them if several
    differ; rows without an encounter id are always current.  Rows are brought
    together by encounter once, which serves both to count and to compare them.
    """
    short = F.col("mrn").rlike(r"\A[0-9]{1,9}\z")
    rows = appointment.withColumn("mrn", F.when(short, F.lpad("mrn", 10, "0")).otherwise(F.col("mrn")))
    counted = lambda some: some.groupBy(*appointment.columns).agg(F.count("*").alias("copies"))
    keyed = counted(rows.where("csn is not null").repartition("csn"))
    latest = F.max("loaded_at").over(Window.partitionBy("csn"))
    keyed = keyed.withColumn("is_current", F.col("loaded_at").eqNullSafe(latest))
    return keyed.unionByName(counted(rows.where("csn is null")).withColumn("is_current", F.lit(True)))


def separate(versions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(current, superseded)`` appointment rows of :func:`versions`; current ones are distinct, superseded ones keep their repeats."""
    superseded = versions.where("not is_current").withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    current, superseded = (rows.drop("copies", "is_current") for rows in (versions.where("is_current"), superseded))
    return current, superseded


def split_versions(appointment: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(current, superseded)`` rows of an appointment table."""
    return separate(versions(appointment))
