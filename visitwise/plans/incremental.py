"""Incremental refresh of a stored patient profile.

A profile row depends only on its patient's appointments, its lookups and the
cutoffs of the reporting instant.  After source changes and a move of the
instant, the patients whose row can differ are:

* patients named by the change set (old and new keys of every changed row);
* patients with an appointment dated between the old and the new window
  start, or between the old and new value of either churn cutoff, and, when
  only future bookings count, between the old and new instant.

Only those patients are recomputed; every other stored row is kept.  Each
range is bounded with ``least``/``greatest`` because a cutoff can move
backwards when the instant moves forwards (month-end clamping).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitwise.config import ReportConfig
from visitwise.functions.expressions import fold, timestamp_literal
from visitwise.operators.relational import BROADCAST_BYTE_LIMIT, estimated_bytes
from visitwise.plans.profile import PROFILE_COLUMNS, patient_profile
from visitwise.sources.tables import Sources, new_run_dir, publish_table


def _between(col: str, a, b) -> F.Column:
    lo, hi = (a, b) if a <= b else (b, a)
    return (F.col(col) >= timestamp_literal(lo)) & (F.col(col) < timestamp_literal(hi))


def boundary_patients(appointment: DataFrame, old: ReportConfig, new: ReportConfig) -> DataFrame:
    """Patients with an appointment whose standing changes because a cutoff moved."""
    status = F.col("appt_status")
    conds = []
    if old.window_start != new.window_start:
        conds.append(_between("appt_date", old.window_start, new.window_start))
    for c_old, c_new in zip(old.churn_cutoffs, new.churn_cutoffs):
        if c_old != c_new:
            conds.append((status == F.lit(new.completed_status)) & _between("appt_date", c_old, c_new))
    if (old.future_only or new.future_only) and old.instant != new.instant:
        conds.append((status == F.lit(new.scheduled_status)) & _between("appt_date", old.instant, new.instant))
    if not conds:
        return appointment.sparkSession.createDataFrame([], "mrn string")
    hit = conds[0]
    for c in conds[1:]:
        hit = hit | c
    return appointment.where(F.col("mrn").isNotNull() & hit).select("mrn").distinct()


def changed_patients(appointment_before: DataFrame, updates: DataFrame) -> DataFrame:
    """Patients touched by the change feed: keys of the replaced rows and of the after-images."""
    touched = updates.select("csn").distinct()
    before = appointment_before.join(touched, "csn", "left_semi").select("mrn")
    after = updates.select("mrn")
    return before.unionByName(after).where(F.col("mrn").isNotNull()).distinct()


def lookup_digests(src: Sources, cfg: ReportConfig) -> DataFrame:
    """``(mrn, basis, n, digest)``: number and digest of the lookup rows behind each patient's profile row.

    ``basis`` names what all rows depend on: the configuration, its reporting
    instant included, and the provider panel.  Row order does not matter.
    """
    zips = src.population_zipcode_irs.groupBy(fold("zip", cfg).alias("zip_key")).agg(_digest(src.population_zipcode_irs.columns).alias("zip_rows"))
    patients = src.dim_patient.join(zips, fold("patient_zip_code", cfg) == F.col("zip_key"), "left")
    lookups = ((src.patient, "mrn"), (src.patient_language, "pat_mrn_id"), (patients, "patient_mrn"))
    rows = [df.select(fold(key, cfg).alias("mrn"), F.xxhash64(F.lit(key), *_marked(df.columns)).alias("row")) for df, key in lookups]
    panel = src.provider_panel.agg(_digest(src.provider_panel.columns)).first()[0] if src.provider_panel is not None else None
    rows = reduce(DataFrame.unionByName, rows).groupBy("mrn").agg(F.count("*").alias("n"), _digest(["row"]).alias("digest"))
    return rows.select("mrn", F.sha2(F.lit(f"{cfg.resolved()} {panel}"), 256).alias("basis"), "n", "digest")


def _marked(columns: list[str]) -> list[F.Column]:
    """Columns for a hash that tells a null from a missing step, as hashing skips nulls."""
    return [c for name in columns for c in (F.col(name), F.col(name).isNull())]


def _digest(columns: list[str]) -> F.Column:
    return F.sum(F.xxhash64(*_marked(columns)).cast("decimal(38,0)"))


def patients_with_other_lookups(before: DataFrame, after: DataFrame) -> DataFrame:
    """Patients whose lookup rows differ between two results of ``lookup_digests``."""
    counted = before.select("mrn", "n", "digest").union(after.select("mrn", "n", "digest")).groupBy("mrn", "n", "digest").count()
    return counted.where("count = 1 and mrn is not null").select("mrn").distinct()


def refresh_profile(
    previous: DataFrame,
    src: Sources,
    changed: DataFrame,
    previous_cfg: ReportConfig,
    cfg: ReportConfig,
) -> DataFrame:
    """The profile at ``cfg``'s instant over ``src``, reusing ``previous`` for unaffected patients.

    ``previous`` is the stored profile computed at ``previous_cfg``'s instant;
    ``changed`` holds an ``mrn`` column naming every patient whose sources
    changed since.  The result has the same rows as a full rebuild.
    """
    previous_cfg, cfg = previous_cfg.resolved(), cfg.resolved()
    affected = changed.select("mrn").unionByName(boundary_patients(src.appointment, previous_cfg, cfg)).distinct()
    affected = publish_table(affected, new_run_dir(affected.sparkSession, "affected-patients"))
    kept = previous.join(affected, "mrn", "left_anti").select(*[F.col(f"`{c}`") for c in PROFILE_COLUMNS])
    return kept.unionByName(profile_of(affected, src, cfg))


def profile_of(patients: DataFrame, src: Sources, cfg: ReportConfig, limit: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """The profile rows of some ``patients``, given by distinct ``mrn``.

    Up to ``limit`` bytes of keys are broadcast to the scan of the appointments.
    More are joined with what has been aggregated per patient: joining the
    appointments themselves would send all of a patient's to one task.
    """
    if estimated_bytes(patients) <= limit:
        rows = src.appointment.join(F.broadcast(patients), "mrn", "left_semi")
        return patient_profile(src.with_appointment(rows), cfg)
    return patient_profile(src, cfg).join(patients, "mrn", "left_semi")
