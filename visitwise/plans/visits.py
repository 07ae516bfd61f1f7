"""Visit-level datasets: the completed and scheduled visits of the lookback window.

Both read ``appointment`` once with the status and date filters on bare
columns, so Spark pushes them into the parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitwise.config import ReportConfig
from visitwise.functions.expressions import fold, fold_literal, label_eq, timestamp_literal
from visitwise.operators.windows import rank_oldest_first
from visitwise.sources.tables import Sources

# Columns that settle ties between visits on the same date with the same encounter id.
SETTLE_COLUMNS = (
    "age",
    "fin_class_name",
    "appt_group",
    "center_name",
    "visit_prov_id",
    "visit_provider_name",
    "visit_provider_type",
    "dept_specialty_name",
    "department_name",
)

VISIT_COLUMNS = (
    "mrn",
    "pat_enc_csn_id",
    "fin_class_name",
    "appt_group",
    "appt_status",
    "appt_date",
    "age",
    "department_name",
    "dept_specialty_name",
    "center_name",
    "visit_prov_id",
    "visit_provider_name",
    "visit_provider_type",
)


def status_filter(statuses: list[str], cfg: ReportConfig) -> Column:
    """Status test written so that, without folding, it is a pushable ``IN`` on the bare column."""
    vals = [fold_literal(s, cfg) for s in statuses]
    c = fold("appt_status", cfg)
    return c == F.lit(vals[0]) if len(vals) == 1 else c.isin(vals)


def window_rows(appointment: DataFrame, statuses: list[str], cfg: ReportConfig) -> DataFrame:
    """Appointment rows of the given statuses dated on or after the window start (no upper bound)."""
    start = timestamp_literal(cfg.window_start)
    return appointment.where(status_filter(statuses, cfg) & (F.col("appt_date") >= start))


def completed_rows(src: Sources, cfg: ReportConfig) -> DataFrame:
    return window_rows(src.appointment, [cfg.completed_status], cfg)


def scheduled_rows(src: Sources, cfg: ReportConfig) -> DataFrame:
    rows = window_rows(src.appointment, [cfg.scheduled_status], cfg)
    if cfg.future_only:
        rows = rows.where(F.col("appt_date") >= timestamp_literal(cfg.instant))
    return rows


def scheduled_visits(src: Sources, cfg: ReportConfig) -> DataFrame:
    """Scheduled visits of the window: ``mrn``, ``next_scheduled_appt`` and ``rn`` from the oldest."""
    cfg = cfg.resolved()
    rows = scheduled_rows(src, cfg).select("mrn", F.col("appt_date").alias("next_scheduled_appt"))
    return rank_oldest_first(rows, "mrn", "next_scheduled_appt")


def completed_visits_statement(appointment: str, cfg: ReportConfig) -> str:
    """Query for the completed visits of the window, ``csn`` renamed ``pat_enc_csn_id``, numbered newest first per patient.

    ``appointment`` is a query that returns the appointments.  ``rn`` counts
    from 1 within each ``mrn`` (all NULL keys are one group): newest date
    first, then larger encounter id, NULL ids last.
    """
    columns = ["csn AS pat_enc_csn_id" if c == "pat_enc_csn_id" else c for c in VISIT_COLUMNS]
    order = ["appt_date DESC", "pat_enc_csn_id DESC NULLS LAST", *(f"{c} NULLS LAST" for c in SETTLE_COLUMNS)]
    return _numbered(appointment, cfg.completed_status, cfg, columns, VISIT_COLUMNS, "DESC", order)


def scheduled_visits_statement(appointment: str, cfg: ReportConfig) -> str:
    """Query for what :func:`scheduled_visits` returns, over the appointments that the query ``appointment`` returns."""
    columns = ("mrn", "next_scheduled_appt")
    read = ("mrn", "appt_date AS next_scheduled_appt")
    return _numbered(appointment, cfg.scheduled_status, cfg, read, columns, "ASC", ["next_scheduled_appt"])


def _numbered(
    appointment: str, status: str, cfg: ReportConfig, read: Sequence[str], columns: Sequence[str], direction: str, order: Sequence[str]
) -> str:
    """Visits of one status in the window, numbered per patient minute by minute, so that no task gets all rows of a patient."""
    return f"""
        WITH visits AS (
            SELECT {", ".join(read)}, mrn IS NULL AS no_key, coalesce(mrn, '') AS key,
                   timestampdiff(MINUTE, TIMESTAMP_NTZ '1970-01-01 00:00:00', appt_date) AS minute
            FROM ({appointment})
            WHERE appt_status = '{status}' AND appt_date >= TIMESTAMP_NTZ '{cfg.window_start}'
        ), minutes AS (
            SELECT no_key, key, minute,
                   sum(count(*)) OVER (PARTITION BY no_key, key ORDER BY minute {direction}) - count(*) AS before
            FROM visits GROUP BY no_key, key, minute
        ), placed AS (
            SELECT *, row_number() OVER (PARTITION BY no_key, key, minute ORDER BY {", ".join(order)}) AS place
            FROM visits
        )
        SELECT {", ".join(columns)}, before + place AS rn FROM placed JOIN minutes USING (no_key, key, minute)
    """


def is_completed(cfg: ReportConfig) -> Column:
    return label_eq("appt_status", cfg.completed_status, cfg)


def is_scheduled(cfg: ReportConfig) -> Column:
    cond = label_eq("appt_status", cfg.scheduled_status, cfg)
    if cfg.future_only:
        cond = cond & (F.col("appt_date") >= timestamp_literal(cfg.instant))
    return cond
