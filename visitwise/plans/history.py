"""Point-in-time evaluation of the visit totals: monthly backfills, churn histories, snapshot diffs.

A reporting instant sees the appointment rows loaded by then.  For a run of
monthly instants (midnight on the first of each month) every row is visible
at a contiguous range of instants: from the first instant at or after its
load time, up to the last instant whose 36-month window still contains its
date.  Rows of a patient with the same range are aggregated first, which leaves
at most a few thousand per patient however many rows it has.  Those are brought
together by patient and only then expanded to their range, so that no copies
are shuffled, and all instants take one pass over the table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitwise.config import ReportConfig, month_index
from visitwise.functions import expressions as E
from visitwise.operators.relational import count_if
from visitwise.operators.windows import ascending_key, newest_first
from visitwise.plans.profile import LATEST_SETTLE, visit_totals
from visitwise.sources.tables import Sources


def monthly_instants(first: datetime, last: datetime) -> list[datetime]:
    """Midnight on the first of every month from ``first``'s month to ``last``'s month."""
    out = []
    m, end = month_index(first), month_index(last)
    while m <= end:
        year, month = divmod(m, 12)
        out.append(datetime(year, month + 1, 1))
        m += 1
    return out


def _month_index_col(c: Column) -> Column:
    return F.year(c) * 12 + F.month(c) - 1


def patient_states_by_instant(
    src: Sources, cfg: ReportConfig, first: datetime, last: datetime, with_center: bool = False
) -> DataFrame:
    """Per (instant, patient) present in the visit totals of that instant: flags as the report then saw them.

    Columns: ``instant_index``, ``as_of``, ``mrn``, ``new_patient`` (0/1),
    ``12_month_churn``, ``24_month_churn`` ('TRUE'/'FALSE'), ``has_booking``,
    ``total_visits``, and with ``with_center`` the ``center_name`` of the
    latest completed visit then visible.  Only non-NULL patient keys are kept.
    """
    instants = monthly_instants(first, last)
    n, m0 = len(instants), month_index(instants[0])
    a = src.appointment
    status = F.col("appt_status")
    rows = a.where(
        F.col("mrn").isNotNull()
        & F.col("appt_date").isNotNull()
        & F.col("loaded_at").isNotNull()
        & status.isin(cfg.completed_status, cfg.scheduled_status)
    )
    loaded = F.col("loaded_at")
    at_month_start = loaded == F.trunc(F.to_date(loaded), "MM").cast("timestamp_ntz")
    lo = _month_index_col(loaded) - m0 + F.when(at_month_start, 0).otherwise(1)
    hi = _month_index_col(F.col("appt_date")) + cfg.lookback_months - m0
    lo = F.greatest(lo, F.lit(0))
    hi = F.least(hi, F.lit(n - 1))
    done = status == F.lit(cfg.completed_status)
    aggs = []
    if with_center:
        key = ascending_key(
            (newest_first("appt_date"), True), (-F.col("csn"), True), *[(F.col(c), True) for c in LATEST_SETTLE]
        )
        aggs.append(F.min(F.when(done, key)).alias("__latest"))
    ranges = rows.where(lo <= hi).groupBy("mrn", lo.alias("__lo"), hi.alias("__hi")).agg(
        *aggs,
        count_if(done).alias("__done"),
        F.count(F.when(done, F.col("csn"))).alias("total_visits"),
        count_if(done & (F.col("appt_group") == F.lit(cfg.new_group))).alias("__new"),
        count_if(done & (F.col("appt_group") == F.lit(cfg.follow_up_group))).alias("__fu"),
        F.max(F.when(done, _month_index_col(F.col("appt_date")))).alias("__last_month"),
        count_if(status == F.lit(cfg.scheduled_status)).alias("__bookings"),
    )
    visible = ranges.repartition("mrn").withColumn("instant_index", F.explode(F.sequence("__lo", "__hi")))
    center = F.min("__latest")[f"v{2 + LATEST_SETTLE.index('center_name')}"].alias("center_name")
    sums = [F.sum(c).alias(c) for c in ("__done", "total_visits", "__new", "__fu", "__bookings")]
    per = visible.groupBy("instant_index", "mrn").agg(
        *([center] if with_center else []), *sums, F.max("__last_month").alias("__last_month")
    ).where(F.col("__done") > 0)
    booked = F.col("__bookings") > 0
    flags = []
    for months in cfg.churn_months:
        # The cutoff is midnight on the first of month m0 + i - months, so a visit is on or after
        # it exactly when its month index is at least that month.
        active = F.col("__last_month") >= F.lit(m0 - months) + F.col("instant_index")
        flags.append(E.flag_text(~active & ~booked).alias(f"{months}_month_churn"))
    as_of = F.add_months(F.lit(instants[0].date()), F.col("instant_index")).cast("timestamp_ntz")
    new = F.when((F.col("__new") > 0) & (F.col("__fu") == 0), 1).otherwise(0).cast("int")
    return per.select(
        "instant_index", as_of.alias("as_of"), "mrn", new.alias("new_patient"), *flags,
        booked.alias("has_booking"), "total_visits", *(["center_name"] if with_center else []),
    )


def profile_monthly_backfill(src: Sources, cfg: ReportConfig, first: datetime, last: datetime) -> DataFrame:
    """Headline counts of the visit totals at each monthly instant, as the report then saw them."""
    states = patient_states_by_instant(src, cfg, first, last)
    c12, c24 = (f"{m}_month_churn" for m in cfg.churn_months)
    return states.groupBy("as_of").agg(
        F.count(F.lit(1)).alias("patients"),
        count_if(F.col("new_patient") == 1).alias("new_patients"),
        count_if(F.col(f"`{c12}`") == F.lit("TRUE")).alias("churned_12"),
        count_if(F.col(f"`{c24}`") == F.lit("TRUE")).alias("churned_24"),
        count_if(F.col("has_booking")).alias("with_booking"),
    )


def churn_by_center_month(src: Sources, cfg: ReportConfig, first: datetime, last: datetime) -> DataFrame:
    """Patients, new patients and churned patients per center of the latest visit at each monthly
    instant, over the rows the report could see then."""
    states = patient_states_by_instant(src, cfg, first, last, with_center=True)
    c12, c24 = (f"{m}_month_churn" for m in cfg.churn_months)
    out = states.groupBy("as_of", "center_name").agg(
        F.count(F.lit(1)).alias("patients"),
        count_if(F.col("new_patient") == 1).alias("new_patients"),
        count_if(F.col(f"`{c12}`") == F.lit("TRUE")).alias("churned_12"),
        count_if(F.col(f"`{c24}`") == F.lit("TRUE")).alias("churned_24"),
    )
    return out.withColumn("churn_rate_12", F.col("churned_12") / F.col("patients"))


def churn_status_history(src: Sources, cfg: ReportConfig, first: datetime, last: datetime) -> DataFrame:
    """Validity-dated runs of each patient's churn flags across the monthly instants.

    A run is a maximal stretch of consecutive instants at which the patient is
    present with the same flag pair; ``valid_to`` is the instant right after
    the run, NULL when the run reaches the last instant.
    """
    n = len(monthly_instants(first, last))
    c12, c24 = (f"{m}_month_churn" for m in cfg.churn_months)
    states = patient_states_by_instant(src, cfg, first, last).select(
        "mrn", "instant_index", "as_of", F.col(f"`{c12}`").alias("churn_12"), F.col(f"`{c24}`").alias("churn_24")
    )
    w = Window.partitionBy("mrn").orderBy("instant_index")
    prev_i = F.lag("instant_index").over(w)
    starts = (
        prev_i.isNull()
        | (prev_i != F.col("instant_index") - 1)
        | (F.lag("churn_12").over(w) != F.col("churn_12"))
        | (F.lag("churn_24").over(w) != F.col("churn_24"))
    )
    marked = states.withColumn("__start", starts.cast("int"))
    marked = marked.withColumn("__run", F.sum("__start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = marked.groupBy("mrn", "__run", "churn_12", "churn_24").agg(
        F.min("as_of").alias("valid_from"), F.max("instant_index").alias("__last_i")
    )
    after = F.add_months(F.lit(monthly_instants(first, last)[0].date()), F.col("__last_i") + 1).cast("timestamp_ntz")
    valid_to = F.when(F.col("__last_i") < n - 1, after)
    return runs.select("mrn", "churn_12", "churn_24", "valid_from", valid_to.alias("valid_to"))


def totals_as_seen_at(src: Sources, cfg: ReportConfig) -> DataFrame:
    """Visit totals at ``cfg``'s instant over the rows loaded by then; non-NULL patients only."""
    seen = src.with_appointment(src.appointment.where(F.col("loaded_at") <= E.reference_time(cfg)))
    return visit_totals(seen, cfg).where(F.col("mrn").isNotNull())


def _instant_aggregates(cfg: ReportConfig, tag: str) -> list[Column]:
    """Conditional aggregates giving the visit totals as seen at ``cfg``'s instant, suffixed ``tag``."""
    seen = F.col("loaded_at") <= E.reference_time(cfg)
    in_window = F.col("appt_date") >= E.timestamp_literal(cfg.window_start)
    done = seen & in_window & (F.col("appt_status") == F.lit(cfg.completed_status))
    booked = seen & in_window & (F.col("appt_status") == F.lit(cfg.scheduled_status))
    return [
        count_if(done).alias(f"__done_{tag}"),
        F.count(F.when(done, F.col("csn"))).alias(f"total_visits_{tag}"),
        F.max(F.when(done, F.col("appt_date"))).alias(f"__last_{tag}"),
        count_if(booked).alias(f"__booked_{tag}"),
    ]


def _instant_flags(cfg: ReportConfig, tag: str) -> list[Column]:
    out = []
    for months, cutoff in zip(cfg.churn_months, cfg.churn_cutoffs):
        active = F.coalesce(F.col(f"__last_{tag}") >= E.timestamp_literal(cutoff), F.lit(False))
        flag = E.flag_text(~active & (F.col(f"__booked_{tag}") == 0))
        out.append(F.when(F.col(f"__done_{tag}") > 0, flag).alias(f"churn_{months}_{tag}"))
    return out


def profile_snapshot_diff(src: Sources, cfg_a: ReportConfig, cfg_b: ReportConfig) -> DataFrame:
    """Patients whose presence, visit total or churn flags differ between two reporting instants.

    Both instants are evaluated by conditional aggregates in one ``groupBy('mrn')``
    over one scan, instead of two aggregations joined afterwards.
    """
    cfg_a, cfg_b = cfg_a.resolved(), cfg_b.resolved()
    earliest = min(cfg_a.window_start, cfg_b.window_start)
    rows = src.appointment.where(
        F.col("mrn").isNotNull()
        & F.col("appt_status").isin(cfg_a.completed_status, cfg_a.scheduled_status)
        & (F.col("appt_date") >= E.timestamp_literal(earliest))
    )
    per = rows.groupBy("mrn").agg(*_instant_aggregates(cfg_a, "a"), *_instant_aggregates(cfg_b, "b"))
    in_a, in_b = F.col("__done_a") > 0, F.col("__done_b") > 0
    per = per.where(in_a | in_b).select(
        "mrn",
        "__done_a",
        "__done_b",
        F.when(in_a, F.col("total_visits_a")).alias("total_visits_a"),
        F.when(in_b, F.col("total_visits_b")).alias("total_visits_b"),
        *_instant_flags(cfg_a, "a"),
        *_instant_flags(cfg_b, "b"),
    )
    c_a, c_b = cfg_a.churn_months
    differs = (
        ~F.col("total_visits_a").eqNullSafe(F.col("total_visits_b"))
        | ~F.col(f"churn_{c_a}_a").eqNullSafe(F.col(f"churn_{c_a}_b"))
        | ~F.col(f"churn_{c_b}_a").eqNullSafe(F.col(f"churn_{c_b}_b"))
    )
    change = (
        F.when(in_a & ~in_b, F.lit("left")).when(~in_a & in_b, F.lit("entered")).when(differs, F.lit("changed"))
    )
    out = per.withColumn("change", change).where(F.col("change").isNotNull())
    return out.select(
        "mrn",
        "change",
        "total_visits_a",
        "total_visits_b",
        F.col(f"churn_{c_a}_a").alias("churn_12_a"),
        F.col(f"churn_{c_a}_b").alias("churn_12_b"),
        F.col(f"churn_{c_b}_a").alias("churn_24_a"),
        F.col(f"churn_{c_b}_b").alias("churn_24_b"),
    )
