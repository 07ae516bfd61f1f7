"""Reports straight over the appointment table: volumes, bookings, cohorts, distributions.

Each is one or two aggregations with filters on bare columns, so the scan
reads only the needed columns and the filters reach parquet.  Distinct
patient counts are computed as two-phase aggregates (distinct (group, mrn)
first), which Spark combines map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitwise.config import ReportConfig
from visitwise.functions import expressions as E
from visitwise.operators.relational import count_if
from visitwise.operators.windows import ascending_key, newest_first
from visitwise.plans.visits import SETTLE_COLUMNS, completed_rows, scheduled_rows, window_rows
from visitwise.sources.tables import Sources


def _exact(status: str) -> Column:
    return F.col("appt_status") == F.lit(status)


def _distinct_patients() -> Column:
    return F.count_distinct("mrn").alias("patients")


def monthly_specialty_visits(src: Sources, cfg: ReportConfig) -> DataFrame:
    """Completed visits and patients per calendar month and specialty over the whole history."""
    rows = src.appointment.where(_exact(cfg.completed_status) & F.col("appt_date").isNotNull())
    out = rows.groupBy(E.month_start("appt_date").alias("visit_month"), "dept_specialty_name").agg(
        F.count("csn").alias("visits"), _distinct_patients()
    )
    return out


def scheduled_backlog(src: Sources, cfg: ReportConfig) -> DataFrame:
    """Bookings at or after the reporting instant, and booked patients, per month and specialty."""
    rows = src.appointment.where(
        _exact(cfg.scheduled_status) & (F.col("appt_date") >= E.timestamp_literal(cfg.instant))
    )
    return rows.groupBy(E.month_start("appt_date").alias("visit_month"), "dept_specialty_name").agg(
        F.count(F.lit(1)).alias("bookings"), _distinct_patients()
    )


def appointment_status_mix(src: Sources) -> DataFrame:
    """Rows per (specialty, status) and their share of the specialty's rows."""
    counts = src.appointment.groupBy("dept_specialty_name", "appt_status").agg(F.count(F.lit(1)).alias("rows"))
    per_specialty = Window.partitionBy("dept_specialty_name")
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(per_specialty))


def first_visit_retention(src: Sources, cfg: ReportConfig) -> DataFrame:
    """Patients of each first-visit month cohort seen again at each later month offset."""
    months = (
        completed_rows(src, cfg)
        .where(F.col("mrn").isNotNull())
        .select("mrn", E.month_start("appt_date").alias("visit_month"))
        .distinct()
    )
    cohort = F.min("visit_month").over(Window.partitionBy("mrn"))
    months = months.withColumn("cohort_month", cohort)
    months = months.withColumn("month_offset", E.month_diff("cohort_month", "visit_month").cast("int"))
    cells = months.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("patients"))
    sizes = cells.where("month_offset = 0").select("cohort_month", F.col("patients").alias("cohort_size"))
    return cells.join(sizes, "cohort_month", "left").select("cohort_month", "month_offset", "patients", "cohort_size")


LAG_BUCKETS = (("<0", None, 0), ("0", 0, 1), ("1-6", 1, 7), ("7-29", 7, 30), ("30-89", 30, 90), ("90+", 90, None))


def late_load_report(src: Sources, cfg: ReportConfig) -> DataFrame:
    """How many days completed visits take to reach the extract, bucketed, with shares."""
    rows = src.appointment.where(_exact(cfg.completed_status) & F.col("appt_date").isNotNull())
    lag = F.floor(F.timestamp_diff("MICROSECOND", F.col("appt_date"), F.col("loaded_at")) / F.lit(86_400_000_000))
    bucket = None
    for label, lo, hi in LAG_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (lag >= lo)
        if hi is not None:
            cond = cond & (lag < hi)
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    counts = rows.groupBy(bucket.alias("lag_bucket")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy()))


def past_due_bookings(src: Sources, cfg: ReportConfig) -> DataFrame:
    """Bookings still scheduled although their date has passed, per center."""
    rows = src.appointment.where(
        _exact(cfg.scheduled_status) & (F.col("appt_date") < E.timestamp_literal(cfg.instant))
    )
    return rows.groupBy("center_name").agg(
        F.count(F.lit(1)).alias("bookings"), _distinct_patients(), F.min("appt_date").alias("oldest")
    )


def provider_panel_coverage(src: Sources, cfg: ReportConfig) -> DataFrame:
    """Completed window visits and patients for every panel provider, zero for those never seen."""
    panel = src.provider_panel.select("prov_id", "panel_name")
    members = panel.select(F.col("prov_id").alias("visit_prov_id")).distinct()
    rows = completed_rows(src, cfg).join(members, "visit_prov_id", "left_semi")
    per_provider = rows.groupBy("visit_prov_id").agg(
        F.count(F.lit(1)).alias("completed_rows"), F.count("csn").alias("visits"), _distinct_patients()
    )
    out = panel.join(per_provider, panel["prov_id"] == per_provider["visit_prov_id"], "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "prov_id",
        "panel_name",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("completed_rows", "visits", "patients")],
    )


def next_scheduled_appointment(src: Sources, cfg: ReportConfig) -> DataFrame:
    """Per patient with a booking in the window: earliest booking, earliest upcoming booking, bookings."""
    rows = scheduled_rows(src, cfg).where(F.col("mrn").isNotNull())
    upcoming = F.col("appt_date") >= E.timestamp_literal(cfg.instant)
    return rows.groupBy("mrn").agg(
        F.min("appt_date").alias("next_scheduled_appt"),
        F.min(F.when(upcoming, F.col("appt_date"))).alias("upcoming_appt"),
        F.count(F.lit(1)).alias("scheduled_rows"),
    )


def patients_without_booking(src: Sources, cfg: ReportConfig) -> DataFrame:
    """Patients seen in the window with no booking: last visit, months since it, visit total."""
    rows = window_rows(src.appointment, [cfg.completed_status, cfg.scheduled_status], cfg)
    rows = rows.where(F.col("mrn").isNotNull())
    done = _exact(cfg.completed_status)
    agg = rows.groupBy("mrn").agg(
        count_if(done).alias("__done"),
        count_if(_exact(cfg.scheduled_status)).alias("__booked"),
        F.max(F.when(done, F.col("appt_date"))).alias("last_visit"),
        F.count(F.when(done, F.col("csn"))).alias("total_visits"),
    )
    agg = agg.where((F.col("__done") > 0) & (F.col("__booked") == 0))
    months = E.month_diff("last_visit", E.reference_time(cfg)).cast("int")
    return agg.select("mrn", "last_visit", months.alias("months_since_last_visit"), "total_visits")


def visit_age_bands(src: Sources, cfg: ReportConfig) -> DataFrame:
    """Age band and band order of every distinct age text, with row counts."""
    ages = src.appointment.groupBy("age").agg(F.count(F.lit(1)).alias("row_count"))
    return ages.select(
        "age", E.age_bucket("age", cfg).alias("age_bucket"), E.age_bucket_order("age", cfg).alias("age_bucket_order"),
        "row_count",
    )


def visit_payer_classes(src: Sources, cfg: ReportConfig) -> DataFrame:
    """Payer class of every distinct payer name, with appointment rows and patients."""
    names = src.appointment.groupBy("fin_class_name").agg(F.count(F.lit(1)).alias("row_count"), _distinct_patients())
    return names.select(
        "fin_class_name", E.payer_class("fin_class_name", cfg).alias("financial_class"), "row_count", "patients"
    )


def months_since_last_visit(src: Sources, cfg: ReportConfig) -> DataFrame:
    """Patients by calendar months between their latest completed visit and the reporting instant."""
    last = completed_rows(src, cfg).where(F.col("mrn").isNotNull()).groupBy("mrn").agg(F.max("appt_date").alias("__last"))
    months = E.month_diff("__last", E.reference_time(cfg)).cast("int")
    return last.groupBy(months.alias("months")).agg(F.count(F.lit(1)).alias("patients"))


def trainee_visit_share(src: Sources, cfg: ReportConfig) -> DataFrame:
    """Share of completed window visits seen by residents or fellows, per center."""
    rows = completed_rows(src, cfg)
    out = rows.groupBy("center_name").agg(
        F.count(F.lit(1)).alias("completed_rows"),
        count_if(E.is_trainee("visit_provider_type", cfg)).alias("trainee_rows"),
    )
    return out.withColumn("trainee_share", F.col("trainee_rows") / F.col("completed_rows"))


def top_providers_by_patients(src: Sources, cfg: ReportConfig, n: int = 20) -> DataFrame:
    """The ``n`` providers with the most distinct patients in completed window visits.

    Ties go to more visits, then the smaller provider id.  The ``limit`` is
    the point of the report; Spark runs it as a per-partition top-n merged once.
    """
    rows = completed_rows(src, cfg).where(F.col("mrn").isNotNull() & F.col("visit_prov_id").isNotNull())
    per = rows.groupBy("visit_prov_id").agg(_distinct_patients(), F.count("csn").alias("visits"))
    order = [F.col("patients").desc(), F.col("visits").desc(), F.col("visit_prov_id").asc()]
    top = per.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "visit_prov_id", "patients", "visits")


def new_patients_by_month(src: Sources, cfg: ReportConfig) -> DataFrame:
    """Patients and new patients per month of their first completed visit in the window."""
    rows = completed_rows(src, cfg).where(F.col("mrn").isNotNull())
    per = rows.groupBy("mrn").agg(
        F.min("appt_date").alias("__first"),
        count_if(F.col("appt_group") == F.lit(cfg.new_group)).alias("__new"),
        count_if(F.col("appt_group") == F.lit(cfg.follow_up_group)).alias("__fu"),
    )
    is_new = (F.col("__new") > 0) & (F.col("__fu") == 0)
    return per.groupBy(E.month_start("__first").alias("first_month")).agg(
        F.count(F.lit(1)).alias("patients"), count_if(is_new).alias("new_patients")
    )


def distinct_estimate(col: str, lg_config_k: int = 16) -> Column:
    """Distinct non-NULL values by a DataSketches HLL sketch.

    Small groups stay in the sketch's exact coupon mode; large ones switch to
    HLL registers with a relative standard error near 0.4% at ``lg_config_k``
    16, so every group lands well inside a 5% tolerance.  The sketch is a
    mergeable aggregate: Spark combines it map-side like any other.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k)).cast("double")


def approx_distinct_patients_by_center_month(src: Sources, cfg: ReportConfig, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct patients per center and month of completed visits."""
    rows = src.appointment.where(_exact(cfg.completed_status) & F.col("appt_date").isNotNull())
    return rows.groupBy("center_name", E.month_start("appt_date").alias("visit_month")).agg(
        distinct_estimate("mrn", lg_config_k).alias("patients_estimate")
    )


def approx_distinct_patients_by_provider(src: Sources, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct patients per provider over all appointment rows."""
    rows = src.appointment.where(F.col("visit_prov_id").isNotNull())
    return rows.groupBy("visit_prov_id").agg(distinct_estimate("mrn", lg_config_k).alias("patients_estimate"))


QUANTILES = (0.5, 0.9, 0.99)


def approx_visits_per_patient_quantiles(totals: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of visits per patient (rank error at most 1/accuracy of the count)."""
    values = totals.where(F.col("mrn").isNotNull())
    q = values.agg(F.percentile_approx("total_visits", list(QUANTILES), accuracy).alias("__q"))
    exploded = q.select(F.posexplode("__q").alias("__i", "value"))
    quantile = F.element_at(F.array(*[F.lit(x) for x in QUANTILES]), F.col("__i") + 1)
    return exploded.select(quantile.alias("quantile"), F.col("value").cast("long").alias("value"))


def specialty_patient_overlap(src: Sources, cfg: ReportConfig) -> DataFrame:
    """Patients seen in both specialties of each pair of the named specialties.

    Each patient is reduced to a bit mask of the named specialties seen; masks
    are counted, and only the (at most 2^14) distinct masks are expanded into
    the pairs they contain, so no per-patient pairs are produced.
    """
    labels = sorted(label for _, label in cfg.specialties)
    index = {label: i for i, label in enumerate(labels)}
    rows = completed_rows(src, cfg).where(
        F.col("mrn").isNotNull() & F.col("csn").isNotNull() & F.col("dept_specialty_name").isin(labels)
    )
    bit = None
    for label, i in index.items():
        cond = F.col("dept_specialty_name") == F.lit(label)
        bit = F.when(cond, F.lit(1 << i)) if bit is None else bit.when(cond, F.lit(1 << i))
    masks = rows.groupBy("mrn").agg(F.bit_or(bit.cast("long")).alias("__mask"))
    counts = masks.groupBy("__mask").agg(F.count(F.lit(1)).alias("__n"))
    pairs = [(a, b) for a in range(len(labels)) for b in range(a + 1, len(labels))]
    pair_structs = F.array(
        *[F.struct(F.lit(labels[a]).alias("a"), F.lit(labels[b]).alias("b"), F.lit((1 << a) | (1 << b)).cast("long").alias("m")) for a, b in pairs]
    )
    present = F.filter(pair_structs, lambda p: (F.col("__mask").bitwiseAND(p["m"])) == p["m"])
    exploded = counts.select(F.explode(present).alias("__p"), "__n")
    out = exploded.groupBy(F.col("__p.a").alias("specialty_a"), F.col("__p.b").alias("specialty_b")).agg(
        F.sum("__n").cast("long").alias("patients")
    )
    return out


def payer_class_changes(src: Sources, cfg: ReportConfig) -> DataFrame:
    """Patients per pair of payer class at their first and at their latest completed window visit.

    The latest visit follows the staging view's order (newest date, larger
    encounter id, NULL ids last, then the row's values); the first visit is the
    oldest date, smaller encounter id, NULL ids last, then the row's values.
    Both are ``min_by`` over an ordering key, in one aggregate per patient.
    """
    rows = completed_rows(src, cfg).where(F.col("mrn").isNotNull())
    settle = [(F.col(c), True) for c in SETTLE_COLUMNS]
    latest = ascending_key((newest_first("appt_date"), True), (-F.col("csn"), True), *settle)
    earliest = ascending_key((F.col("appt_date"), True), (F.col("csn"), True), *settle)
    per = rows.groupBy("mrn").agg(
        F.min_by("fin_class_name", earliest).alias("__first"),
        F.min_by("fin_class_name", latest).alias("__last"),
    )
    return per.groupBy(
        E.payer_class("__first", cfg).alias("first_class"), E.payer_class("__last", cfg).alias("last_class")
    ).agg(F.count(F.lit(1)).alias("patients"))


MISSED_STATUSES = ("Canceled", "No Show", "Left Without Being Seen")


def lost_to_follow_up(src: Sources, cfg: ReportConfig) -> DataFrame:
    """Patients and specialties with a missed appointment in the window, no later visit and no upcoming booking there."""
    now, date = E.timestamp_literal(cfg.instant), F.col("appt_date")
    missed = F.col("appt_status").isin(*MISSED_STATUSES) & (date < now)
    seen = F.col("appt_status") == cfg.completed_status
    booked = (F.col("appt_status") == cfg.scheduled_status) & (date >= now)
    rows = src.appointment.where(F.col("mrn").isNotNull() & (date >= E.timestamp_literal(cfg.window_start)) & (missed | seen | booked))
    groups = rows.groupBy("mrn", "dept_specialty_name").agg(
        F.max(F.when(missed, date)).alias("last_missed"),
        count_if(missed).alias("missed_rows"),
        F.max(F.when(seen, date)).alias("__seen"),
        count_if(booked).alias("__booked"),
    )
    open_groups = groups.where("missed_rows > 0 and __booked = 0 and (__seen is null or __seen < last_missed)")
    return open_groups.drop("__seen", "__booked")
