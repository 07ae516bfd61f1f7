"""The patient profile and the per-patient datasets it is made of.

Two forms are provided.  The staged functions (``visit_totals``,
``provider_specialty_visits``, ``specialty_counts``, ``latest_visit_demographics``
and so on) each answer one question and can be published on their own.
:func:`patient_profile` is the fused form used in production: one pass over
the windowed appointments computes every per-patient aggregate in a single
``groupBy('mrn')``, a second pass picks each patient's latest visit, and the
lookups are joined onto that one-row-per-patient result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitwise.config import ReportConfig
from visitwise.functions import expressions as E
from visitwise.operators.relational import (
    bounded_broadcast,
    count_if,
    enrich_geography,
    enrich_lookup,
    flag_no_match,
    join_first_ranked,
    new_patient_flag,
    pivot_counts,
    provider_cohort_flag,
    specialty_cohort_flag,
)
from visitwise.operators.windows import latest_per_key
from visitwise.plans.visits import (
    completed_rows,
    scheduled_visits,
    is_completed,
    is_scheduled,
    scheduled_rows,
    window_rows,
)
from visitwise.sources.tables import Sources

PROFILE_COLUMNS = (
    "mrn",
    "pat_id",
    "patient_name",
    "age_bucket",
    "age_bucket_order",
    "new_patient",
    "most_recent_financial_class",
    "most_recent_visit",
    "most_recent_visit_center",
    "most_revent_visit_prov_id",
    "most_recent_visit_provider_name",
    "most_recent_visit_provider_type",
    "is_resident",
    "next_scheduled_appt",
    "min_appt_date",
    "12_month_churn",
    "24_month_churn",
    "gender",
    "race",
    "pt_language",
    "total_visits",
    "ps_visit_count",
    "n_visit_count",
    "whs_visit_count",
    "im_visit_count",
    "sn_visit_count",
    "fm_visit_count",
    "c_visit_count",
    "gp_visit_count",
    "e_visit_count",
    "pm_visit_count",
    "p_visit_count",
    "pc_visit_count",
    "i_visit_count",
    "r_visit_count",
    "patient_zip_code",
    "city",
    "state",
    "county",
    "latitude",
    "longitude",
    "irs_estimated_population",
    "ucop_pcp_population",
    "pcp_population",
)

CHURN_12, CHURN_24 = "12_month_churn", "24_month_churn"

# Tie-break of the latest visit: only the columns the profile takes from it, so
# the scan reads nothing extra and rows still tied give the same output.
LATEST_SETTLE = ("age", "fin_class_name", "center_name", "visit_prov_id", "visit_provider_name", "visit_provider_type")


def _cfg(cfg: ReportConfig | None) -> ReportConfig:
    return (cfg or ReportConfig()).resolved()


def count_columns(cfg: ReportConfig) -> list[str]:
    return [f"{prefix}_visit_count" for prefix, _ in cfg.specialties]


# ---------------------------------------------------------------------------
# Staged datasets
# ---------------------------------------------------------------------------


def churn_flags(last_visit: Column, no_booking: Column, cfg: ReportConfig) -> list[Column]:
    """Per horizon: no completed visit on or after the cutoff and no booking."""
    flags = []
    for months, cutoff in zip(cfg.churn_months, cfg.churn_cutoffs):
        active = F.coalesce(last_visit >= E.timestamp_literal(cutoff), F.lit(False))
        flags.append(E.flag_text(~active & no_booking).alias(f"{months}_month_churn"))
    return flags


def visit_totals(src: Sources, cfg: ReportConfig | None = None) -> DataFrame:
    """Per patient of the completed window (NULL ``mrn`` is one group): total, new flag, churn flags.

    ``total_visits`` counts completed rows with an encounter id, repeats
    included.  ``new_patient`` is 1 with some ``New`` and no ``Follow-Up``
    visit.  A churn flag is 'TRUE' when no completed visit falls on or after
    the cutoff and the patient has no scheduled row in the window.
    """
    cfg = _cfg(cfg)
    visits = completed_rows(src, cfg)
    is_new = new_patient_flag(
        E.label_eq("appt_group", cfg.new_group, cfg), E.label_eq("appt_group", cfg.follow_up_group, cfg)
    )
    totals = visits.groupBy("mrn").agg(
        F.count("csn").alias("total_visits"),
        F.when(is_new, 1).otherwise(0).cast("int").alias("new_patient"),
        F.max("appt_date").alias("__last"),
    )
    totals = flag_no_match(totals, scheduled_rows(src, cfg), "mrn", "__no_booking")
    return totals.select(
        "mrn",
        "total_visits",
        "new_patient",
        *churn_flags(F.col("__last"), F.col("__no_booking"), cfg),
    )


def provider_specialty_visits(src: Sources, cfg: ReportConfig | None = None) -> DataFrame:
    """Per patient, provider and specialty: encounter count and first visit date.

    Only patients with at least one counted visit are kept.  The test is made
    after aggregating, over the patient's few groups, instead of a semi join of
    the raw visits, so a patient with very many visits never lands in one task.
    """
    cfg = _cfg(cfg)
    visits = completed_rows(src, cfg).where(F.col("mrn").isNotNull())
    groups = visits.groupBy("mrn", "visit_prov_id", "dept_specialty_name").agg(
        F.count("csn").alias("visit_count"), F.min("appt_date").alias("min_appt_date")
    )
    per_patient = groups.groupBy("mrn").agg(F.sum("visit_count").alias("__total")).where("__total > 0")
    return groups.join(per_patient.select("mrn"), "mrn", "left_semi")


def _panel_flag_groups(groups: DataFrame, panel: DataFrame, cfg: ReportConfig) -> DataFrame:
    ids = panel.select(E.fold("prov_id", cfg).alias("__panel_id")).distinct().withColumn("__in_panel", F.lit(True))
    ids = bounded_broadcast(ids)
    out = groups.join(ids, E.fold(groups["visit_prov_id"], cfg) == ids["__panel_id"], "left")
    return out.withColumn("__in_panel", F.coalesce(F.col("__in_panel"), F.lit(False))).drop("__panel_id")


def specialty_counts(src: Sources, cfg: ReportConfig | None = None) -> DataFrame:
    """Per patient with a counted visit: 14 specialty counts, two cohort flags, first visit date."""
    cfg = _cfg(cfg)
    groups = _panel_flag_groups(provider_specialty_visits(src, cfg), src.provider_panel, cfg)
    spec, weight = F.col("dept_specialty_name"), F.col("visit_count")
    mapping = [(f"{prefix}_visit_count", label) for prefix, label in cfg.specialties]
    pcp_labels = cfg.specialty_labels(cfg.primary_care_prefixes)
    return groups.groupBy("mrn").agg(
        *pivot_counts(spec, weight, mapping, cfg),
        provider_cohort_flag(F.col("__in_panel"), weight).alias("ucop_pcp_population"),
        specialty_cohort_flag(spec, pcp_labels, weight, cfg).alias("pcp_population"),
        F.min("min_appt_date").alias("min_appt_date"),
    )


def first_visit_dates(src: Sources, cfg: ReportConfig | None = None) -> DataFrame:
    """Per patient with a counted visit: the first completed visit date of the window."""
    cfg = _cfg(cfg)
    return provider_specialty_visits(src, cfg).groupBy("mrn").agg(F.min("min_appt_date").alias("min_appt_date"))


def latest_visit_columns(cfg: ReportConfig) -> list[Column]:
    """Columns taken from a patient's latest completed visit."""
    return [
        F.col("fin_class_name"),
        E.payer_class("fin_class_name", cfg).alias("most_recent_financial_class"),
        F.col("appt_date").alias("most_recent_visit"),
        F.col("center_name").alias("most_recent_visit_center"),
        F.col("visit_prov_id").alias("most_revent_visit_prov_id"),
        F.col("visit_provider_name").alias("most_recent_visit_provider_name"),
        F.col("visit_provider_type").alias("most_recent_visit_provider_type"),
        E.flag_text(E.is_trainee("visit_provider_type", cfg)).alias("is_resident"),
        E.age_bucket("age", cfg).alias("age_bucket"),
        E.age_bucket_order("age", cfg).alias("age_bucket_order"),
    ]


def latest_visits(src: Sources, cfg: ReportConfig, drop_null_keys: bool = False) -> DataFrame:
    """The latest completed visit of each patient: newest date, then larger encounter id, NULL ids last."""
    rows = completed_rows(src, cfg)
    if drop_null_keys:
        rows = rows.where(F.col("mrn").isNotNull())
    if cfg.fold_text:
        rows = rows.withColumn("mrn", E.fold("mrn", cfg))
    latest = latest_per_key(rows, "mrn", "appt_date", "csn", settle=LATEST_SETTLE)
    return latest.select("mrn", *latest_visit_columns(cfg))


def _with_source_demographics(df: DataFrame, src: Sources, cfg: ReportConfig, fold_left: bool = True) -> DataFrame:
    df = enrich_lookup(
        df, src.patient, "mrn", "mrn", cfg, {"sex_name": "__sex_name", "race_1": "__race_1", "race_2": "__race_2"},
        fold_left=fold_left,
    )
    df = enrich_lookup(df, src.patient_language, "mrn", "pat_mrn_id", cfg, {"pt_language": "__pt_language"},
                       fold_left=fold_left)
    return df


def latest_visit_demographics(src: Sources, cfg: ReportConfig | None = None) -> DataFrame:
    """Latest completed visit per patient (NULL ``mrn`` included) with payer class, trainee flag,
    age band and the race, gender and language of the source demographic tables.

    Repeated lookup keys repeat the patient's row.
    """
    cfg = _cfg(cfg)
    df = _with_source_demographics(latest_visits(src, cfg), src, cfg)
    return df.select(
        "mrn",
        "fin_class_name",
        "most_recent_financial_class",
        "most_recent_visit",
        "most_recent_visit_center",
        "most_revent_visit_prov_id",
        "most_recent_visit_provider_name",
        "most_recent_visit_provider_type",
        "is_resident",
        "age_bucket",
        "age_bucket_order",
        E.collapse_race("__race_1", "__race_2", cfg).alias("race"),
        F.col("__sex_name").alias("gender"),
        F.col("__pt_language").alias("pt_language"),
    )


def demographics_slim(src: Sources, cfg: ReportConfig | None = None) -> DataFrame:
    """Latest payer name, gender and language per patient, rows as in ``latest_visit_demographics``."""
    return latest_visit_demographics(src, cfg).select("mrn", "fin_class_name", "gender", "pt_language")


DIM_COLUMNS = {
    "pat_id": "pat_id",
    "patient_name": "patient_name",
    "patient_sex": "__dim_sex",
    "ethnic_group": "__dim_ethnic",
    "race": "__dim_race",
    "language": "__dim_language",
    "patient_zip_code": "patient_zip_code",
    "patient_city": "city",
    "patient_state": "state",
}

def reconciled_columns(cfg: ReportConfig, race_fallback: Column) -> list[Column]:
    return [
        E.resolve_gender("__dim_sex", "__sex_name", cfg).alias("gender"),
        E.resolve_race("__dim_ethnic", "__dim_race", race_fallback, cfg).alias("race"),
        E.resolve_language("__dim_language", "__pt_language", cfg).alias("pt_language"),
    ]


def reconciled_demographics(src: Sources, cfg: ReportConfig | None = None) -> DataFrame:
    """Gender, race and language per patient, reconciled between the patient dimension and the
    source demographic tables; the dimension wins unless its value is missing or a placeholder."""
    cfg = _cfg(cfg)
    latest = latest_visits(src, cfg, drop_null_keys=True).select("mrn")
    df = _with_source_demographics(latest, src, cfg)
    df = enrich_lookup(df, src.dim_patient, "mrn", "patient_mrn", cfg, DIM_COLUMNS)
    return df.select("mrn", *reconciled_columns(cfg, E.collapse_race("__race_1", "__race_2", cfg)))


def with_geography(df: DataFrame, src: Sources, cfg: ReportConfig) -> DataFrame:
    """Left join the ZIP table on the patient's ZIP code; repeated ZIPs repeat the row."""
    return enrich_geography(df, src.population_zipcode_irs, cfg)


def patient_geography(src: Sources, cfg: ReportConfig | None = None) -> DataFrame:
    """Patient dimension rows with county, coordinates and ZIP population; exact ZIP match."""
    cfg = _cfg(cfg)
    dim = src.dim_patient.select(
        "patient_mrn",
        "pat_id",
        "patient_name",
        "patient_zip_code",
        F.col("patient_city").alias("city"),
        F.col("patient_state").alias("state"),
    )
    return with_geography(dim, src, cfg)


# ---------------------------------------------------------------------------
# The fused profile
# ---------------------------------------------------------------------------


def _with_panel_flag(rows: DataFrame, src: Sources, cfg: ReportConfig) -> DataFrame:
    """Add ``__in_panel`` to appointment rows: a join with the panel's distinct ids.

    The panel is tiny, so the join is a broadcast inside the scan's stage; a
    panel too large to broadcast is shuffle-joined on the provider id instead.
    """
    ids = src.provider_panel.select(E.fold("prov_id", cfg).alias("__panel_id")).where(F.col("__panel_id").isNotNull())
    ids = bounded_broadcast(ids.distinct().withColumn("__in_panel", F.lit(True)))
    out = rows.join(ids, E.fold(rows["visit_prov_id"], cfg) == ids["__panel_id"], "left").drop("__panel_id")
    return out.withColumn("__in_panel", F.coalesce(F.col("__in_panel"), F.lit(False)))


def patient_aggregates(src: Sources, cfg: ReportConfig) -> DataFrame:
    """Every per-patient aggregate of the profile in one ``groupBy('mrn')`` over both statuses.

    Rows with a NULL key are dropped at the scan.  Patients without a
    completed row are removed after the aggregate.
    """
    rows = window_rows(src.appointment, [cfg.completed_status, cfg.scheduled_status], cfg)
    rows = rows.where(F.col("mrn").isNotNull())
    if cfg.fold_text:
        rows = rows.withColumn("__spelling", F.col("mrn")).withColumn("mrn", E.fold("mrn", cfg))
    done = is_completed(cfg)
    booked = is_scheduled(cfg)
    counted = done & F.col("csn").isNotNull()
    spec = F.col("dept_specialty_name")
    rows = _with_panel_flag(rows, src, cfg)
    pcp_labels = cfg.specialty_labels(cfg.primary_care_prefixes)
    aggs = [
        count_if(done).alias("__completed_rows"),
        count_if(counted).alias("total_visits"),
        count_if(done & E.label_eq("appt_group", cfg.new_group, cfg)).alias("__new"),
        count_if(done & E.label_eq("appt_group", cfg.follow_up_group, cfg)).alias("__fu"),
        F.max(F.when(done, F.col("appt_date"))).alias("__last"),
        F.min(F.when(done, F.col("appt_date"))).alias("__first"),
        count_if(booked).alias("__bookings"),
        F.min(F.when(booked, F.col("appt_date"))).alias("next_scheduled_appt"),
        count_if(counted & E.in_list(spec, pcp_labels, cfg)).alias("__pcp_visits"),
    ]
    aggs += [count_if(counted & E.label_eq(spec, label, cfg)).alias(f"__{p}") for p, label in cfg.specialties]
    aggs.append(count_if(counted & F.col("__in_panel")).alias("__panel_visits"))
    if cfg.fold_text:
        aggs.append(F.min(F.when(done, F.col("__spelling"))).alias("__spelling"))
    return rows.groupBy("mrn").agg(*aggs).where(F.col("__completed_rows") > 0)


def patient_profile(src: Sources, cfg: ReportConfig | None = None) -> DataFrame:
    """Per-patient profile at the reporting instant: visits, churn, specialty mix, cohorts,
    latest and next appointment, reconciled demographics and geography (44 columns).

    One row per patient with a completed visit in the window, repeated once
    per combination of matching lookup rows.  Patients whose completed rows all
    lack an encounter id have a total of 0 and NULL specialty counts, cohort
    flags and first visit date.  Where keys are compared as folded text, ``mrn`` is
    the smallest spelling on the patient's completed rows.
    """
    cfg = _cfg(cfg)
    agg = patient_aggregates(src, cfg)
    counted = F.col("total_visits") > 0
    latest = latest_visits(src, cfg, drop_null_keys=True)
    df = agg.join(latest, "mrn", "left")
    df = enrich_lookup(df, src.dim_patient, "mrn", "patient_mrn", cfg, DIM_COLUMNS, fold_left=False)
    df = with_geography(df, src, cfg)
    df = _with_source_demographics(df, src, cfg, fold_left=False)
    no_booking = F.col("__bookings") == 0
    c12, c24 = churn_flags(F.col("__last"), no_booking, cfg)
    new = E.flag_text((F.col("__new") > 0) & (F.col("__fu") == 0))
    gender, race, language = reconciled_columns(cfg, E.collapse_race("__race_1", "__race_2", cfg))
    specialty = {f"{p}_visit_count": F.when(counted, F.col(f"__{p}")).alias(f"{p}_visit_count") for p, _ in cfg.specialties}
    cols = {
        "new_patient": new.alias("new_patient"),
        "min_appt_date": F.when(counted, F.col("__first")).alias("min_appt_date"),
        CHURN_12: c12,
        CHURN_24: c24,
        "gender": gender,
        "race": race,
        "pt_language": language,
        "ucop_pcp_population": F.when(counted, E.flag_text(F.coalesce(F.col("__panel_visits"), F.lit(0)) > 0)).alias(
            "ucop_pcp_population"
        ),
        "pcp_population": F.when(counted, E.flag_text(F.col("__pcp_visits") > 0)).alias("pcp_population"),
        **specialty,
    }
    if cfg.fold_text:
        cols["mrn"] = F.col("__spelling").alias("mrn")
    return df.select(*[cols.get(c, F.col(f"`{c}`")) for c in PROFILE_COLUMNS])


def patient_profile_staged(src: Sources, cfg: ReportConfig | None = None) -> DataFrame:
    """The profile composed from the staged datasets, join for join as the report is written.

    Slower than :func:`patient_profile` (it reads the appointments several
    times); kept as an executable statement of the semantics.
    """
    cfg = _cfg(cfg)
    totals = visit_totals(src, cfg).where(F.col("mrn").isNotNull())
    counts = specialty_counts(src, cfg)
    demo = latest_visit_demographics(src, cfg).where(F.col("mrn").isNotNull())
    demo = demo.select(
        "mrn",
        *[c for c in demo.columns if c.startswith("most_") or c in ("is_resident", "age_bucket", "age_bucket_order")],
        F.col("race").alias("__demo_race"),
        F.col("gender").alias("__sex_name"),
        F.col("pt_language").alias("__pt_language"),
    )
    ranked = scheduled_visits(src, cfg).where(F.col("mrn").isNotNull())
    df = enrich_lookup(totals, src.dim_patient, "mrn", "patient_mrn", cfg, DIM_COLUMNS)
    df = df.join(counts, "mrn", "left")
    df = with_geography(df, src, cfg)
    df = join_first_ranked(df.join(demo, "mrn", "left"), ranked, "mrn")
    gender, race, language = reconciled_columns(cfg, F.col("__demo_race"))
    new = E.flag_text(F.col("new_patient") != 0)
    cols = {"new_patient": new.alias("new_patient"), "gender": gender, "race": race, "pt_language": language}
    return df.select(*[cols.get(c, F.col(f"`{c}`")) for c in PROFILE_COLUMNS])


def patient_profile_mart(src: Sources, cfg: ReportConfig | None = None) -> DataFrame:
    """Six-column consolidated mart: every visit-total row, the NULL-key group included.

    Rows repeat per matching patient-dimension row, per ZIP row of that
    dimension row, and per latest-visit row of the same non-NULL patient.
    """
    cfg = _cfg(cfg)
    totals = visit_totals(src, cfg).select("mrn", "total_visits")
    dim = src.dim_patient.select(
        E.fold("patient_mrn", cfg).alias("__dim_key"), "pat_id", "patient_zip_code"
    )
    df = totals.join(dim, E.fold(totals["mrn"], cfg) == dim["__dim_key"], "left").drop("__dim_key")
    df = with_geography(df, src, cfg)
    demo = latest_visit_demographics(src, cfg).where(F.col("mrn").isNotNull()).select(
        F.col("mrn").alias("__demo_key"), "age_bucket", "age_bucket_order"
    )
    df = df.join(demo, df["mrn"] == demo["__demo_key"], "left").drop("__demo_key")
    firsts = first_visit_dates(src, cfg).withColumnRenamed("mrn", "__first_key")
    df = df.join(firsts, df["mrn"] == firsts["__first_key"], "left").drop("__first_key")
    return df.select("mrn", "pat_id", "age_bucket", "age_bucket_order", "total_visits", "min_appt_date")
