"""Reports built on the patient profile.

A profile row repeats when a lookup key repeats, so every report first reduces
the profile to distinct (patient, attribute) rows and then counts patients.
Both steps are aggregations that Spark combines map-side, so a hot value never
gathers raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitwise.config import ReportConfig
from visitwise.functions.expressions import timestamp_literal
from visitwise.operators.relational import bounded_broadcast, count_if
from visitwise.plans.profile import CHURN_12, CHURN_24


def _is_true(name: str) -> Column:
    return F.col(f"`{name}`") == F.lit("TRUE")


def _patients(profile: DataFrame, *cols: str) -> DataFrame:
    """One row per patient and distinct combination of ``cols``."""
    return profile.select("mrn", *[F.col(f"`{c}`") for c in cols]).distinct()


def churn_by(profile: DataFrame, dimension: str) -> DataFrame:
    """Patients and churned patients per value of a latest-visit column (NULL one group)."""
    base = _patients(profile, dimension, CHURN_12, CHURN_24)
    out = base.groupBy(dimension).agg(
        F.count(F.lit(1)).alias("patients"),
        count_if(_is_true(CHURN_12)).alias("churned_12"),
        count_if(_is_true(CHURN_24)).alias("churned_24"),
    )
    return out.withColumn("churn_rate_12", F.col("churned_12") / F.col("patients"))


def churn_by_center(profile: DataFrame) -> DataFrame:
    return churn_by(profile, "most_recent_visit_center")


def churn_by_payer_class(profile: DataFrame) -> DataFrame:
    return churn_by(profile, "most_recent_financial_class")


def cohort_flags_by_center(profile: DataFrame) -> DataFrame:
    """Primary-care cohort membership per center of the latest visit."""
    base = _patients(profile, "most_recent_visit_center", "ucop_pcp_population", "pcp_population")
    panel, pcp = _is_true("ucop_pcp_population"), _is_true("pcp_population")
    return base.groupBy("most_recent_visit_center").agg(
        F.count(F.lit(1)).alias("patients"),
        count_if(panel).alias("panel_patients"),
        count_if(pcp).alias("pcp_patients"),
        count_if(panel & pcp).alias("both_patients"),
        count_if(F.col("ucop_pcp_population").isNull()).alias("no_count_patients"),
    )


def demographic_mix(profile: DataFrame) -> DataFrame:
    """Patients per reconciled (gender, race, language); a patient counts once per combination it shows."""
    base = _patients(profile, "gender", "race", "pt_language")
    return base.groupBy("gender", "race", "pt_language").agg(F.count(F.lit(1)).alias("patients"))


def age_gender_pyramid(profile: DataFrame) -> DataFrame:
    """Patients per age band and reconciled gender."""
    base = _patients(profile, "age_bucket", "age_bucket_order", "gender")
    out = base.groupBy("age_bucket", "age_bucket_order", "gender").agg(F.count(F.lit(1)).alias("patients"))
    return out.select("age_bucket", "age_bucket_order", "gender", "patients")


def county_penetration(profile: DataFrame, zips: DataFrame) -> DataFrame:
    """Patients seen per county of the ZIP table against the county's summed ZIP population."""
    counties = zips.groupBy("county").agg(F.sum("irs_estimated_population").alias("zip_population"))
    seen = (
        _patients(profile, "county")
        .where(F.col("county").isNotNull())
        .groupBy("county")
        .agg(F.count(F.lit(1)).alias("patients"))
    )
    out = counties.join(seen, "county", "left").withColumn("patients", F.coalesce(F.col("patients"), F.lit(0)))
    rate = F.when(F.col("zip_population") > 0, 1000.0 * F.col("patients") / F.col("zip_population"))
    return out.select("county", "zip_population", "patients", rate.alias("patients_per_1000"))


def provider_attributed_panels(profile: DataFrame, panel: DataFrame) -> DataFrame:
    """Patients attributed to each provider by their latest visit, with new and churned counts."""
    prov = "most_revent_visit_prov_id"
    base = _patients(profile, prov, "new_patient", CHURN_12).where(F.col(prov).isNotNull())
    out = base.groupBy(prov).agg(
        F.count(F.lit(1)).alias("attributed"),
        count_if(_is_true("new_patient")).alias("new_patients"),
        count_if(_is_true(CHURN_12)).alias("churned_12"),
    )
    ids = bounded_broadcast(panel.select(F.col("prov_id").alias("__pid")).distinct().withColumn("__hit", F.lit(True)))
    out = out.join(ids, out[prov] == ids["__pid"], "left")
    return out.select(prov, "attributed", "new_patients", "churned_12", F.col("__hit").isNotNull().alias("in_panel"))


OUTREACH_COLUMNS = (
    "mrn",
    "patient_name",
    "pt_language",
    "city",
    "state",
    "most_recent_visit",
    "most_recent_visit_center",
    "most_revent_visit_prov_id",
)


def outreach_list(profile: DataFrame) -> DataFrame:
    """Contact rows of patients churned at 12 months, one per distinct combination of contact details."""
    return profile.where(_is_true(CHURN_12)).select(*OUTREACH_COLUMNS).distinct()


def specialty_mix_by_age_band(profile: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Visits and patients per age band and specialty column of the profile."""
    prefixes = [p for p, _ in cfg.specialties]
    base = profile.select(
        "mrn", "age_bucket", "age_bucket_order", *[F.col(f"{p}_visit_count").alias(p) for p in prefixes]
    ).distinct()
    long = base.unpivot(["mrn", "age_bucket", "age_bucket_order"], prefixes, "specialty", "visits")
    out = long.groupBy("age_bucket", "age_bucket_order", "specialty").agg(
        F.coalesce(F.sum("visits"), F.lit(0)).cast("long").alias("visits"),
        count_if(F.col("visits") > 0).alias("patients"),
    )
    return out.select("age_bucket", "age_bucket_order", "specialty", "visits", "patients")


def lookup_fanout_report(profile: DataFrame, dim: DataFrame, patient: DataFrame, language: DataFrame, zips: DataFrame) -> DataFrame:
    """Profile patients repeated by duplicate keys, per lookup, and the surplus of profile rows."""
    patients = profile.select("mrn").distinct()

    def repeated(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1").select(F.col(key).alias("__key"))

    def affected(keys: DataFrame, name: str) -> DataFrame:
        hit = patients.join(keys, patients["mrn"] == keys["__key"], "left_semi")
        return hit.agg(F.count(F.lit(1)).alias("patients_affected")).select(
            F.lit(name).alias("table_name"), "patients_affected"
        )

    zip_keys = repeated(zips, "zip")
    dim_on_repeated_zip = dim.join(zip_keys, dim["patient_zip_code"] == zip_keys["__key"], "left_semi")
    rows = [
        affected(repeated(dim, "patient_mrn"), "dim_patient"),
        affected(repeated(patient, "mrn"), "patient"),
        affected(repeated(language, "pat_mrn_id"), "patient_language"),
        affected(dim_on_repeated_zip.select(F.col("patient_mrn").alias("__key")).distinct(), "population_zipcode_irs"),
    ]
    surplus = profile.agg((F.count(F.lit(1)) - F.count_distinct("mrn")).alias("patients_affected")).select(
        F.lit("profile").alias("table_name"), "patients_affected"
    )
    out = rows[0]
    for r in rows[1:] + [surplus]:
        out = out.unionByName(r)
    return out


def check_profile_invariants(profile: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Rows breaking a law every correct profile keeps, as (mrn, violation)."""
    counts = [F.col(f"{p}_visit_count") for p, _ in cfg.specialties]
    total = counts[0]
    for c in counts[1:]:
        total = total + c
    any_null = F.lit(False)
    for c in counts:
        any_null = any_null | c.isNull()
    laws = {
        "churn_order": _is_true(CHURN_24) & (F.col(f"`{CHURN_12}`") == F.lit("FALSE")),
        "count_sum": total > F.col("total_visits"),
        "first_after_latest": F.col("min_appt_date") > F.col("most_recent_visit"),
        "outside_window": F.col("most_recent_visit") < timestamp_literal(cfg.window_start),
        "null_counts": (F.col("total_visits") > 0) & any_null,
    }
    broken = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in laws.items()])
    out = profile.select("mrn", F.explode(F.array_compact(broken)).alias("violation"))
    return out.distinct()
