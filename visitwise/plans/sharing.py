"""The patient profile without identifying details, after the HIPAA Safe Harbor rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitwise.config import ReportConfig
from visitwise.operators.relational import bounded_broadcast

#: Three-digit ZIP areas with at most so many people are not named.
SMALL_AREA = 20_000


def patient_key(mrn: Column, secret: DataFrame) -> Column:
    """A keyed hash of the patient key; ``secret`` is a table of one value, which stays out of printed plans and logs."""
    inner = F.sha2(F.concat(secret.scalar(), mrn), 256)
    return F.sha2(F.concat(secret.scalar(), inner), 256)


def large_zip_areas(zips: DataFrame) -> DataFrame:
    """``zip3`` of every area that may be named; a repeated ZIP code counts once, with its smallest population."""
    people = zips.groupBy("zip").agg(F.coalesce(F.min("irs_estimated_population"), F.lit(0)).alias("people"))
    areas = people.groupBy(F.substring("zip", 1, 3).alias("zip3")).agg(F.sum("people").alias("people"))
    return areas.where(F.col("people") > SMALL_AREA).select("zip3")


def deidentified_profile(profile: DataFrame, zips: DataFrame, secret: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Distinct profile rows with a pseudonym for the patient, years for dates and three-digit areas for addresses."""
    area = F.when(F.col("patient_zip_code").rlike(r"\A[0-9]{5}"), F.substring("patient_zip_code", 1, 3))
    named = bounded_broadcast(large_zip_areas(zips).select(F.col("zip3").alias("__named")))
    rows = profile.withColumn("__area", area).join(named, F.col("__area") == F.col("__named"), "left")
    return rows.select(
        patient_key(F.col("mrn"), secret).alias("patient_key"),
        "age_bucket", "age_bucket_order", "new_patient", "most_recent_financial_class", "is_resident",
        F.year("most_recent_visit").alias("last_visit_year"),
        F.year("min_appt_date").alias("first_visit_year"),
        F.year("next_scheduled_appt").alias("next_visit_year"),
        "`12_month_churn`", "`24_month_churn`", "gender", "race", "pt_language", "total_visits",
        *[f"{prefix}_visit_count" for prefix, _ in cfg.specialties],
        F.when(F.col("__area").isNotNull(), F.coalesce("__named", F.lit("000"))).alias("zip3"),
        "state", "ucop_pcp_population", "pcp_population",
    ).distinct()
