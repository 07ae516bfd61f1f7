"""Laws the jobs keep on the sample data: merges, refreshes, folding, future-only bookings."""

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from visitwise import jobs
from visitwise.config import ReportConfig
from visitwise.plans import changes as C
from visitwise.plans import incremental as I
from visitwise.plans import profile as P
from visitwise.sources.tables import load_sources


@pytest.fixture(scope="module")
def src(spark):
    return load_sources(spark, sf_dir("sf0.01"))


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merge_is_idempotent_and_order_free(spark, src):
    once = C.merge_changes(src.appointment, src.appointment_updates)
    twice = C.merge_changes(once, src.appointment_updates)
    assert same(once, twice)
    shuffled = src.appointment_updates.orderBy(F.rand(7)).repartition(5)
    assert same(once, C.merge_changes(src.appointment, shuffled))


def test_merge_keeps_untouched_rows(src):
    merged = C.merge_changes(src.appointment, src.appointment_updates)
    touched = src.appointment_updates.select("csn").distinct()
    untouched_before = src.appointment.join(touched, "csn", "left_anti")
    untouched_after = merged.join(touched, "csn", "left_anti")
    assert same(untouched_before, untouched_after)
    assert merged.join(touched, "csn", "left_semi").groupBy("csn").count().where("count > 1").count() == 0


def test_refresh_equals_rebuild(spark, src):
    old, new = ReportConfig(as_of="2026-03-15 12:00:00"), ReportConfig(as_of="2026-05-01 00:00:00")
    previous = P.patient_profile(src, old)
    merged = C.merge_changes(src.appointment, src.appointment_updates)
    changed = I.changed_patients(src.appointment, src.appointment_updates)
    refreshed = I.refresh_profile(previous, src.with_appointment(merged), changed, old, new)
    assert same(refreshed, P.patient_profile(src.with_appointment(merged), new))


def test_refresh_job_equals_rebuild(spark, src):
    refreshed = jobs.incremental_profile_refresh(spark, sf_dir("sf0.01"))
    merged = C.merge_changes(src.appointment, src.appointment_updates)
    assert same(refreshed, P.patient_profile(src.with_appointment(merged), ReportConfig(as_of="2026-05-01 00:00:00")))


def test_churn_implication_and_invariants(spark):
    profile = jobs.patient_profile(spark, sf_dir("sf0.01"))
    assert profile.where("`24_month_churn` = 'TRUE' AND `12_month_churn` = 'FALSE'").count() == 0
    assert jobs.check_profile_invariants(spark, sf_dir("odd")).count() == 0


def test_future_only_churns_at_least_as_often(spark):
    base = jobs.patient_profile(spark, sf_dir("sf0.01"))
    future = jobs.patient_profile_future_only(spark, sf_dir("sf0.01"))
    for flag in ("12_month_churn", "24_month_churn"):
        assert future.where(f"`{flag}` = 'TRUE'").count() >= base.where(f"`{flag}` = 'TRUE'").count()
    cols = [c for c in base.columns if c not in ("next_scheduled_appt", "12_month_churn", "24_month_churn")]
    assert same(base.select(*cols), future.select(*cols))


def test_folding_ignores_case_and_trailing_spaces(spark, src):
    cfg = ReportConfig(fold_text=True)
    labels = ["appt_status", "appt_group", "dept_specialty_name", "fin_class_name", "visit_provider_type"]
    altered = src.appointment
    for c in labels:
        altered = altered.withColumn(c, F.when(F.col("csn") % 2 == 0, F.lower(F.col(c))).otherwise(F.concat(F.upper(F.col(c)), F.lit("  "))))
    base = P.patient_profile(src, cfg)
    other = P.patient_profile(src.with_appointment(altered), cfg)
    keep = ["mrn", "total_visits", "new_patient", "12_month_churn", "24_month_churn", "most_recent_financial_class",
            "is_resident", "c_visit_count", "pc_visit_count", "ucop_pcp_population", "pcp_population"]
    assert same(base.select(*keep), other.select(*keep))


def test_folded_profile_counts_variant_labels(spark):
    exact = jobs.patient_profile(spark, sf_dir("sf0.01"))
    folded = jobs.patient_profile_folded_text(spark, sf_dir("sf0.01"))
    assert folded.select("mrn").distinct().count() >= exact.select("mrn").distinct().count()
    total = lambda df: df.select("mrn", "total_visits").distinct().agg(F.sum("total_visits")).first()[0]
    assert total(folded) > total(exact)
