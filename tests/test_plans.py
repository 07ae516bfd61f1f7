"""Plan shape: pushed filters, pruned columns, no Python evaluation, no nested-loop or cartesian joins."""

import re

import pytest

from conftest import sf_dir
from visitwise import jobs

BATCH_JOBS = [
    "patient_profile", "patient_profile_folded_text", "patient_profile_future_only", "patient_profile_mart",
    "stg_visits", "stg_visit_scheduled", "visit_totals", "provider_specialty_visits", "specialty_counts",
    "first_visit_dates", "latest_visit_demographics", "reconciled_demographics", "patient_geography",
    "churn_by_center", "county_penetration", "provider_attributed_panels", "specialty_mix_by_age_band",
    "lookup_fanout_report", "check_profile_invariants", "monthly_specialty_visits", "first_visit_retention",
    "late_load_report", "provider_panel_coverage", "patients_without_booking", "top_providers_by_patients",
    "approx_visits_per_patient_quantiles", "specialty_patient_overlap", "payer_class_changes",
    "check_unique_lookup_keys", "check_unique_csn", "check_orphan_appointments", "check_change_feed",
    "source_load_report", "profile_monthly_backfill", "churn_status_history", "profile_snapshot_diff",
    "churn_by_center_month", "patient_profile_staged", "demographics_slim", "churn_by_payer_class",
    "cohort_flags_by_center", "demographic_mix", "age_gender_pyramid", "outreach_list", "scheduled_backlog",
    "appointment_status_mix", "past_due_bookings", "next_scheduled_appointment", "visit_age_bands",
    "visit_payer_classes", "months_since_last_visit", "trainee_visit_share", "new_patients_by_month",
    "approx_distinct_patients_by_center_month", "approx_distinct_patients_by_provider", "check_not_null_mrn",
    "check_accepted_status", "check_accepted_group", "check_accepted_payer", "check_malformed_age",
    "check_unmatched_zip", "appointment_quarantine",
]


@pytest.fixture(autouse=True)
def unstored(monkeypatch):
    """Jobs return what they would store, so that its plan can be read."""
    monkeypatch.setattr(jobs, "publish_table", lambda df, *_: df)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_and_no_nested_loops(spark, name):
    text = plan(getattr(jobs, name)(spark, sf_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plan has {bad}"


def test_profile_scans_appointment_twice_with_pushdown(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    df = jobs.patient_profile(spark, sf_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "appointment.parquet" in line]
    assert 1 <= len(scans) <= 2
    for line in scans:
        pushed = line.split("PushedFilters: [", 1)[1].split("], ReadSchema", 1)[0]
        assert "appt_status" in pushed and "GreaterThanOrEqual(appt_date" in pushed and "IsNotNull(mrn)" in pushed
        schema = re.search(r"ReadSchema: struct<([^>]*)>", line).group(1)
        assert "department_name" not in schema and "loaded_at" not in schema


def test_profile_top1_is_limited_before_shuffle(spark):
    text = plan(jobs.patient_profile(spark, sf_dir("sf0.001")))
    assert "WindowGroupLimit" in text


def test_profile_aggregate_combines_map_side(spark):
    text = plan(jobs.patient_profile(spark, sf_dir("sf0.001")))
    assert "partial_count" in text and "HashAggregate" in text
    assert "SortAggregate" not in text
