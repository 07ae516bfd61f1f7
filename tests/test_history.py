"""Point-in-time jobs against the profile recomputed at one instant over the rows loaded by then."""

from datetime import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from visitwise import jobs
from visitwise.config import ReportConfig
from visitwise.plans import history as H
from visitwise.plans import profile as P
from visitwise.plans import reports as R
from visitwise.sources.tables import load_sources


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("instant", [dt(2024, 1, 1), dt(2025, 6, 1), dt(2026, 3, 1)])
def test_center_month_equals_profile_at_instant(spark, scale, instant):
    src = load_sources(spark, sf_dir(scale))
    monthly = H.churn_by_center_month(src, ReportConfig(), dt(2024, 1, 1), dt(2026, 3, 1)).where(
        F.col("as_of") == F.lit(instant.isoformat(sep=" ")).cast("timestamp_ntz")
    )
    cfg = ReportConfig(as_of=instant).resolved()
    seen = src.with_appointment(src.appointment.where(F.col("loaded_at") <= F.lit(instant.isoformat(sep=" ")).cast("timestamp_ntz")))
    expected = R.churn_by_center(P.patient_profile(seen, cfg))
    got = {r.center_name: (r.patients, r.churned_12, r.churned_24) for r in monthly.collect()}
    want = {r.most_recent_visit_center: (r.patients, r.churned_12, r.churned_24) for r in expected.collect()}
    assert got == want


def test_center_month_totals_match_backfill(spark):
    by_center = jobs.churn_by_center_month(spark, sf_dir("sf0.01"))
    totals = by_center.groupBy("as_of").agg(F.sum("patients").alias("p"), F.sum("churned_12").alias("c"))
    backfill = jobs.profile_monthly_backfill(spark, sf_dir("sf0.01"))
    joined = totals.join(backfill, "as_of")
    assert joined.count() == 27
    assert joined.where("p != patients OR c != churned_12").count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_single_pass_diff_equals_two_evaluations(spark, scale):
    src = load_sources(spark, sf_dir(scale))
    a, b = ReportConfig(as_of=dt(2025, 11, 20, 8, 30)).resolved(), ReportConfig(as_of=dt(2026, 3, 15, 12)).resolved()
    got = H.profile_snapshot_diff(src, a, b)
    ta = H.totals_as_seen_at(src, a).select(
        "mrn", F.col("total_visits").alias("ta"), F.col("`12_month_churn`").alias("a12"), F.col("`24_month_churn`").alias("a24")
    )
    tb = H.totals_as_seen_at(src, b).select(
        "mrn", F.col("total_visits").alias("tb"), F.col("`12_month_churn`").alias("b12"), F.col("`24_month_churn`").alias("b24")
    )
    both = ta.join(tb, "mrn", "full_outer")
    want = {}
    for r in both.collect():
        if r.ta is None:
            change = "entered"
        elif r.tb is None:
            change = "left"
        elif (r.ta, r.a12, r.a24) != (r.tb, r.b12, r.b24):
            change = "changed"
        else:
            continue
        want[r.mrn] = (change, r.ta, r.tb, r.a12, r.b12, r.a24, r.b24)
    rows = {r.mrn: (r.change, r.total_visits_a, r.total_visits_b, r.churn_12_a, r.churn_12_b, r.churn_24_a, r.churn_24_b)
            for r in got.collect()}
    assert rows == want


def test_rows_are_expanded_to_instants_only_after_they_were_shuffled(spark):
    states = H.patient_states_by_instant(load_sources(spark, sf_dir("sf0.001")), ReportConfig(), dt(2024, 1, 1), dt(2026, 3, 1), with_center=True)
    plan = states._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate explode") < plan.index("Exchange hashpartitioning(mrn")
