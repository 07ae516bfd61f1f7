"""Approximate reports against exact answers: every estimate within the allowed error."""

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from visitwise import jobs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_patients_by_center_month(spark, scale):
    folder = sf_dir(scale)
    est = jobs.approx_distinct_patients_by_center_month(spark, folder)
    a = spark.read.parquet(f"{folder}/appointment.parquet").where("appt_status = 'Completed' AND appt_date IS NOT NULL")
    exact = a.groupBy("center_name", F.trunc(F.to_date("appt_date"), "MM").alias("visit_month")).agg(
        F.count_distinct("mrn").alias("exact")
    )
    both = est.join(exact, [est.center_name.eqNullSafe(exact.center_name), est.visit_month == exact.visit_month], "full_outer")
    assert both.where(est.patients_estimate.isNull() | exact.exact.isNull()).count() == 0
    assert both.where(F.abs(F.col("patients_estimate") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_patients_by_provider(spark, scale):
    folder = sf_dir(scale)
    est = jobs.approx_distinct_patients_by_provider(spark, folder)
    a = spark.read.parquet(f"{folder}/appointment.parquet").where("visit_prov_id IS NOT NULL")
    exact = a.groupBy("visit_prov_id").agg(F.count_distinct("mrn").alias("exact"))
    both = est.join(exact, "visit_prov_id", "full_outer")
    assert both.where(F.col("patients_estimate").isNull() | F.col("exact").isNull()).count() == 0
    assert both.where(F.abs(F.col("patients_estimate") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_visit_quantiles(spark, scale):
    folder = sf_dir(scale)
    got = {r.quantile: r.value for r in jobs.approx_visits_per_patient_quantiles(spark, folder).collect()}
    values = sorted(r.total_visits for r in jobs.visit_totals(spark, folder).where("mrn IS NOT NULL").collect())
    n = len(values)
    assert set(got) == {0.5, 0.9, 0.99}
    for q, v in got.items():
        positions = [p for p in range(1, n + 1) if values[p - 1] == v]
        assert any(abs(p - q * n) <= 0.01 * n for p in positions), (q, v)
