"""A refreshed profile equals one built anew, whatever changed since it was stored."""

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, sf_dir
from visitwise import jobs
from visitwise.schemas import SOURCE_SCHEMAS


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Locations of the sources, without further appointment changes, and of a profile stored from them."""
    folder = tmp_path_factory.mktemp("refresh")
    places = {name: f"{sf_dir('sf0.001')}/{name}.parquet" for name in SOURCE_SCHEMAS}
    spark.read.parquet(places["appointment_updates"]).limit(0).write.parquet(f"{folder}/updates")
    places["appointment_updates"] = f"{folder}/updates"
    jobs.incremental_profile_refresh(spark, places, target=f"{folder}/profile")
    return places, f"{folder}/profile"


@pytest.mark.parametrize("table, column", [
    ("patient", "sex_name"), ("patient_language", "pt_language"), ("dim_patient", "patient_city"), ("population_zipcode_irs", "county"), ("provider_panel", "prov_id"),
])
def test_changed_lookups_are_noticed(spark, stored, tmp_path, table, column):
    places, profile = stored
    changed = F.when(F.crc32(F.col(column).cast("binary")) % 2 == 0, F.lit("changed")).otherwise(F.col(column))
    spark.read.parquet(places[table]).withColumn(column, changed).write.parquet(f"{tmp_path}/{table}")
    places = places | {table: f"{tmp_path}/{table}"}
    options = {"previous_as_of": jobs.REFRESH_INSTANT, "target": f"{tmp_path}/out"}
    refreshed = jobs.incremental_profile_refresh(spark, places, previous=profile, **options)
    assert_same_rows(refreshed, [tuple(r) for r in jobs.patient_profile(spark, places, jobs.REFRESH_INSTANT).collect()])


def test_a_profile_of_another_instant_is_built_anew(spark, stored):
    places, profile = stored
    refreshed = jobs.incremental_profile_refresh(spark, places, previous=profile, previous_as_of="2025-01-01 00:00:00")
    assert_same_rows(refreshed, [tuple(r) for r in jobs.patient_profile(spark, places, jobs.REFRESH_INSTANT).collect()])


def test_many_affected_patients_are_joined_after_aggregating(spark):
    from visitwise.plans.incremental import profile_of
    from visitwise.sources.tables import load_sources

    src, cfg = load_sources(spark, sf_dir("sf0.001")), jobs.config()
    patients = src.appointment.where("mrn is not null and csn % 3 = 0").select("mrn").distinct()
    few = profile_of(patients, src, cfg)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        many = profile_of(patients, src, cfg, limit=0)
        lines = many._jdf.queryExecution().optimizedPlan().toString().splitlines()
        below = lines[next(n for n, line in enumerate(lines) if "LeftSemi" in line) + 1:]
        first = next(line for line in below if "Aggregate" in line or "Relation" in line)
        assert "Aggregate" in first
        assert_same_rows(many, [tuple(r) for r in few.collect()])
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
