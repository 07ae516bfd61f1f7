"""Loading with declared schemas, and round trips of views, stored tables and versioned snapshots."""

import os

import pytest

from conftest import assert_same_rows, sf_dir
from visitwise.schemas import SOURCE_SCHEMAS
from visitwise.sources import snapshots
from visitwise.sources.tables import SchemaError, conform, load_sources, publish_table, publish_view


def test_every_source_matches_its_schema(spark):
    src = load_sources(spark, sf_dir("sf0.01"))
    for name, schema in SOURCE_SCHEMAS.items():
        df = getattr(src, name)
        assert df.schema == schema, name


def test_missing_column_fails(spark):
    df = spark.read.parquet(os.path.join(sf_dir("sf0.001"), "patient.parquet")).drop("race_2")
    with pytest.raises(SchemaError):
        conform(df, "patient")


def test_numeric_age_is_cast_to_text(spark):
    df = spark.createDataFrame([("0000000001", 41)], "pat_mrn_id string, pt_language int")
    assert conform(df, "patient_language").schema == SOURCE_SCHEMAS["patient_language"]


def test_uncastable_value_fails(spark):
    df = spark.createDataFrame([("x", "not a number", None, None, None)], "zip string, county string, latitude string, longitude string, irs_estimated_population string")
    df = df.withColumn("latitude", df["county"])
    with pytest.raises(Exception):
        conform(df, "population_zipcode_irs").collect()


def test_view_reads_files_added_later(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    df.write.parquet(f"{tmp_path}/kv")
    publish_view(spark, f"SELECT * FROM parquet.`{tmp_path}/kv` WHERE k > 1", "kv_view")
    assert [tuple(r) for r in spark.table("kv_view").collect()] == [(2, "b")]
    spark.createDataFrame([(3, "c")], df.schema).write.mode("append").parquet(f"{tmp_path}/kv")
    assert sorted(map(tuple, spark.table("kv_view").collect())) == [(2, "b"), (3, "c")]


def test_staging_views_follow_the_appointment_folder(spark, tmp_path):
    from visitwise import jobs

    rows = spark.read.parquet(f"{sf_dir('sf0.001')}/appointment.parquet")
    rows.where("csn % 2 = 0").write.parquet(f"{tmp_path}/appointment.parquet")
    jobs.stg_visits(spark, str(tmp_path), view="visits_then")
    jobs.stg_visit_scheduled(spark, str(tmp_path), view="bookings_then")
    rows.where("csn % 2 <> 0 or csn is null").write.mode("append").parquet(f"{tmp_path}/appointment.parquet")
    for view, job in (("visits_then", jobs.stg_visits), ("bookings_then", jobs.stg_visit_scheduled)):
        assert_same_rows(spark.table(view), [tuple(r) for r in job(spark, sf_dir("sf0.001")).collect()])


def test_table_round_trips(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    stored = publish_table(df, str(tmp_path / "kv"))
    assert sorted(map(tuple, stored.collect())) == [(1, "a"), (2, "b")]
    stored = publish_table(df.where("k = 1"), str(tmp_path / "kv"))
    assert [tuple(r) for r in stored.collect()] == [(1, "a")]


def test_snapshots_ignore_uncommitted_versions(spark, tmp_path):
    root = str(tmp_path / "snap")
    assert snapshots.read_latest(spark, root) is None
    snapshots.write_version(spark.createDataFrame([(1,)], "k int"), root)
    snapshots.write_version(spark.createDataFrame([(2,)], "k int"), root)
    os.makedirs(snapshots.version_path(root, 3))
    assert snapshots.committed_versions(spark, root) == [1, 2]
    assert [r.k for r in snapshots.read_latest(spark, root).collect()] == [2]
    snapshots.write_version(spark.createDataFrame([(3,)], "k int"), root)
    assert snapshots.committed_versions(spark, root) == [1, 2, 3]


def test_job_fails_on_missing_column(spark, tmp_path):
    from visitwise import jobs

    folder = tmp_path / "sources"
    for name in SOURCE_SCHEMAS:
        df = spark.read.parquet(os.path.join(sf_dir("sf0.001"), f"{name}.parquet"))
        if name == "patient":
            df = df.drop("race_2")
        df.write.parquet(str(folder / f"{name}.parquet"))
    assert jobs.visit_totals(spark, str(folder)).count() > 0
    with pytest.raises(SchemaError):
        jobs.patient_profile(spark, str(folder))


def test_sources_read_only_what_is_used(spark):
    src = load_sources(spark, sf_dir("sf0.001"))
    assert src._frames == {}
    src.appointment
    assert set(src._frames) == {"appointment"}


def test_publish_to_catalog_table(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    stored = publish_table(df, "visitwise_kv_table")
    assert sorted(map(tuple, stored.collect())) == [(1, "a"), (2, "b")]
    stored = publish_table(df.where("k = 2"), "visitwise_kv_table")
    assert [tuple(r) for r in spark.table("visitwise_kv_table").collect()] == [(2, "b")]
