"""Jobs that store their result: replacement, versioning, split tables and the command line."""

from pyspark.sql import functions as F

from conftest import sf_dir
from visitwise import jobs
from visitwise.__main__ import main as cli
from visitwise.sources import snapshots


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_profile_target_is_replaced(spark, tmp_path):
    target = str(tmp_path / "profile")
    first = jobs.patient_profile(spark, sf_dir("sf0.001"), target=target)
    assert first.count() == jobs.patient_profile(spark, sf_dir("sf0.001")).count()
    second = jobs.patient_profile(spark, sf_dir("sf0.001"), as_of="2025-03-15 12:00:00", target=target)
    assert same(snapshots.read_latest(spark, target), second)
    assert same(second, jobs.patient_profile(spark, sf_dir("sf0.001"), as_of="2025-03-15 12:00:00"))


def test_quarantine_split_keeps_every_row(spark, tmp_path):
    clean, held = str(tmp_path / "clean"), str(tmp_path / "held")
    quarantined = jobs.appointment_quarantine(spark, sf_dir("odd"), clean_target=clean, quarantine_target=held)
    total = spark.read.parquet(sf_dir("odd") + "/appointment.parquet").count()
    assert snapshots.read_latest(spark, clean).count() + quarantined.count() == total
    assert quarantined.where(F.col("reason").isNull()).count() == 0


def test_upsert_versions_and_rerun(spark, tmp_path):
    root = str(tmp_path / "appointment")
    report = str(tmp_path / "feed_report")
    first = jobs.appointment_upsert(spark, sf_dir("sf0.01"), target=root, report_target=report)
    second = jobs.appointment_upsert(spark, sf_dir("sf0.01"), target=root)
    assert snapshots.committed_versions(spark, root) == [1, 2]
    assert same(first, second)
    assert snapshots.read_latest(spark, report).count() == jobs.check_change_feed(spark, sf_dir("sf0.01")).count()


def test_history_and_report_tables(spark, tmp_path):
    hist = jobs.churn_status_history(spark, sf_dir("sf0.001"), target=str(tmp_path / "hist"))
    assert hist.where("valid_to IS NOT NULL AND valid_to <= valid_from").count() == 0
    report = jobs.source_load_report(spark, sf_dir("sf0.001"), target=str(tmp_path / "report"))
    assert sorted(r.table_name for r in report.collect()) == sorted(
        ["appointment", "appointment_updates", "patient", "patient_language", "dim_patient", "population_zipcode_irs", "provider_panel"]
    )


def test_command_line(spark, tmp_path):
    target = str(tmp_path / "totals")
    cli(["visit_totals", "--sources", sf_dir("sf0.001"), "--target", target])
    assert same(snapshots.read_latest(spark, target), jobs.visit_totals(spark, sf_dir("sf0.001")))
