"""Reports and stored results on a few made-up rows, with results worked out by hand.

Reporting instant 2025-06-15 12:00.
"""

from datetime import datetime as dt

import pytest

from conftest import make_sources
from visitwise import jobs
from visitwise.plans.changes import merge_changes
from visitwise.sources import snapshots
from visitwise.sources.tables import load_sources, publish_table
from visitwise.streaming.upsert_log import append_batch, current_rows

AS_OF = dt(2025, 6, 15, 12, 0)


def visit(mrn, csn, when, **kw):
    row = dict(
        mrn=mrn, csn=csn, appt_status="Completed", appt_group="Follow-Up", dept_specialty_name="CARDIOLOGY", visit_prov_id="V50",
        appt_date=when, age="40", fin_class_name="Commercial", center_name="A", visit_provider_type="Physician", loaded_at=when,
    )
    return row | kw


@pytest.fixture
def clinic(spark):
    rows = [
        visit("P1", 1, dt(2025, 1, 10)), visit("P1", 2, dt(2024, 1, 10), center_name="B"),
        visit("P2", 3, dt(2024, 1, 10)), visit("P3", 4, dt(2023, 1, 10), center_name="B", appt_group="New"),
        visit("P4", 5, dt(2021, 1, 10)),
    ]
    return make_sources(spark, appointment=rows)


def test_visit_totals(spark, clinic):
    rows = {r["mrn"]: r["total_visits"] for r in jobs.visit_totals(spark, clinic, as_of=AS_OF).collect()}
    assert rows == {"P1": 2, "P2": 1, "P3": 1}


def test_churn_by_center_counts_the_latest_visit(spark, clinic):
    rows = {r["center_name"]: r for r in jobs.churn_by_center(spark, clinic, as_of=AS_OF).withColumnRenamed("most_recent_visit_center", "center_name").collect()}
    assert {c: (r["patients"], r["churned_12"], r["churned_24"]) for c, r in rows.items()} == {"A": (2, 1, 0), "B": (1, 1, 1)}


def test_specialty_counts(spark, clinic):
    rows = jobs.specialty_counts(spark, clinic, as_of=AS_OF).collect()
    assert {r["mrn"]: (r["c_visit_count"], r["n_visit_count"]) for r in rows} == {"P1": (2, 0), "P2": (1, 0), "P3": (1, 0)}


def test_a_visit_loaded_half_a_second_early_has_negative_lag(spark):
    when = dt(2025, 1, 10, 12)
    src = make_sources(spark, appointment=[visit("P1", 1, when, loaded_at=dt(2025, 1, 10, 11, 59, 59, 500_000)), visit("P1", 2, when)])
    assert {r["lag_bucket"]: r["rows"] for r in jobs.late_load_report(spark, src).collect()} == {"<0": 1, "0": 1}


def test_merge_keeps_rows_without_encounter(spark):
    src = make_sources(
        spark, appointment=[visit("P1", None, AS_OF), visit("P1", None, AS_OF), visit("P1", 1, AS_OF)],
        updates=[dict(change_id=1, change_op="DELETE", changed_at=AS_OF, csn=1)],
    )
    assert [r["csn"] for r in merge_changes(src.appointment, src.appointment_updates).collect()] == [None, None]


def test_a_failed_replacement_keeps_the_stored_rows(spark, tmp_path):
    root = str(tmp_path / "stored")
    publish_table(spark.range(3), root)
    with pytest.raises(Exception):
        publish_table(spark.range(3).selectExpr("id", "raise_error('made up for the test') as x"), root)
    assert snapshots.read_latest(spark, root).count() == 3


def test_a_log_without_rows_reads_as_empty(spark, tmp_path):
    none, root = spark.range(3).where("id > 5"), str(tmp_path / "log")
    assert append_batch(none, root, 0).count() == 0 and current_rows(spark, root, ["id"], none.schema).count() == 0


def test_a_missing_change_feed_fails(spark, tmp_path):
    with pytest.raises(Exception):
        load_sources(spark, str(tmp_path)).appointment_updates
