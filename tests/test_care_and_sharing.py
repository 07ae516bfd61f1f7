"""Current versions, missed follow-ups, the shared profile and model reports on made-up rows, with results worked out by hand."""

from datetime import datetime as dt

from conftest import make_sources
from visitwise import jobs
from visitwise.plans.changes import split_versions, versions
from visitwise.plans.churn_model import accuracy_report

AS_OF = dt(2025, 6, 15, 12, 0)


def row(mrn, csn, when, status="Completed", **kw):
    base = dict(mrn=mrn, csn=csn, appt_date=when, appt_status=status, appt_group="New", dept_specialty_name="CARDIOLOGY", age="40", loaded_at=when)
    return base | kw


def test_current_versions(spark):
    day, later = dt(2025, 1, 1), dt(2025, 1, 2)
    rows = [
        row("123", 1, day), row("0000000123", 1, day), row("123", 1, day, loaded_at=later, age="41"),
        row("12 ", 2, day, age="1"), row("12 ", 2, day, age="2"), row(None, None, day), row(None, None, day),
    ]
    src = make_sources(spark, appointment=rows)
    current, superseded = split_versions(src.appointment)
    found = sorted((r["mrn"] or "", r["csn"] or 0, r["age"]) for r in current.collect())
    assert found == [("", 0, "40"), ("0000000123", 1, "41"), ("12 ", 2, "1"), ("12 ", 2, "2")]
    assert [r["mrn"] for r in superseded.collect()] == ["0000000123"] * 2
    again, nothing = split_versions(current)
    assert again.exceptAll(current).isEmpty() and again.count() == 4 and nothing.isEmpty()
    stored = jobs.appointment_current_versions(spark, src)
    assert stored.count() == 4 and stored.columns == src.appointment.columns


def test_lost_to_follow_up(spark):
    missed = dt(2025, 3, 1)
    rows = [
        row("LOST", 1, missed, "No Show"), row("LOST", 2, dt(2025, 2, 1), "Canceled"), row("LOST", 3, dt(2025, 1, 1)),
        row("LOST", 4, dt(2025, 4, 1), dept_specialty_name="ONCOLOGY"), row("LOST", 5, dt(2025, 5, 1), "Scheduled"),
        row("SEEN", 6, missed, "No Show"), row("SEEN", 7, missed),
        row("BOOKED", 8, missed, "Canceled"), row("BOOKED", 9, AS_OF, "Scheduled"),
        row("NONE", 10, missed, "Canceled", dept_specialty_name=None), row("EARLY", 11, dt(2022, 5, 31), "Canceled"),
        row("AHEAD", 12, AS_OF, "Canceled"), row(None, 13, missed, "Canceled"), row("UNDATED", 14, None, "Canceled", loaded_at=missed),
    ]
    found = jobs.lost_to_follow_up(spark, make_sources(spark, appointment=rows), as_of=AS_OF).collect()
    assert sorted(map(tuple, found)) == [("LOST", "CARDIOLOGY", missed, 2), ("NONE", None, missed, 1)]


def test_shared_profile_hides_patients_and_small_areas(spark):
    visits = [row(m, n, dt(2025, 1, 1)) for n, m in enumerate(["A", "B", "C", "D"])]
    codes = {"A": "94110-1234", "B": "03601", "C": "9411", "D": None}
    people = [dict(patient_mrn=m, patient_zip_code=z, patient_name="X, Y") for m, z in codes.items()]
    zips = [("94110", 30_000), ("94110", 20_000), ("94111", 1), ("03601", 20_000), ("03602", None)]
    src = make_sources(
        spark, appointment=visits, dim_patient=people,
        zips=[dict(zip=z, irs_estimated_population=n, county="K", latitude=0.0, longitude=0.0) for z, n in zips],
    )
    # The secrets are made up for the test.
    first, again, other = ({r["patient_key"]: r["zip3"] for r in jobs.deidentified_profile(spark, src, AS_OF, secret=s).collect()} for s in ("one", "one", "two"))
    assert sorted(first.values(), key=str) == ["000", "941", None, None]
    assert first == again and not set(first) & set(other)


def test_modelling_layer_reports_every_model(spark):
    src = make_sources(spark, appointment=[row("A", 1, dt(2025, 1, 1)), row("A", 2, dt(2025, 1, 2)), row(None, 3, dt(2025, 1, 1))])
    found = {r["model"]: tuple(r)[1:] for r in jobs.modelling_layer_build(spark, src, AS_OF).collect()}
    assert len(found) == 7
    assert found["stg_visits"] == ("view", 3, 1, 1) and found["stg_visit_scheduled"] == ("view", 0, 0, 0)
    assert found["visit_totals"] == ("ephemeral", 2, 1, 0) and found["patient_profile_mart"] == ("table", 2, 1, 0)


def test_accuracy_report_counts_ties_half(spark):
    schema = "mrn string, churned boolean, risk double, total_visits double, predicted_churn boolean"
    rows = [("A", True, 0.9, 1.0, True), ("B", True, 0.5, 2.0, False), ("C", False, 0.5, 2.0, False), ("D", False, 0.1, 1.0, False)]
    risks = spark.createDataFrame(rows, schema)
    assert tuple(accuracy_report(risks, 7).first()) == (7, 4, 2, 0.875, 0.5, 0.75)
    assert tuple(accuracy_report(risks.where("churned"), 7).first()) == (7, 2, 2, None, None, 0.5)
    assert tuple(accuracy_report(risks.where("false"), 7).first()) == (7, 0, 0, None, None, None)


def test_rows_meet_by_encounter_once(spark):
    rows = versions(make_sources(spark, appointment=[{"csn": 1, "loaded_at": dt(2025, 1, 1)}]).appointment)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(csn") == 1 and "Join" not in plan
