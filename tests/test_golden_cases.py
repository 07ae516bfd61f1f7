"""Hand-derived edge cases of the profile, one made-up patient per case.

Reporting instant 2025-06-15 12:00: the window starts 2022-06-01 00:00 and
the churn cutoffs are 2024-06-15 12:00 (12 months) and 2023-06-15 12:00 (24).
Unless stated, a visit is a completed CARDIOLOGY follow-up with provider V50
on 2025-01-10 and its own encounter id.
"""

from datetime import datetime as dt
from itertools import count

import pytest

from conftest import make_sources
from visitwise.config import ReportConfig
from visitwise.plans import profile as P
from visitwise.plans import quality as Q
from visitwise.plans.incremental import refresh_profile

AS_OF = dt(2025, 6, 15, 12, 0)
_ids = count(1000)


def visit(mrn, **kw):
    row = dict(
        mrn=mrn, csn=next(_ids), appt_status="Completed", appt_group="Follow-Up", dept_specialty_name="CARDIOLOGY",
        visit_prov_id="V50", appt_date=dt(2025, 1, 10), age="40", fin_class_name="Commercial", center_name="Center 1",
        visit_provider_type="Physician", loaded_at=dt(2025, 1, 11),
    )
    row.update(kw)
    return row


def booking(mrn, when, **kw):
    return visit(mrn, appt_status="Scheduled", appt_date=when, **kw)


ROWS = [
    visit("G01", appt_date=dt(2022, 6, 1)),
    visit("G02", appt_date=dt(2022, 5, 31, 23, 59, 59)),
    visit("G03", appt_date=dt(2024, 6, 15, 12)),
    visit("G04", appt_date=dt(2024, 6, 15, 11, 59, 59)),
    visit("G05", appt_date=dt(2023, 6, 15, 12)),
    visit("G06", appt_date=dt(2023, 6, 15, 11, 59, 59)),
    visit("G07", appt_date=dt(2022, 7, 1)),
    booking("G07", dt(2023, 1, 10)),
    visit("G08"),
    booking("G08", dt(2025, 9, 1)),
    booking("G08", dt(2025, 7, 1)),
    booking("G09", dt(2025, 7, 1)),
    visit("G09", appt_status="Canceled"),
    visit("G10", appt_group="New"),
    visit("G10", appt_date=dt(2022, 5, 1)),
    visit("G11", appt_group="New"),
    visit("G11", appt_date=dt(2025, 2, 1)),
    visit("G12", appt_group="Procedure"),
    visit("G13", csn=None),
    visit("G14"),
    visit("G14", dept_specialty_name="PRIMARY CARE", appt_date=dt(2023, 1, 5), csn=None),
    visit("G15", csn=151, center_name="A", appt_date=dt(2025, 3, 3, 9)),
    visit("G15", csn=152, center_name="B", appt_date=dt(2025, 3, 3, 9)),
    visit("G16", dept_specialty_name="DERMATOLOGY", visit_prov_id="V3"),
    visit("G17", csn=170),
    visit("G17", csn=170),
    visit("G18", appt_date=dt(2026, 1, 1)),
    visit("G19"),
    visit("G20"),
    visit(None, csn=210),
    visit(None, csn=211),
    visit("G22", appt_status="completed"),
]
LANGUAGE = [{"pat_mrn_id": "G19", "pt_language": "English"}, {"pat_mrn_id": "G19", "pt_language": "Tagalog"}]
DIM = [
    {"patient_mrn": f"G{i:02d}", "pat_id": f"P{i}", "patient_name": f"NAME {i}", "patient_sex": "Female",
     "race": "White", "language": "English", "patient_zip_code": "90001"}
    for i in range(1, 23) if i != 20
]
ZIPS = [{"zip": "90001", "county": "Alpha", "latitude": 34.0, "longitude": -118.0, "irs_estimated_population": 5000}]
PANEL = [{"prov_id": f"V{i}", "panel_name": "Primary care", "added_on": dt(2020, 1, 1)} for i in range(16)]


@pytest.fixture(scope="module")
def src(spark):
    return make_sources(spark, ROWS, patient_language=LANGUAGE, dim_patient=DIM, zips=ZIPS, panel=PANEL)


def rows_by_mrn(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["mrn"], []).append(r.asDict())
    return out


@pytest.fixture(scope="module")
def profile(src):
    return rows_by_mrn(P.patient_profile(src, ReportConfig(as_of=AS_OF)))


def churn(row):
    return row["12_month_churn"], row["24_month_churn"]


def test_window_edges(profile):
    assert profile["G01"][0]["total_visits"] == 1 and churn(profile["G01"][0]) == ("TRUE", "TRUE")
    assert "G02" not in profile
    assert "G09" not in profile


def test_churn_cutoffs_keep_time_of_day(profile):
    assert churn(profile["G03"][0]) == ("FALSE", "FALSE")
    assert churn(profile["G04"][0]) == ("TRUE", "FALSE")
    assert churn(profile["G05"][0]) == ("TRUE", "FALSE")
    assert churn(profile["G06"][0]) == ("TRUE", "TRUE")
    assert churn(profile["G18"][0]) == ("FALSE", "FALSE")


def test_past_booking_counts_unless_future_only(src, profile):
    g07 = profile["G07"][0]
    assert churn(g07) == ("FALSE", "FALSE") and g07["next_scheduled_appt"] == dt(2023, 1, 10)
    future = rows_by_mrn(P.patient_profile(src, ReportConfig(as_of=AS_OF, future_only=True)))["G07"][0]
    assert churn(future) == ("TRUE", "TRUE") and future["next_scheduled_appt"] is None


def test_earliest_booking_is_next(profile):
    assert len(profile["G08"]) == 1 and profile["G08"][0]["next_scheduled_appt"] == dt(2025, 7, 1)


def test_new_patient_is_relative_to_window(profile):
    g10 = profile["G10"][0]
    assert g10["new_patient"] == "TRUE" and g10["total_visits"] == 1 and g10["min_appt_date"] == dt(2025, 1, 10)
    assert profile["G11"][0]["new_patient"] == "FALSE" and profile["G11"][0]["total_visits"] == 2
    assert profile["G12"][0]["new_patient"] == "FALSE"


def test_null_encounter_ids(profile):
    g13 = profile["G13"][0]
    assert g13["total_visits"] == 0 and g13["most_recent_visit"] == dt(2025, 1, 10)
    assert g13["c_visit_count"] is None and g13["ucop_pcp_population"] is None and g13["min_appt_date"] is None
    g14 = profile["G14"][0]
    assert g14["total_visits"] == 1 and g14["c_visit_count"] == 1 and g14["pc_visit_count"] == 0
    assert g14["pcp_population"] == "FALSE" and g14["min_appt_date"] == dt(2023, 1, 5)


def test_tie_goes_to_larger_encounter_id(profile):
    assert profile["G15"][0]["most_recent_visit_center"] == "B"


def test_unlisted_specialty_and_panel(profile):
    g16 = profile["G16"][0]
    assert g16["total_visits"] == 1
    assert all(g16[f"{p}_visit_count"] == 0 for p in ("ps", "n", "whs", "im", "sn", "fm", "c", "gp", "e", "pm", "p", "pc", "i", "r"))
    assert g16["ucop_pcp_population"] == "TRUE" and g16["pcp_population"] == "FALSE"


def test_repeats_count(profile):
    assert profile["G17"][0]["total_visits"] == 2


def test_repeated_lookup_key_repeats_row(src, profile):
    assert len(profile["G19"]) == 2
    repeated = Q.check_unique(src.patient_language, ["pat_mrn_id"]).collect()
    assert [(r["pat_mrn_id"], r["row_count"]) for r in repeated] == [("G19", 2)]


def test_no_lookup_rows(profile):
    g20 = profile["G20"][0]
    assert g20["gender"] == "Unknown" and g20["pt_language"] == "Unknown"
    assert g20["race"] == "Unknown (Patient cannot or refuses to declare race)"
    assert g20["pat_id"] is None and g20["patient_name"] is None and g20["county"] is None


def test_null_patient_key(src, profile):
    assert None not in profile
    mart = rows_by_mrn(P.patient_profile_mart(src, ReportConfig(as_of=AS_OF)))
    assert len(mart[None]) == 1
    row = mart[None][0]
    assert row["total_visits"] == 2 and row["pat_id"] is None and row["age_bucket"] is None and row["min_appt_date"] is None


def test_label_case(src, profile):
    assert "G22" not in profile
    folded = rows_by_mrn(P.patient_profile(src, ReportConfig(as_of=AS_OF, fold_text=True)))
    assert len(folded["G22"]) == 1


def test_fused_equals_staged(src):
    cfg = ReportConfig(as_of=AS_OF)
    fused, staged = P.patient_profile(src, cfg), P.patient_profile_staged(src, cfg)
    assert fused.exceptAll(staged).count() == 0 and staged.exceptAll(fused).count() == 0


def test_refresh_after_clock_moves(src, spark):
    old, new = ReportConfig(as_of=AS_OF), ReportConfig(as_of=dt(2025, 7, 1))
    previous = P.patient_profile(src, old)
    nobody = spark.createDataFrame([], "mrn string")
    refreshed = refresh_profile(previous, src, nobody, old, new)
    rebuilt = P.patient_profile(src, new)
    assert refreshed.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(refreshed).count() == 0
    got = rows_by_mrn(refreshed)
    assert "G01" not in got
    assert churn(got["G03"][0]) == ("TRUE", "FALSE")
    assert churn(got["G05"][0]) == ("TRUE", "TRUE")
    assert "G07" in got
