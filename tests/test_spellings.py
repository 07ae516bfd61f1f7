from datetime import datetime

from conftest import make_sources
from visitwise.config import ReportConfig
from visitwise.plans.profile import patient_profile


def test_folded_profile_reports_a_stored_patient_key(spark):
    day = datetime(2026, 1, 5)
    visits = [("ab1 ", "Completed"), ("Ab1", "completed "), ("AB1", "Scheduled")]
    rows = [{"mrn": mrn, "csn": n, "appt_status": status, "appt_date": day, "loaded_at": day} for n, (mrn, status) in enumerate(visits)]
    cfg = ReportConfig(as_of=datetime(2026, 3, 15), fold_text=True)
    found = patient_profile(make_sources(spark, appointment=rows), cfg).select("mrn", "total_visits").collect()
    assert [tuple(r) for r in found] == [("Ab1", 2)]
