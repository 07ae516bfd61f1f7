"""Names and types of the profile's columns."""

from conftest import sf_dir
from visitwise import jobs
from visitwise.plans.profile import PROFILE_COLUMNS


def test_profile_columns(spark):
    df = jobs.patient_profile(spark, sf_dir("sf0.001"))
    assert tuple(df.columns) == PROFILE_COLUMNS
    types = dict(df.dtypes)
    assert types["most_recent_visit"] == "timestamp_ntz"
    assert types["total_visits"] == "bigint"
    assert types["latitude"] == "double"
