"""Declared schemas of the seven source tables.

Sources are read by name and cast to these types; a missing column fails the
load instead of silently turning into nulls.  Keys such as ``mrn`` and ZIP are
text so that leading zeros survive.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, TS = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


APPOINTMENT = _schema(
    ("mrn", S),
    ("csn", L),
    ("fin_class_name", S),
    ("appt_group", S),
    ("appt_status", S),
    ("appt_date", TS),
    ("age", S),
    ("department_name", S),
    ("dept_specialty_name", S),
    ("center_name", S),
    ("visit_prov_id", S),
    ("visit_provider_name", S),
    ("visit_provider_type", S),
    ("loaded_at", TS),
)

# The twelve after-image columns a change carries besides its key.
AFTER_IMAGE_COLUMNS = (
    "mrn",
    "appt_status",
    "appt_date",
    "appt_group",
    "fin_class_name",
    "age",
    "department_name",
    "dept_specialty_name",
    "center_name",
    "visit_prov_id",
    "visit_provider_name",
    "visit_provider_type",
)

APPOINTMENT_UPDATES = _schema(
    ("change_id", L),
    ("change_op", S),
    ("changed_at", TS),
    ("csn", L),
    *[(name, APPOINTMENT[name].dataType) for name in AFTER_IMAGE_COLUMNS],
)

PATIENT = _schema(("mrn", S), ("sex_name", S), ("race_1", S), ("race_2", S))

PATIENT_LANGUAGE = _schema(("pat_mrn_id", S), ("pt_language", S))

DIM_PATIENT = _schema(
    ("patient_mrn", S),
    ("pat_id", S),
    ("patient_name", S),
    ("patient_sex", S),
    ("ethnic_group", S),
    ("race", S),
    ("language", S),
    ("patient_zip_code", S),
    ("patient_city", S),
    ("patient_state", S),
)

POPULATION_ZIPCODE_IRS = _schema(
    ("zip", S),
    ("county", S),
    ("latitude", D),
    ("longitude", D),
    ("irs_estimated_population", L),
)

PROVIDER_PANEL = _schema(("prov_id", S), ("panel_name", S), ("added_on", TS))

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "appointment": APPOINTMENT,
    "appointment_updates": APPOINTMENT_UPDATES,
    "patient": PATIENT,
    "patient_language": PATIENT_LANGUAGE,
    "dim_patient": DIM_PATIENT,
    "population_zipcode_irs": POPULATION_ZIPCODE_IRS,
    "provider_panel": PROVIDER_PANEL,
}

# Key column of each source, used by the load report and the uniqueness checks.
SOURCE_KEYS: dict[str, str] = {
    "appointment": "csn",
    "appointment_updates": "change_id",
    "patient": "mrn",
    "patient_language": "pat_mrn_id",
    "dim_patient": "patient_mrn",
    "population_zipcode_irs": "zip",
    "provider_panel": "prov_id",
}
