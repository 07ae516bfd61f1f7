"""Scalar rules: age bands, payer classes, trainee test, demographic reconciliation, month arithmetic."""

from datetime import datetime as dt

import pytest

from visitwise.config import ReportConfig, months_before, window_start
from visitwise.functions import expressions as E

CFG = ReportConfig()


def one(spark, expr, *values, schema=None):
    cols = schema or ", ".join(f"c{i} string" for i in range(len(values)))
    df = spark.createDataFrame([tuple(values)], cols)
    return df.select(expr).first()[0]


@pytest.mark.parametrize(
    "age,band,order",
    [
        ("-1", "0-2", "0"), ("1.99", "0-2", "0"), ("2", "2-17", "1"), ("17.9999999", "2-17", "1"),
        ("18", "18-35", "2"), ("35.9", "18-35", "2"), ("36", "36-50", "3"), ("50.9", "36-50", "3"),
        ("51", "51-64", "4"), ("64.9", "51-64", "4"), ("65", "65+", "5"), ("117", "65+", "5"),
        (" 44 ", "36-50", "3"), (None, "unknown", "6"), ("", "unknown", "6"), ("abc", "unknown", "6"),
        ("6d", "unknown", "6"), ("3m", "unknown", "6"), ("NaN", "unknown", "6"), ("Infinity", "unknown", "6"),
        ("1e3", "unknown", "6"), ("44\n", "unknown", "6"),
    ],
)
def test_age_bands(spark, age, band, order):
    assert one(spark, E.age_bucket("c0", CFG), age) == band
    assert one(spark, E.age_bucket_order("c0", CFG), age) == order


@pytest.mark.parametrize(
    "name,cls",
    [("Managed Care", "Commercial"), ("Medicare Managed Care", "Medicare"), ("Workers Compensation", "Other"),
     ("Medicaid - California", "Medicaid"), ("Self-Pay", "Self-Pay"), ("Charity", "Unknown"), (None, "Unknown"),
     ("MEDICARE", "Unknown"), ("Commercial ", "Unknown")],
)
def test_payer_class(spark, name, cls):
    assert one(spark, E.payer_class("c0", CFG), name) == cls


def test_payer_class_folded(spark):
    folded = ReportConfig(fold_text=True)
    assert one(spark, E.payer_class("c0", folded), "MEDICARE") == "Medicare"
    assert one(spark, E.payer_class("c0", folded), "Commercial ") == "Commercial"


@pytest.mark.parametrize("kind,flag", [("Clinical Fellow", "TRUE"), ("Resident", "TRUE"), ("Chief Resident", "TRUE"),
                                       ("Physician", "FALSE"), (None, "FALSE"), ("resident", "FALSE")])
def test_trainee(spark, kind, flag):
    assert one(spark, E.flag_text(E.is_trainee("c0", CFG)), kind) == flag


@pytest.mark.parametrize("first,second,race", [("White", None, "White"), ("White", "White", "Other Race or Mixed Race"),
                                               ("White", "", "Other Race or Mixed Race"), (None, "Asian", "Other Race or Mixed Race"),
                                               (None, None, None)])
def test_race_pair(spark, first, second, race):
    assert one(spark, E.collapse_race("c0", "c1", CFG), first, second) == race


@pytest.mark.parametrize("primary,fallback,gender", [("Male", "Female", "Male"), ("Unknown", "Female", "Female"),
                                                     (None, "Female", "Female"), (None, None, "Unknown"), ("Unknown", "Unknown", "Unknown")])
def test_gender(spark, primary, fallback, gender):
    assert one(spark, E.resolve_gender("c0", "c1", CFG), primary, fallback) == gender


@pytest.mark.parametrize(
    "ethnicity,primary,fallback,race",
    [("Mexican, Mexican American, Chicano(a)", "White", "Asian", "Hispanic or Latino"),
     (None, "White", "Asian", "White"), (None, "Unspecified Race", "Asian", "Asian"),
     (None, None, "Unspecified Race", "Unspecified Race"),
     (None, None, None, "Unknown (Patient cannot or refuses to declare race)")],
)
def test_race(spark, ethnicity, primary, fallback, race):
    assert one(spark, E.resolve_race("c0", "c1", "c2", CFG), ethnicity, primary, fallback) == race


@pytest.mark.parametrize("primary,fallback,lang", [("Unknown.", "Tagalog", "Tagalog"), ("Unknown", "Tagalog", "Unknown"),
                                                   (None, None, "Unknown"), ("Unspecified Language", None, "Unknown")])
def test_language(spark, primary, fallback, lang):
    assert one(spark, E.resolve_language("c0", "c1", CFG), primary, fallback) == lang


def test_month_arithmetic(spark):
    assert months_before(dt(2024, 2, 29, 13, 30), 12) == dt(2023, 2, 28, 13, 30)
    assert window_start(dt(2024, 2, 29, 13, 30), 36) == dt(2021, 2, 1)
    assert window_start(dt(2026, 3, 15, 12), 36) == dt(2023, 3, 1)
    ts = E.timestamp_literal(dt(2024, 2, 29, 13, 30))
    row = spark.range(1).select(
        E.months_ago_col(ts, 12).alias("a"), E.window_start_col(ts, 36).alias("b"),
        E.month_diff(E.timestamp_literal(dt(2024, 1, 31)), E.timestamp_literal(dt(2024, 2, 1))).alias("c"),
    ).first()
    assert row["a"] == dt(2023, 2, 28, 13, 30) and row["b"] == dt(2021, 2, 1) and row["c"] == 1


def test_in_list_never_null(spark):
    assert one(spark, E.in_list("c0", ["a"], CFG), None) is False
    assert one(spark, E.is_missing("c0", ["Unknown"], CFG), None) is True
