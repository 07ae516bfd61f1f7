"""Data-quality checks.  Each returns the offending rows or values; an empty result passes.

Counting checks aggregate before they compare, so a value held by a third of
all rows is reduced map-side like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitwise.config import ACCEPTED_GROUPS, ACCEPTED_STATUSES, ReportConfig
from visitwise.functions import expressions as E
from visitwise.operators.relational import count_if
from visitwise.plans.visits import completed_rows
from visitwise.schemas import SOURCE_KEYS
from visitwise.sources.tables import Sources


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Non-NULL key values found on more than one row, with their row counts."""
    keyed = df.dropna(subset=list(cols))
    return keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("row_count")).where("row_count > 1")


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Non-NULL values outside ``values`` (compared exactly), with the rows holding each."""
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(F.col("value").isNotNull() & ~F.col("value").isin(list(values)))


def distinct_versions(df: DataFrame, key: str, *kept: str) -> DataFrame:
    """``key``, the columns ``kept`` and ``__n``, the number of equal rows, for every distinct row of ``df``.

    Rows are compared by a 128-bit digest of all columns, so that only it and
    the key are shuffled instead of whole rows.
    """
    marked = [c for name in df.columns for c in (F.col(f"`{name}`"), F.col(f"`{name}`").isNull())]
    digest = [F.xxhash64(F.lit(half), *marked).alias(f"__digest_{half}") for half in (0, 1)]
    return df.groupBy(key, *kept, *digest).agg(F.count(F.lit(1)).alias("__n"))


def repeated_keys_with_versions(df: DataFrame, key: str) -> DataFrame:
    """Per non-NULL key on two or more rows: rows and distinct rows, every column compared."""
    versions = distinct_versions(df.where(F.col(key).isNotNull()), key)
    per_key = versions.groupBy(key).agg(
        F.sum("__n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_key.where("row_count > 1")


def check_not_null_mrn(src: Sources, cfg: ReportConfig) -> DataFrame:
    """The NULL-patient group of the visit totals, if any completed window row lacks a patient key."""
    rows = completed_rows(src, cfg).where(F.col("mrn").isNull())
    out = rows.agg(F.count(F.lit(1)).alias("completed_rows"), F.count("csn").alias("total_visits"))
    return out.where("completed_rows > 0")


def check_unique_lookup_keys(src: Sources) -> DataFrame:
    """Key values repeated in any of the four lookups, with rows and distinct rows."""
    tables = {
        "dim_patient": src.dim_patient,
        "patient": src.patient,
        "patient_language": src.patient_language,
        "population_zipcode_irs": src.population_zipcode_irs,
    }
    out = None
    for name, df in tables.items():
        key = SOURCE_KEYS[name]
        part = repeated_keys_with_versions(df, key).select(
            F.lit(name).alias("table_name"), F.col(key).cast("string").alias("key_value"), "row_count", "distinct_rows"
        )
        out = part if out is None else out.unionByName(part)
    return out


def check_accepted_status(src: Sources) -> DataFrame:
    return check_accepted_values(src.appointment, "appt_status", ACCEPTED_STATUSES)


def check_accepted_group(src: Sources) -> DataFrame:
    return check_accepted_values(src.appointment, "appt_group", ACCEPTED_GROUPS)


def check_accepted_payer(src: Sources, cfg: ReportConfig) -> DataFrame:
    """Payer names that the payer classification would send to the default class."""
    names = [n for _, group in cfg.payer_classes for n in group]
    return check_accepted_values(src.appointment, "fin_class_name", names)


def check_unique_csn(src: Sources) -> DataFrame:
    """Encounter ids on two or more rows: rows, distinct rows and the distinct statuses among them.

    Statuses are gathered from distinct rows, and the list per encounter is
    bounded by the status vocabulary however many rows it has.
    """
    versions = distinct_versions(src.appointment.where(F.col("csn").isNotNull()), "csn", "appt_status")
    per = versions.groupBy("csn").agg(
        F.sum("__n").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.array_sort(F.collect_set("appt_status")).alias("statuses"),
    )
    return per.where("row_count > 1")


def check_malformed_age(src: Sources) -> DataFrame:
    """Non-NULL age texts that are not a plain decimal number, with their row counts."""
    ages = src.appointment.groupBy("age").agg(F.count(F.lit(1)).alias("row_count"))
    return ages.where(F.col("age").isNotNull() & E.to_number("age").isNull())


def check_orphan_appointments(src: Sources, cfg: ReportConfig) -> DataFrame:
    """Patient keys of appointment that match no patient-dimension row, exactly compared."""
    a = src.appointment.where(F.col("mrn").isNotNull())
    per = a.groupBy("mrn").agg(
        F.count(F.lit(1)).alias("appointment_rows"),
        count_if(F.col("appt_status") == F.lit(cfg.completed_status)).alias("completed_rows"),
    )
    keys = src.dim_patient.select(F.col("patient_mrn").alias("mrn")).distinct()
    return per.join(keys, "mrn", "left_anti")


def check_unmatched_zip(src: Sources) -> DataFrame:
    """Patient ZIP codes that find no row in the ZIP table, with the patient rows holding them."""
    per = (
        src.dim_patient.where(F.col("patient_zip_code").isNotNull())
        .groupBy("patient_zip_code")
        .agg(F.count(F.lit(1)).alias("patient_rows"))
    )
    zips = src.population_zipcode_irs.select(F.col("zip").alias("patient_zip_code")).distinct()
    return per.join(zips, "patient_zip_code", "left_anti")


def source_load_report(src: Sources) -> DataFrame:
    """Per source: rows, NULL keys, repeated keys and exact repeated rows.

    Rows are reduced to distinct rows with counts, then to keys, then to one
    row per table; every step is a combinable aggregate.
    """
    out = None
    tables = {
        "appointment": src.appointment,
        "appointment_updates": src.appointment_updates,
        "patient": src.patient,
        "patient_language": src.patient_language,
        "dim_patient": src.dim_patient,
        "population_zipcode_irs": src.population_zipcode_irs,
        "provider_panel": src.provider_panel,
    }
    for name, df in tables.items():
        if df is None:
            continue
        key = SOURCE_KEYS[name]
        versions = distinct_versions(df, key)
        per_key = versions.groupBy(key).agg(F.sum("__n").alias("__rows"), F.count(F.lit(1)).alias("__versions"))
        part = per_key.agg(
            F.sum("__rows").alias("row_count"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("__rows"))), F.lit(0)).alias("null_key_rows"),
            count_if(F.col(key).isNotNull() & (F.col("__rows") > 1)).alias("repeated_keys"),
            (F.sum("__rows") - F.sum("__versions")).alias("repeated_rows"),
        )
        part = part.select(
            F.lit(name).alias("table_name"),
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("row_count", "null_key_rows", "repeated_keys", "repeated_rows")],
        )
        out = part if out is None else out.unionByName(part)
    return out


QUARANTINE_CHECKS = ("null_mrn", "bad_mrn", "null_csn", "null_status", "null_date")


def quarantine_reason() -> F.Column:
    """The first failed check of a raw appointment row, NULL when the row is usable."""
    return (
        F.when(F.col("mrn").isNull(), F.lit("null_mrn"))
        .when(~F.col("mrn").rlike(r"^[0-9]{10}\z"), F.lit("bad_mrn"))
        .when(F.col("csn").isNull(), F.lit("null_csn"))
        .when(F.col("appt_status").isNull(), F.lit("null_status"))
        .when(F.col("appt_date").isNull(), F.lit("null_date"))
    )


def split_quarantine(appointment: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with ``reason``); together they hold every input row once."""
    tagged = appointment.withColumn("reason", quarantine_reason())
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    held = tagged.where(F.col("reason").isNotNull())
    return clean, held


def model_key_report(model: DataFrame, name: str, materialization: str) -> DataFrame:
    """One row on a model: its rows, those without a patient key, and patient keys on several rows."""
    keys = model.groupBy("mrn").agg(F.count("*").alias("n"))
    return keys.agg(
        F.lit(name).alias("model"),
        F.lit(materialization).alias("materialization"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("mrn").isNull(), F.col("n"))), F.lit(0)).alias("null_mrn_rows"),
        count_if(F.col("mrn").isNotNull() & (F.col("n") > 1)).alias("repeated_mrns"),
    )
