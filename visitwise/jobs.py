"""Runnable jobs: each reads the sources from a location and returns its result.

Every job takes ``(spark, sources)`` where ``sources`` is a folder holding one
``<table>.parquet`` per source (or a mapping of table name to location), plus
keyword options such as the reporting instant.  Jobs whose result is meant to
be stored take a ``target``, write there and return the stored table; without
one they write to a fresh folder under the shared state folder.
"""

from __future__ import annotations

import os
import secrets
from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from visitwise.config import REPORTING_INSTANT, ReportConfig
from visitwise.plans import activity as A
from visitwise.plans import changes as C
from visitwise.plans import history as H
from visitwise.plans import incremental as I
from visitwise.plans import profile as P
from visitwise.plans import quality as Q
from visitwise.plans import reports as R
from visitwise.plans import visits as V
from visitwise.plans.sharing import deidentified_profile as deidentified
from visitwise.sources import snapshots
from visitwise.sources.tables import Sources, load_sources, new_run_dir, publish_table, publish_view, source_location, source_statement

Location = str | Mapping[str, str]


def config(as_of: datetime | str | None = REPORTING_INSTANT, **options) -> ReportConfig:
    """A resolved configuration: the reporting instant is fixed once for the whole run."""
    return ReportConfig(as_of=as_of, **options).resolved()


def _sources(spark: SparkSession, sources: Location | Sources) -> Sources:
    return sources if isinstance(sources, Sources) else load_sources(spark, sources)


def _store(df: DataFrame, target: str | None, purpose: str) -> DataFrame:
    """Store a result at ``target``, or in a fresh folder under the shared state folder, and return what is stored."""
    return publish_table(df, target or new_run_dir(df.sparkSession, purpose))


def stg_visits(spark: SparkSession, sources: Location, as_of=REPORTING_INSTANT, view: str = "stg_visits") -> DataFrame:
    """Completed visits of the 36-month window, numbered newest first per patient, published as a view."""
    return publish_view(spark, V.completed_visits_statement(source_statement(spark, sources, "appointment"), config(as_of)), view)


def stg_visit_scheduled(
    spark: SparkSession, sources: Location, as_of=REPORTING_INSTANT, view: str = "stg_visit_scheduled"
) -> DataFrame:
    """Scheduled visits of the 36-month window, numbered oldest first per patient, published as a view."""
    return publish_view(spark, V.scheduled_visits_statement(source_statement(spark, sources, "appointment"), config(as_of)), view)


def visit_totals(spark: SparkSession, sources: Location, as_of=REPORTING_INSTANT) -> DataFrame:
    """Per patient of the completed window (NULL key as one group): visit total, new-patient flag, churn flags."""
    return P.visit_totals(_sources(spark, sources), config(as_of))


def provider_specialty_visits(spark: SparkSession, sources: Location, as_of=REPORTING_INSTANT) -> DataFrame:
    """Per patient, provider and specialty: counted visits and first visit date, for patients with a counted visit."""
    return P.provider_specialty_visits(_sources(spark, sources), config(as_of))


def specialty_counts(spark: SparkSession, sources: Location, as_of=REPORTING_INSTANT) -> DataFrame:
    """Per patient with a counted visit: 14 specialty visit counts, two cohort flags, first visit date."""
    return P.specialty_counts(_sources(spark, sources), config(as_of))


def first_visit_dates(spark: SparkSession, sources: Location, as_of=REPORTING_INSTANT) -> DataFrame:
    """Per patient with a counted visit: the first completed visit date of the window."""
    return P.first_visit_dates(_sources(spark, sources), config(as_of))


def latest_visit_demographics(spark: SparkSession, sources: Location, as_of=REPORTING_INSTANT) -> DataFrame:
    """Latest completed visit per patient with payer class, trainee flag, age band and source demographics."""
    return P.latest_visit_demographics(_sources(spark, sources), config(as_of))


def demographics_slim(spark: SparkSession, sources: Location, as_of=REPORTING_INSTANT) -> DataFrame:
    """Latest payer name, gender and language per patient."""
    return P.demographics_slim(_sources(spark, sources), config(as_of))


def reconciled_demographics(spark: SparkSession, sources: Location, as_of=REPORTING_INSTANT) -> DataFrame:
    """Gender, race and language per patient, reconciled between the patient dimension and the source tables."""
    return P.reconciled_demographics(_sources(spark, sources), config(as_of))


def patient_geography(spark: SparkSession, sources: Location) -> DataFrame:
    """Patient dimension rows with county, coordinates and ZIP population (exact ZIP match)."""
    return P.patient_geography(_sources(spark, sources), config())


def patient_profile(
    spark: SparkSession, sources: Location, as_of=REPORTING_INSTANT, target: str | None = None, **options
) -> DataFrame:
    """The 44-column patient profile; stored at ``target``, replacing what is there."""
    return _store(P.patient_profile(_sources(spark, sources), config(as_of, **options)), target, "patient-profile")


def patient_profile_folded_text(
    spark: SparkSession, sources: Location, as_of=REPORTING_INSTANT, target: str | None = None
) -> DataFrame:
    """The profile with labels and keys compared without regard to case or trailing spaces."""
    return patient_profile(spark, sources, as_of, target, fold_text=True)


def patient_profile_future_only(
    spark: SparkSession, sources: Location, as_of=REPORTING_INSTANT, target: str | None = None
) -> DataFrame:
    """The profile in which only bookings at or after the reporting instant count as upcoming."""
    return patient_profile(spark, sources, as_of, target, future_only=True)


def patient_profile_staged(spark: SparkSession, sources: Location, as_of=REPORTING_INSTANT) -> DataFrame:
    """The profile composed from the staged datasets; equal to ``patient_profile``, slower to compute."""
    return P.patient_profile_staged(_sources(spark, sources), config(as_of))


def patient_profile_mart(
    spark: SparkSession, sources: Location, as_of=REPORTING_INSTANT, target: str | None = None
) -> DataFrame:
    """The six-column consolidated mart, keeping the NULL-key group; stored at ``target``."""
    return _store(P.patient_profile_mart(_sources(spark, sources), config(as_of)), target, "patient-profile-mart")


def modelling_layer_build(spark: SparkSession, sources: Location, as_of=REPORTING_INSTANT, target: str | None = None) -> DataFrame:
    """Build the modelling layer in one run and report rows and key problems per model.

    The staging models are published as views and the mart is stored at
    ``target``, or in a fresh folder under the shared state folder; the other
    models are only computed.
    """
    src = _sources(spark, sources)
    mart = _store(P.patient_profile_mart(src, config(as_of)), target, "patient_profile_mart")
    models = [
        ("stg_visits", "view", stg_visits(spark, sources, as_of)),
        ("stg_visit_scheduled", "view", stg_visit_scheduled(spark, sources, as_of)),
        ("visit_totals", "ephemeral", visit_totals(spark, src, as_of)),
        ("provider_specialty_visits", "ephemeral", provider_specialty_visits(spark, src, as_of)),
        ("first_visit_dates", "ephemeral", first_visit_dates(spark, src, as_of)),
        ("demographics_slim", "ephemeral", demographics_slim(spark, src, as_of)),
        ("patient_profile_mart", "table", mart),
    ]
    return reduce(DataFrame.unionByName, [Q.model_key_report(model, name, kind) for name, kind, model in models])


# ---------------------------------------------------------------------------
# Reports over the profile
# ---------------------------------------------------------------------------


def _profile(spark: SparkSession, sources: Location, as_of) -> tuple[DataFrame, Sources, ReportConfig]:
    src = _sources(spark, sources)
    cfg = config(as_of)
    return P.patient_profile(src, cfg), src, cfg


def churn_by_center(spark: SparkSession, sources: Location, as_of=REPORTING_INSTANT) -> DataFrame:
    """Patients and 12- and 24-month churn per center of the latest visit."""
    return R.churn_by_center(_profile(spark, sources, as_of)[0])


def churn_by_payer_class(spark: SparkSession, sources: Location, as_of=REPORTING_INSTANT) -> DataFrame:
    """Patients and churn per payer class of the latest visit."""
    return R.churn_by_payer_class(_profile(spark, sources, as_of)[0])


def cohort_flags_by_center(spark: SparkSession, sources: Location, as_of=REPORTING_INSTANT) -> DataFrame:
    """Panel and primary-care cohort membership per center of the latest visit."""
    return R.cohort_flags_by_center(_profile(spark, sources, as_of)[0])


def demographic_mix(spark: SparkSession, sources: Location, as_of=REPORTING_INSTANT) -> DataFrame:
    """Patients per reconciled (gender, race, language) combination."""
    return R.demographic_mix(_profile(spark, sources, as_of)[0])


def age_gender_pyramid(spark: SparkSession, sources: Location, as_of=REPORTING_INSTANT) -> DataFrame:
    """Patients per age band and reconciled gender."""
    return R.age_gender_pyramid(_profile(spark, sources, as_of)[0])


def county_penetration(spark: SparkSession, sources: Location, as_of=REPORTING_INSTANT) -> DataFrame:
    """Patients seen per county against the county's summed ZIP population."""
    profile, src, _ = _profile(spark, sources, as_of)
    return R.county_penetration(profile, src.population_zipcode_irs)


def provider_attributed_panels(spark: SparkSession, sources: Location, as_of=REPORTING_INSTANT) -> DataFrame:
    """Patients attributed to each provider by latest visit, with new and churned counts and panel membership."""
    profile, src, _ = _profile(spark, sources, as_of)
    return R.provider_attributed_panels(profile, src.provider_panel)


def outreach_list(spark: SparkSession, sources: Location, as_of=REPORTING_INSTANT) -> DataFrame:
    """Contact details of patients churned at 12 months, one row per distinct combination."""
    return R.outreach_list(_profile(spark, sources, as_of)[0])


def deidentified_profile(
    spark: SparkSession, sources: Location, as_of=REPORTING_INSTANT, target: str | None = None, secret: str | None = None
) -> DataFrame:
    """The profile without identifying details, stored at ``target`` or in a fresh folder under the shared state folder.

    Patients keep their pseudonyms as long as the secret stays the same.  It is
    ``secret`` or the environment variable ``PATIENT_KEY_SECRET``; without
    either a random one serves this run only.
    """
    profile, src, cfg = _profile(spark, sources, as_of)
    secret = secret or os.environ.get("PATIENT_KEY_SECRET") or secrets.token_hex(32)
    hidden = spark.createDataFrame([(secret,)], "secret string")
    shared = deidentified(profile, src.population_zipcode_irs, hidden, cfg)
    return _store(shared, target, "deidentified-profile")


def specialty_mix_by_age_band(spark: SparkSession, sources: Location, as_of=REPORTING_INSTANT) -> DataFrame:
    """Visits and patients per age band and specialty column of the profile."""
    profile, _, cfg = _profile(spark, sources, as_of)
    return R.specialty_mix_by_age_band(profile, cfg)


def lookup_fanout_report(spark: SparkSession, sources: Location, as_of=REPORTING_INSTANT) -> DataFrame:
    """Profile patients repeated by duplicate lookup keys, per lookup, and the surplus of profile rows."""
    profile, src, _ = _profile(spark, sources, as_of)
    return R.lookup_fanout_report(profile, src.dim_patient, src.patient, src.patient_language, src.population_zipcode_irs)


def check_profile_invariants(spark: SparkSession, sources: Location, as_of=REPORTING_INSTANT) -> DataFrame:
    """Profile rows that break a law every correct profile keeps, as (mrn, violation)."""
    profile, _, cfg = _profile(spark, sources, as_of)
    return R.check_profile_invariants(profile, cfg)


# ---------------------------------------------------------------------------
# Reports over the appointments
# ---------------------------------------------------------------------------


def _activity(name: str):
    def job(spark: SparkSession, sources: Location, as_of=REPORTING_INSTANT) -> DataFrame:
        return getattr(A, name)(_sources(spark, sources), config(as_of))

    job.__name__ = name
    job.__doc__ = getattr(A, name).__doc__
    return job


monthly_specialty_visits = _activity("monthly_specialty_visits")
scheduled_backlog = _activity("scheduled_backlog")
first_visit_retention = _activity("first_visit_retention")
late_load_report = _activity("late_load_report")
past_due_bookings = _activity("past_due_bookings")
provider_panel_coverage = _activity("provider_panel_coverage")
next_scheduled_appointment = _activity("next_scheduled_appointment")
patients_without_booking = _activity("patients_without_booking")
visit_age_bands = _activity("visit_age_bands")
visit_payer_classes = _activity("visit_payer_classes")
months_since_last_visit = _activity("months_since_last_visit")
trainee_visit_share = _activity("trainee_visit_share")
top_providers_by_patients = _activity("top_providers_by_patients")
new_patients_by_month = _activity("new_patients_by_month")
approx_distinct_patients_by_center_month = _activity("approx_distinct_patients_by_center_month")
specialty_patient_overlap = _activity("specialty_patient_overlap")
payer_class_changes = _activity("payer_class_changes")
lost_to_follow_up = _activity("lost_to_follow_up")


def appointment_status_mix(spark: SparkSession, sources: Location) -> DataFrame:
    """Rows per (specialty, status) and their share of the specialty's rows."""
    return A.appointment_status_mix(_sources(spark, sources))


def approx_distinct_patients_by_provider(spark: SparkSession, sources: Location) -> DataFrame:
    """Estimated distinct patients per provider over all appointment rows."""
    return A.approx_distinct_patients_by_provider(_sources(spark, sources))


def approx_visits_per_patient_quantiles(spark: SparkSession, sources: Location, as_of=REPORTING_INSTANT) -> DataFrame:
    """Approximate median, 90th and 99th percentile of visits per patient in the window."""
    return A.approx_visits_per_patient_quantiles(P.visit_totals(_sources(spark, sources), config(as_of)))


# ---------------------------------------------------------------------------
# Data-quality checks
# ---------------------------------------------------------------------------


def check_not_null_mrn(spark: SparkSession, sources: Location, as_of=REPORTING_INSTANT) -> DataFrame:
    """The NULL-patient group of the visit totals, if any completed window row lacks a patient key."""
    return Q.check_not_null_mrn(_sources(spark, sources), config(as_of))


def check_unique_lookup_keys(spark: SparkSession, sources: Location) -> DataFrame:
    """Key values repeated in any of the four lookups, with rows and distinct rows."""
    return Q.check_unique_lookup_keys(_sources(spark, sources))


def check_accepted_status(spark: SparkSession, sources: Location) -> DataFrame:
    """Appointment statuses outside the accepted list, with row counts."""
    return Q.check_accepted_status(_sources(spark, sources))


def check_accepted_group(spark: SparkSession, sources: Location) -> DataFrame:
    """Appointment groups outside the accepted list, with row counts."""
    return Q.check_accepted_group(_sources(spark, sources))


def check_accepted_payer(spark: SparkSession, sources: Location) -> DataFrame:
    """Payer names the payer classification would send to the default class, with row counts."""
    return Q.check_accepted_payer(_sources(spark, sources), config())


def check_unique_csn(spark: SparkSession, sources: Location) -> DataFrame:
    """Encounter ids on two or more rows: rows, distinct rows and distinct statuses."""
    return Q.check_unique_csn(_sources(spark, sources))


def check_malformed_age(spark: SparkSession, sources: Location) -> DataFrame:
    """Age texts that are not a plain decimal number, with row counts."""
    return Q.check_malformed_age(_sources(spark, sources))


def check_orphan_appointments(spark: SparkSession, sources: Location) -> DataFrame:
    """Appointment patient keys with no patient-dimension row."""
    return Q.check_orphan_appointments(_sources(spark, sources), config())


def check_unmatched_zip(spark: SparkSession, sources: Location) -> DataFrame:
    """Patient ZIP codes with no row in the ZIP table."""
    return Q.check_unmatched_zip(_sources(spark, sources))


def source_load_report(spark: SparkSession, sources: Location, target: str | None = None) -> DataFrame:
    """Rows, NULL keys, repeated keys and repeated rows per source, each read with its declared schema."""
    return _store(Q.source_load_report(_sources(spark, sources)), target, "source-load-report")


def appointment_quarantine(
    spark: SparkSession, sources: Location, clean_target: str | None = None, quarantine_target: str | None = None
) -> DataFrame:
    """Quarantined appointment rows with their reason; both they and the clean rows are stored."""
    clean, held = Q.split_quarantine(_sources(spark, sources).appointment)
    _store(clean, clean_target, "appointment-clean")
    return _store(held, quarantine_target, "appointment-quarantine")


def check_change_feed(spark: SparkSession, sources: Location) -> DataFrame:
    """Problems of the change feed against the appointment table, to report before merging."""
    src = _sources(spark, sources)
    return C.check_change_feed(src.appointment, src.appointment_updates)


# ---------------------------------------------------------------------------
# Change feed, history and refresh
# ---------------------------------------------------------------------------


def appointment_upsert(
    spark: SparkSession, sources: Location, target: str | None = None, report_target: str | None = None
) -> DataFrame:
    """The appointment table after merging the change feed, written as a new version of ``target``.

    The feed is validated first, and its problems are stored at ``report_target``
    before the merge runs.  Without targets, both results go to fresh folders
    under the shared state folder.  Readers see only committed versions.
    """
    src = _sources(spark, sources)
    _store(C.check_change_feed(src.appointment, src.appointment_updates), report_target, "change-feed-report")
    root = target or new_run_dir(spark, "appointment")
    path = snapshots.write_version(C.merge_changes(src.appointment, src.appointment_updates), root)
    return spark.read.parquet(path)


def appointment_current_versions(
    spark: SparkSession, sources: Location, target: str | None = None, superseded_target: str | None = None
) -> DataFrame:
    """The appointment table with repaired patient keys, without repeated rows and superseded versions.

    Both the current and the superseded rows are stored, in fresh folders
    under the shared state folder unless targets are given.
    """
    versions = C.versions(_sources(spark, sources).appointment)
    current, superseded = C.separate(publish_table(versions, new_run_dir(spark, "appointment-versions")))
    _store(superseded, superseded_target, "appointment-superseded")
    return _store(current, target, "appointment-current")


BACKFILL_FIRST = datetime(2024, 1, 1)
BACKFILL_LAST = datetime(2026, 3, 1)


def profile_monthly_backfill(
    spark: SparkSession, sources: Location, first: datetime = BACKFILL_FIRST, last: datetime = BACKFILL_LAST
) -> DataFrame:
    """Headline visit-total counts at each monthly instant, over the rows loaded by then."""
    return H.profile_monthly_backfill(_sources(spark, sources), config(), first, last)


def churn_by_center_month(
    spark: SparkSession, sources: Location, first: datetime = BACKFILL_FIRST, last: datetime = BACKFILL_LAST
) -> DataFrame:
    """Monthly churn per center of the latest visit, as the report saw it at each month start."""
    return H.churn_by_center_month(_sources(spark, sources), config(), first, last)


def churn_status_history(
    spark: SparkSession,
    sources: Location,
    first: datetime = BACKFILL_FIRST,
    last: datetime = BACKFILL_LAST,
    target: str | None = None,
) -> DataFrame:
    """Validity-dated churn history; stored as a history table at ``target``."""
    return _store(H.churn_status_history(_sources(spark, sources), config(), first, last), target, "churn-status-history")


def profile_snapshot_diff(
    spark: SparkSession,
    sources: Location,
    as_of_a: datetime = datetime(2026, 2, 1),
    as_of_b: datetime = REPORTING_INSTANT,
) -> DataFrame:
    """Patients whose presence, visit total or churn flags differ between two reporting instants."""
    return H.profile_snapshot_diff(_sources(spark, sources), config(as_of_a), config(as_of_b))


REFRESH_INSTANT = datetime(2026, 5, 1)
#: Ending of the folder beside a stored profile that holds the digests of its lookup rows.
LOOKUPS = "-lookups"


def incremental_profile_refresh(
    spark: SparkSession,
    sources: Location,
    previous: str | None = None,
    target: str | None = None,
    previous_as_of=REPORTING_INSTANT,
    as_of=REFRESH_INSTANT,
) -> DataFrame:
    """Refresh a stored profile after the change feed is merged and the instant moves on.

    ``previous`` is the folder of a profile stored by this job (its newest committed
    version is used); when absent, the profile at ``previous_as_of`` is built
    and stored first.  Beside each profile lie digests of the lookup rows
    it was made from.  Patients whose lookups changed since are recomputed too;
    without digests, or if they belong to another instant, panel or
    configuration, the whole profile is built anew.
    """
    src = _sources(spark, sources)
    run = new_run_dir(spark, "profile-refresh")
    old_cfg, new_cfg = config(previous_as_of), config(as_of)
    digests = publish_table(I.lookup_digests(src, old_cfg), f"{run}/lookups")
    if previous is None:
        previous = f"{run}/previous"
        snapshots.write_version(P.patient_profile(src, old_cfg), previous)
        snapshots.write_version(digests, f"{previous}{LOOKUPS}")
    merged_path = snapshots.write_version(C.merge_changes(src.appointment, src.appointment_updates), f"{run}/appointment")
    src_after = src.with_appointment(spark.read.parquet(merged_path))
    before, basis = snapshots.read_latest(spark, f"{previous}{LOOKUPS}"), digests.select("basis").first()
    if before is not None and basis is not None and before.select("basis").first() == basis:
        changed = I.changed_patients(src.appointment, src.appointment_updates).union(I.patients_with_other_lookups(before, digests))
        refreshed = I.refresh_profile(snapshots.read_latest(spark, previous), src_after, changed, old_cfg, new_cfg)
    else:
        refreshed = P.patient_profile(src_after, new_cfg)
    target = target or f"{run}/profile"
    out = snapshots.write_version(refreshed, target)
    snapshots.write_version(I.lookup_digests(src, new_cfg), f"{target}{LOOKUPS}")
    return spark.read.parquet(out)


def churn_risk_model(spark: SparkSession, sources: Location, as_of=REPORTING_INSTANT) -> DataFrame:
    """Churn risk of today's patients from a model trained on the profile a year earlier."""
    from visitwise.plans import churn_model

    return churn_model.churn_risk_scores(_sources(spark, sources), config(as_of))


def churn_risk_evaluation(spark: SparkSession, sources: Location, as_of=REPORTING_INSTANT, target: str | None = None) -> DataFrame:
    """Accuracy of the churn risk model on patients it never learnt from, beside a simple baseline.

    Label and risk of each held-out patient are stored at ``target``, or in a
    fresh folder under the shared state folder.
    """
    from visitwise.plans import churn_model

    cfg = config(as_of)
    patients = publish_table(churn_model.evaluation_set(_sources(spark, sources), cfg), new_run_dir(spark, "churn-patients"))
    risks = _store(churn_model.held_out_risks(patients, cfg), target, "churn-risks")
    return churn_model.accuracy_report(risks, patients.where("not held_out").count())


# ---------------------------------------------------------------------------
# Streaming
# ---------------------------------------------------------------------------


def _stream_source(sources: Location, name: str) -> str:
    return sources[name] if isinstance(sources, Mapping) else source_location(sources, name)


def appointment_change_stream(spark: SparkSession, sources: Location, **options) -> DataFrame:
    """Stream the change feed and keep the current state of every changed encounter."""
    from visitwise.streaming import jobs as S

    return S.appointment_change_stream(spark, _stream_source(sources, "appointment_updates"), **options)


def appointment_ingest_stream(spark: SparkSession, sources: Location, **options) -> DataFrame:
    """Stream appointment extracts into a raw table, each distinct row once."""
    from visitwise.streaming import jobs as S

    return S.appointment_ingest_stream(spark, _stream_source(sources, "appointment"), **options)


def daily_completed_visits_stream(spark: SparkSession, sources: Location, **options) -> DataFrame:
    """Stream daily completed visits and patients per center, revised as late rows arrive."""
    from visitwise.streaming import jobs as S

    return S.daily_completed_visits_stream(spark, _stream_source(sources, "appointment"), **options)


def patient_visit_totals_stream(spark: SparkSession, sources: Location, **options) -> DataFrame:
    """Stream running completed-visit totals and first and last visit per patient."""
    from visitwise.streaming import jobs as S

    return S.patient_visit_totals_stream(spark, _stream_source(sources, "appointment"), **options)
