"""Business rules of the patient profile, gathered in one immutable object.

Every rule the report applies is a field here, so a caller can change a label,
a horizon or the reporting instant without touching the query code.  The
defaults are the rules of the original report.
"""

from __future__ import annotations

import calendar
from dataclasses import dataclass, replace
from datetime import datetime

# Reporting instant used by the batch jobs when the caller gives none: noon on
# the day of the current appointment extract.  Pinning it keeps reruns
# reproducible; pass as_of="now" to read the clock once instead.
REPORTING_INSTANT = datetime(2026, 3, 15, 12, 0, 0)

# Specialty columns of the profile, in output order: (column prefix, specialty label).
SPECIALTIES = (
    ("ps", "PEDIATRICS SPECIALTIES"),
    ("n", "NEUROLOGY"),
    ("whs", "WOMENS HEALTH SERVICES"),
    ("im", "INTERNAL MEDICINE"),
    ("sn", "SURGERY NEUROLOGICAL"),
    ("fm", "FAMILY MEDICINE"),
    ("c", "CARDIOLOGY"),
    ("gp", "GENERAL PSYCHIATRY"),
    ("e", "ENDO/MET/DIABETES"),
    ("pm", "PAIN MANAGEMENT"),
    ("p", "PSYCH/NEUROPSYCHOLOGY"),
    ("pc", "PRIMARY CARE"),
    ("i", "INFUSION"),
    ("r", "RHEUMATOLOGY"),
)

# Prefixes of the specialties that make up primary care.
PRIMARY_CARE_PREFIXES = ("fm", "ps", "im", "pc")

# Payer classes: (class, payer names folded into it); anything else is the default class.
PAYER_CLASSES = (
    ("Commercial", ("Commercial", "Managed Care")),
    ("Medicaid", ("Medicaid - California", "Medicaid Managed Care")),
    ("Medicare", ("Medicare", "Medicare Managed Care")),
    ("Other", ("Other Government", "Workers Compensation")),
    ("Self-Pay", ("Self-Pay",)),
)

# Age bands: (exclusive upper bound in years, label); ages at or above the last
# bound get TOP_AGE_BAND, unreadable or missing ages get UNKNOWN_AGE_BAND.
AGE_BANDS = (
    (2.0, "0-2"),
    (18.0, "2-17"),
    (36.0, "18-35"),
    (51.0, "36-50"),
    (65.0, "51-64"),
)
TOP_AGE_BAND = "65+"
UNKNOWN_AGE_BAND = "unknown"

# Accepted values of the raw appointment labels.
ACCEPTED_STATUSES = ("Completed", "Scheduled", "Canceled", "No Show", "Left Without Being Seen", "Arrived")
ACCEPTED_GROUPS = ("New", "Follow-Up", "Procedure", "Office Visit", "Telehealth")


@dataclass(frozen=True)
class ReportConfig:
    """Rules and reporting instant of one profile run.

    ``as_of`` is the reporting instant, a naive wall-clock datetime.  Call
    :meth:`resolved` once per run so that every query of the run shares one
    instant even when the clock is used.
    """

    as_of: datetime | str | None = REPORTING_INSTANT
    lookback_months: int = 36
    churn_months: tuple[int, int] = (12, 24)
    completed_status: str = "Completed"
    scheduled_status: str = "Scheduled"
    new_group: str = "New"
    follow_up_group: str = "Follow-Up"
    specialties: tuple[tuple[str, str], ...] = SPECIALTIES
    primary_care_prefixes: tuple[str, ...] = PRIMARY_CARE_PREFIXES
    payer_classes: tuple[tuple[str, tuple[str, ...]], ...] = PAYER_CLASSES
    payer_default: str = "Unknown"
    trainee_markers: tuple[str, ...] = ("Fellow", "Resident")
    age_bands: tuple[tuple[float, str], ...] = AGE_BANDS
    top_age_band: str = TOP_AGE_BAND
    unknown_age_band: str = UNKNOWN_AGE_BAND
    mixed_race_label: str = "Other Race or Mixed Race"
    hispanic_ethnicities: tuple[str, ...] = (
        "Mexican, Mexican American, Chicano(a)",
        "Other Hispanic, Latino(a) or Spanish origin",
    )
    hispanic_label: str = "Hispanic or Latino"
    gender_sentinels: tuple[str, ...] = ("Unknown",)
    gender_default: str = "Unknown"
    race_sentinels: tuple[str, ...] = (
        "Unspecified Race",
        "Unknown (Patient cannot or refuses to declare race)",
    )
    race_default: str = "Unknown (Patient cannot or refuses to declare race)"
    language_sentinels: tuple[str, ...] = ("Unknown.", "Unspecified Language")
    language_default: str = "Unknown"
    fold_text: bool = False
    future_only: bool = False

    def resolved(self) -> "ReportConfig":
        """Return a copy whose ``as_of`` is a fixed datetime."""
        return replace(self, as_of=resolve_as_of(self.as_of))

    @property
    def instant(self) -> datetime:
        value = self.as_of
        if not isinstance(value, datetime):
            raise ValueError("call ReportConfig.resolved() before reading the instant")
        return value

    @property
    def window_start(self) -> datetime:
        return window_start(self.instant, self.lookback_months)

    @property
    def churn_cutoffs(self) -> tuple[datetime, ...]:
        return tuple(months_before(self.instant, m) for m in self.churn_months)

    def specialty_labels(self, prefixes: tuple[str, ...] | None = None) -> list[str]:
        names = dict(self.specialties)
        return [names[p] for p in (prefixes or tuple(names))]


def resolve_as_of(value: datetime | str | None) -> datetime:
    """Turn a configured instant into a naive datetime, reading the clock once for 'now'."""
    if value is None or value == "now":
        return datetime.now().replace(microsecond=0)
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return datetime.fromisoformat(str(value))


def months_before(ts: datetime, months: int) -> datetime:
    """Calendar months before ``ts``, keeping the time of day and clamping to month end."""
    index = ts.year * 12 + ts.month - 1 - months
    year, month = divmod(index, 12)
    month += 1
    day = min(ts.day, calendar.monthrange(year, month)[1])
    return ts.replace(year=year, month=month, day=day)


def window_start(ts: datetime, months: int) -> datetime:
    """Midnight on the first of the month, ``months`` calendar months before ``ts``'s month."""
    first = ts.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    return months_before(first, months)


def month_index(ts: datetime) -> int:
    """Months since year 0; differences give the month boundaries crossed."""
    return ts.year * 12 + ts.month - 1
