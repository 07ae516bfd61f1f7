"""Column expressions of the report's scalar rules.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation.  Label comparisons go through :func:`fold`, which
is the identity unless the run folds text (upper case, trailing spaces removed).
"""

from __future__ import annotations

from datetime import datetime
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitwise.config import ReportConfig

# A readable age: optional sign, digits, optional fraction, after trimming spaces.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: str | Column, cfg: ReportConfig) -> Column:
    """The value labels are compared by: as stored, or upper case without trailing spaces."""
    c = col(c)
    return F.upper(F.rtrim(c)) if cfg.fold_text else c


def fold_literal(value: str, cfg: ReportConfig) -> str:
    return value.rstrip(" ").upper() if cfg.fold_text else value


def label_eq(c: str | Column, value: str, cfg: ReportConfig) -> Column:
    return fold(c, cfg) == F.lit(fold_literal(value, cfg))


def in_list(c: str | Column, values: Iterable[str], cfg: ReportConfig) -> Column:
    """Membership in a literal list; NULL is never a member (the result is false, not null)."""
    vals = [fold_literal(v, cfg) for v in values]
    return F.coalesce(fold(c, cfg).isin(vals), F.lit(False))


def contains_any(c: str | Column, needles: Sequence[str], cfg: ReportConfig) -> Column:
    """True when the text contains one of ``needles``; NULL gives false."""
    c = fold(c, cfg)
    test = None
    for n in needles:
        part = c.contains(fold_literal(n, cfg))
        test = part if test is None else (test | part)
    return F.coalesce(test, F.lit(False))


def is_missing(c: str | Column, sentinels: Sequence[str], cfg: ReportConfig) -> Column:
    """True for NULL or one of the placeholder labels."""
    return col(c).isNull() | in_list(c, sentinels, cfg)


def flag_text(cond: Column) -> Column:
    """Render a condition as 'TRUE' or 'FALSE'; an unknown condition renders 'FALSE'."""
    return F.when(cond, F.lit("TRUE")).otherwise(F.lit("FALSE"))


def fill_default(c: str | Column, default: str) -> Column:
    return F.coalesce(col(c), F.lit(default))


def timestamp_literal(ts: datetime) -> Column:
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def reference_time(cfg: ReportConfig) -> Column:
    """The run's reporting instant as a constant ``timestamp_ntz``."""
    return timestamp_literal(cfg.instant)


def month_diff(start: str | Column, end: str | Column) -> Column:
    """Month boundaries crossed from ``start`` to ``end``, negative when ``end`` is earlier."""
    s, e = col(start), col(end)
    return (F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)


def window_start_col(as_of: str | Column, months: int) -> Column:
    """Midnight on the first of the month, ``months`` months before ``as_of``'s month."""
    return F.add_months(F.trunc(col(as_of), "MM"), -months).cast("timestamp_ntz")


def months_ago_col(as_of: str | Column, months: int) -> Column:
    """``months`` calendar months before ``as_of``, keeping the time and clamping at month end."""
    return F.timestamp_add("MONTH", F.lit(-months), col(as_of))


def month_start(c: str | Column) -> Column:
    """The first day of the value's month, as a date."""
    return F.trunc(F.to_date(col(c)), "MM")


def to_number(c: str | Column) -> Column:
    """Age text as a double when it is a plain decimal number after trimming spaces, else NULL."""
    t = F.trim(col(c).cast("string"))
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))


def bucket_label(x: Column, bounds: Sequence[float], labels: Sequence[str], top: str, default: str) -> Column:
    """Label of the first band whose exclusive upper bound exceeds ``x``; ``top`` at or above the
    last bound, ``default`` when ``x`` is NULL."""
    expr = None
    for bound, label in zip(bounds, labels):
        expr = F.when(x < bound, F.lit(label)) if expr is None else expr.when(x < bound, F.lit(label))
    return expr.when(x >= bounds[-1], F.lit(top)).otherwise(F.lit(default))


def bucket_order(x: Column, bounds: Sequence[float]) -> Column:
    """Sort key of the same bands as text: '0' for the first band, one past the top band for NULL."""
    labels = [str(i) for i in range(len(bounds))]
    return bucket_label(x, bounds, labels, str(len(bounds)), str(len(bounds) + 1))


def age_bucket(c: str | Column, cfg: ReportConfig) -> Column:
    """Age band label; unreadable and missing ages get the unknown band."""
    bounds = [b for b, _ in cfg.age_bands]
    labels = [label for _, label in cfg.age_bands]
    return bucket_label(to_number(c), bounds, labels, cfg.top_age_band, cfg.unknown_age_band)


def age_bucket_order(c: str | Column, cfg: ReportConfig) -> Column:
    """Sort key of the age band, as text '0' for the youngest to the unknown band last."""
    return bucket_order(to_number(c), [b for b, _ in cfg.age_bands])


def map_categories(
    c: str | Column, groups: Sequence[tuple[str, Sequence[str]]], default: str, cfg: ReportConfig
) -> Column:
    """Fold listed values into their group's label; anything else, NULL included, gets ``default``."""
    expr = None
    for label, names in groups:
        cond = in_list(c, names, cfg)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def payer_class(c: str | Column, cfg: ReportConfig) -> Column:
    """Fold payer names into payer classes; unlisted names and NULL get the default class."""
    return map_categories(c, cfg.payer_classes, cfg.payer_default, cfg)


def is_trainee(c: str | Column, cfg: ReportConfig) -> Column:
    """Provider type names a resident or fellow."""
    return contains_any(c, cfg.trainee_markers, cfg)


def collapse_multi_value(first: str | Column, second: str | Column, label: str) -> Column:
    """The first value, or ``label`` whenever a second value is recorded at all (even empty)."""
    return F.when(col(second).isNull(), col(first)).otherwise(F.lit(label))


def collapse_race(first: str | Column, second: str | Column, cfg: ReportConfig) -> Column:
    """The first race, or the mixed-race label whenever a second race is recorded."""
    return collapse_multi_value(first, second, cfg.mixed_race_label)


def resolve_gender(primary: str | Column, fallback: str | Column, cfg: ReportConfig) -> Column:
    """Dimension value unless missing, then the source value, then the default."""
    return F.when(
        is_missing(primary, cfg.gender_sentinels, cfg), fill_default(fallback, cfg.gender_default)
    ).otherwise(col(primary))


def resolve_race(
    ethnicity: str | Column, primary: str | Column, fallback: str | Column, cfg: ReportConfig
) -> Column:
    """Hispanic ethnicity first; else dimension race unless missing, then the source race, then the declined label."""
    return F.when(in_list(ethnicity, cfg.hispanic_ethnicities, cfg), F.lit(cfg.hispanic_label)).otherwise(
        F.when(
            is_missing(primary, cfg.race_sentinels, cfg), fill_default(fallback, cfg.race_default)
        ).otherwise(col(primary))
    )


def resolve_language(primary: str | Column, fallback: str | Column, cfg: ReportConfig) -> Column:
    """Dimension language unless missing, then the source language, then the default."""
    return F.when(
        is_missing(primary, cfg.language_sentinels, cfg), fill_default(fallback, cfg.language_default)
    ).otherwise(col(primary))
