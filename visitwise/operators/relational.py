"""Relational building blocks: projection, filtering, joins and aggregation helpers.

Column names are parameters so the same operator serves several tables.
Joins never carry blanket broadcast hints: a side is broadcast only after its
row count has been checked against a bound, and otherwise Spark shuffles it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitwise.config import ReportConfig
from visitwise.functions.expressions import fold, label_eq

# Largest side, by the optimizer's size estimate in bytes, that is broadcast to every executor.
BROADCAST_BYTE_LIMIT = 32 * 1024 * 1024


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename columns; names may start with a digit."""
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()])


def filter_status_window(
    df: DataFrame, status: str, start: Column, cfg: ReportConfig, date_col: str = "appt_date"
) -> DataFrame:
    """Rows of one status dated on or after ``start``, with no upper bound."""
    return df.where(label_eq("appt_status", status, cfg) & (F.col(date_col) >= start))


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    return df.where(F.col(key).isNotNull())


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (from file sizes and row widths); runs no job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when its estimated size is at most ``limit`` bytes; otherwise
    unchanged, so Spark shuffles it (and adaptive execution may still broadcast it at runtime)."""
    return F.broadcast(df) if estimated_bytes(df) <= limit else df


def enrich_lookup(
    df: DataFrame,
    lookup: DataFrame,
    left_key: str,
    right_key: str,
    cfg: ReportConfig,
    columns: Mapping[str, str],
    broadcast: bool = False,
    fold_left: bool = True,
) -> DataFrame:
    """Left join a lookup on its key, bringing ``columns`` (source -> new name).

    Lookup keys are not assumed unique: a repeated key repeats the row, as
    the report always has.  Lookup columns are renamed before the join so they
    cannot collide with columns of ``df``.  Pass ``fold_left=False`` when the
    left key is already folded, so the join reuses its partitioning.
    """
    rk = f"__lk_{right_key}"
    right = lookup.select(
        fold(right_key, cfg).alias(rk), *[F.col(src).alias(dst) for src, dst in columns.items()]
    )
    if broadcast:
        right = bounded_broadcast(right)
    left = fold(df[left_key], cfg) if fold_left else df[left_key]
    out = df.join(right, left == right[rk], "left")
    return out.drop(rk)


def enrich_geography(df: DataFrame, zips: DataFrame, cfg: ReportConfig, zip_col: str = "patient_zip_code") -> DataFrame:
    """Left join the ZIP table on ``zip_col``: county, coordinates and population; repeated ZIPs repeat rows.

    The ZIP table is fixed in size, so it is broadcast once its size estimate is checked.
    """
    right = bounded_broadcast(
        zips.select(fold("zip", cfg).alias("__zip"), "county", "latitude", "longitude", "irs_estimated_population")
    )
    return df.join(right, fold(df[zip_col], cfg) == right["__zip"], "left").drop("__zip")


def join_first_ranked(df: DataFrame, ranked: DataFrame, key: str, rank: str = "rn") -> DataFrame:
    """Left join only the rank-1 row of ``ranked``, so keys without a ranked row survive with NULLs."""
    return df.join(ranked.where(F.col(rank) == 1).drop(rank), key, "left")


def keep_matching(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose key appears in ``other`` (an ``IN`` subquery); NULL keys drop out."""
    return df.join(other.select(key), key, "left_semi")


def flag_no_match(df: DataFrame, other: DataFrame, key: str, name: str) -> DataFrame:
    """Add boolean ``name``: no row of ``other`` has this key.  All rows of ``df`` are kept."""
    marks = other.select(F.col(key).alias("__k")).where(F.col("__k").isNotNull()).distinct()
    marks = marks.withColumn("__hit", F.lit(True))
    out = df.join(marks, df[key] == marks["__k"], "left")
    return out.withColumn(name, F.col("__hit").isNull()).drop("__k", "__hit")


def join_features(df: DataFrame, features: Sequence[DataFrame], key: str) -> DataFrame:
    """Left join per-key results onto the driving set; keys without a result stay NULL."""
    for f in features:
        df = df.join(f, key, "left")
    return df


def count_if(cond: Column) -> Column:
    """Rows meeting ``cond``, as a long; unknown conditions are not counted."""
    return F.count(F.when(cond, F.lit(1)))


def new_patient_flag(include: Column, exclude: Column) -> Column:
    """Aggregate: some row meets ``include`` and none meets ``exclude``."""
    return (count_if(include) > 0) & (count_if(exclude) == 0)


def pivot_counts(category: Column, weight: Column, mapping: Sequence[tuple[str, str]], cfg: ReportConfig) -> list[Column]:
    """Aggregates: one summed ``weight`` column per (name, category value), 0 when absent.

    Written as conditional sums so the pivot is part of the same hash
    aggregate; other category values get no column.
    """
    return [
        F.coalesce(F.sum(F.when(label_eq(category, value, cfg), weight)), F.lit(0)).cast("long").alias(name)
        for name, value in mapping
    ]


def cohort_flag(member: Column, weight: Column) -> Column:
    """Aggregate: 'TRUE' when ``weight`` summed over member rows exceeds 0, else 'FALSE'."""
    total = F.coalesce(F.sum(F.when(member, weight)), F.lit(0))
    return F.when(total > 0, F.lit("TRUE")).otherwise(F.lit("FALSE"))


def provider_cohort_flag(provider_in_panel: Column, visit_count: Column) -> Column:
    """Aggregate: any counted visit with a provider of the panel."""
    return cohort_flag(provider_in_panel, visit_count)


def specialty_cohort_flag(specialty: Column, specialties: Sequence[str], visit_count: Column, cfg: ReportConfig) -> Column:
    """Aggregate: any counted visit in one of ``specialties``."""
    from visitwise.functions.expressions import in_list

    return cohort_flag(in_list(specialty, specialties, cfg), visit_count)


def conditional_counts(df: DataFrame, key: Sequence[str], conditions: Mapping[str, Column]) -> DataFrame:
    """Per key, the number of rows meeting each named condition, in one pass."""
    return df.groupBy(*key).agg(*[count_if(c).alias(n) for n, c in conditions.items()])


def count_by_key(df: DataFrame, key: Sequence[str], column: str, name: str = "n") -> DataFrame:
    """Per key, the non-NULL values of ``column``, repeats included."""
    return df.groupBy(*key).agg(F.count(column).alias(name))


def count_and_first_date(
    df: DataFrame, keys: Sequence[str], id_col: str, ts: str, count_name: str, date_name: str
) -> DataFrame:
    """Per composite key (NULL parts form groups): non-NULL ids and the earliest date."""
    return df.groupBy(*keys).agg(F.count(id_col).alias(count_name), F.min(ts).alias(date_name))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Distinct rows with every column compared and NULLs equal."""
    return df.dropDuplicates()
