"""Ranking within groups: full numbering and top-1 per key.

A plain ``row_number`` over ``partitionBy(key)`` sends every row of a key to
one task.  One patient key can hold a large share of all appointments, so full
numbering is done in two levels: rows are numbered inside (key, minute)
buckets, and each bucket is shifted by the number of rows of the same key in
the buckets that sort before it.  The bucket counts are pre-aggregated
map-side; the offsets of one key need one narrow row per minute of its
history (bounded by the time span, not by the data), and no task numbers
more than one key-minute of full rows.

Top-1 per key uses ``row_number`` followed by ``rn = 1``; Spark plans that
as a ``WindowGroupLimit`` on both sides of the shuffle, so a hot key sends at
most one row per map partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bucket given to rows whose ordering time is NULL: below every real minute,
# which is where Spark sorts NULL both ascending (first) and descending (last).
NULL_BUCKET = -(2**62)


def minute_bucket(ts: str | Column) -> Column:
    """Whole minutes since the epoch: non-decreasing in the timestamp, so a coarser prefix of its order."""
    c = F.col(ts) if isinstance(ts, str) else ts
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.coalesce(F.timestamp_diff("MINUTE", epoch, c), F.lit(NULL_BUCKET))


def number_within_groups(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    bucket: Column,
    bucket_descending: bool,
    name: str = "rn",
) -> DataFrame:
    """Number the rows of each ``key`` (NULL keys form one group) from 1 in ``order``.

    ``bucket`` must be a non-NULL, coarser prefix of ``order``: rows of a key
    that differ in bucket must sort in bucket order (descending when
    ``bucket_descending``).  Rows tied on ``order`` receive distinct
    consecutive numbers in an unspecified order.
    """
    kn, kv, b, n, off, loc = "__key_null", "__key_value", "__bucket", "__n", "__offset", "__local"
    tagged = df.withColumn(kn, F.col(key).isNull()).withColumn(kv, F.coalesce(F.col(key), F.lit(""))).withColumn(
        b, bucket
    )
    counts = tagged.groupBy(kn, kv, b).agg(F.count(F.lit(1)).alias(n))
    border = F.col(b).desc() if bucket_descending else F.col(b).asc()
    before = Window.partitionBy(kn, kv).orderBy(border).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(kn, kv, b, F.coalesce(F.sum(n).over(before), F.lit(0)).alias(off))
    local = tagged.withColumn(loc, F.row_number().over(Window.partitionBy(kn, kv, b).orderBy(*order)))
    out = local.join(offsets, [kn, kv, b], "inner")
    return out.withColumn(name, (F.col(off) + F.col(loc)).cast("long")).drop(kn, kv, b, off, loc)


def newest_first_order(ts: str, tiebreak: str | None, *settle: str) -> list[Column]:
    """Newest ``ts`` first, then larger ``tiebreak`` with NULLs last.

    ``settle`` columns, compared ascending with NULLs last, make the order
    total so that reruns pick the same row among rows tied on date and id.
    """
    order = [F.col(ts).desc_nulls_last()]
    if tiebreak:
        order.append(F.col(tiebreak).desc_nulls_last())
    order += [F.col(c).asc_nulls_last() for c in settle]
    return order


def rank_newest_first(
    df: DataFrame, key: str, ts: str, tiebreak: str | None = None, name: str = "rn", settle: tuple[str, ...] = ()
) -> DataFrame:
    """Number each key's rows from the newest ``ts``; ties broken by larger ``tiebreak``, NULLs last."""
    return number_within_groups(df, key, newest_first_order(ts, tiebreak, *settle), minute_bucket(ts), True, name)


def rank_oldest_first(df: DataFrame, key: str, ts: str, name: str = "rn") -> DataFrame:
    """Number each key's rows from the oldest ``ts``."""
    return number_within_groups(df, key, [F.col(ts).asc()], minute_bucket(ts), False, name)


def first_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key in ``order``: the whole row, with no ranking column left."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def latest_per_key(
    df: DataFrame, key: str | Sequence[str], ts: str, tiebreak: str | None = None, settle: tuple[str, ...] = ()
) -> DataFrame:
    """The newest row of each key, ties broken by larger ``tiebreak`` with NULLs last, then ``settle``."""
    return first_per_key(df, key, newest_first_order(ts, tiebreak, *settle))


def newest_first(ts: str | Column) -> Column:
    """Negated microseconds since the epoch: ascending order is newest first (exact for wall-clock time)."""
    from datetime import datetime

    c = F.col(ts) if isinstance(ts, str) else ts
    epoch = F.lit(datetime(1970, 1, 1).isoformat(sep=" ")).cast("timestamp_ntz")
    return -F.timestamp_diff("MICROSECOND", epoch, c)


def ascending_key(*parts: tuple[Column, bool]) -> Column:
    """A struct whose ascending order sorts by each ``(value, nulls_last)`` part in turn.

    A NULL flag ahead of each value places NULLs last (or first).  Pass
    ``newest_first(ts)`` or a negated number for a descending part.  ``min_by``
    over this key picks the first row of that order inside an ordinary aggregate.
    """
    fields = []
    for i, (value, nulls_last) in enumerate(parts):
        fields.append((value.isNull() if nulls_last else value.isNotNull()).alias(f"n{i}"))
        fields.append(value.alias(f"v{i}"))
    return F.struct(*fields)
