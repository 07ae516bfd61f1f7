"""Lookups that stay spread over all tasks when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is heavy if it has more than one of so many rows, so there are never more heavy keys than this.
MOST_HEAVY = 1000


def look_up(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with the columns of ``table``, which has each key at most once; rows without an entry get nulls.

    Entries of heavy keys are broadcast, so their rows need not meet in one
    task; all others are joined by shuffle.  ``rows`` is read three times and
    should be a stored table.
    """
    counts = rows.groupBy(*keys).agg(F.count("*").alias("_rows"))
    heavy = counts.where(F.col("_rows") > rows.count() / MOST_HEAVY).select(*keys)
    entries = table.join(F.broadcast(heavy), keys, "left_semi")
    return (
        rows.join(F.broadcast(entries), keys)
        .unionByName(rows.join(F.broadcast(entries.select(*keys)), keys, "left_anti").join(table, keys, "left"))
    )
