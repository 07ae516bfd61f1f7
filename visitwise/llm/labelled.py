"""Bounded training samples for classifiers, and the fold each document belongs to."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled rows of each class that a classifier is fitted on.
ROWS_PER_CLASS = 5000


def fold(id_col: str, folds: int) -> Column:
    """Number of the fold, 0 to ``folds`` - 1, that a document's id falls into."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def training_sample(
    docs: DataFrame, labels: DataFrame, target: str, id_col: str = "doc_id", rows_per_class: int = ROWS_PER_CLASS
) -> tuple[DataFrame, float]:
    """Documents of at most ``rows_per_class`` labels of each class, and how to correct for the choice.

    Rows are taken in the order of a hash of their id.  The number returned is
    what to add to a log-odds fitted on the sample so that it holds for all
    labelled rows.  Labels other than 0 and 1 are ignored.
    """
    labels = labels.select(F.col(id_col), F.col(target).cast("int").alias("label")).where("label in (0, 1)")
    counts = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    picked = [
        labels.where(F.col("label") == c).orderBy(F.xxhash64(id_col), id_col).limit(rows_per_class) for c in (0, 1)
    ]
    shift = 0.0
    if len(counts) == 2:
        shift = math.log(counts[1] / counts[0]) - math.log(min(counts[1], rows_per_class) / min(counts[0], rows_per_class))
    return docs.drop("label").join(F.broadcast(picked[0].union(picked[1])), id_col), shift
