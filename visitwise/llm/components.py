"""Connected components of a graph held as a table of edges.

Randomised contraction: in each step every node merges into the neighbour, or
itself, that comes first in a fresh pseudo-random order; edges are renamed
accordingly and those inside one node vanish.  The expected number of steps is
logarithmic, each is a grouped minimum and two joins, and no step gathers a
component in one task or on the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitwise.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``; the component is its smallest node.

    Repeated edges and loops are allowed; no edges give an empty table.
    """
    a, b = edges.columns
    edges = stored(edges.select(F.col(a).alias("a"), F.col(b).alias("b")).distinct(), "edges")
    steps: list[DataFrame] = []
    while steps == [] or not edges.isEmpty():
        both = edges.union(edges.select("b", "a")).union(edges.select("a", "a")).union(edges.select("b", "b"))
        order = F.xxhash64(F.col("b"), F.lit(len(steps)))
        step = stored(both.groupBy(F.col("a").alias("node")).agg(F.min_by("b", order).alias("into")), "merged")
        steps.append(step)
        renamed = (
            edges.join(step.toDF("a", "x"), "a").join(step.toDF("b", "y"), "b")
            .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
        )
        edges = stored(renamed, "edges")

    def then(later: DataFrame, earlier: DataFrame) -> DataFrame:
        later = later.toDF("into", "last")
        return earlier.join(later, "into", "left").select("node", F.coalesce("last", "into").alias("into"))

    found = reduce(then, reversed(steps))
    smallest = found.groupBy("into").agg(F.min("node").alias("component"))
    return found.join(smallest, "into").select("node", "component")
