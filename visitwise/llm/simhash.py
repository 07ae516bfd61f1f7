"""Near duplicates by SimHash, found with multi-index hashing.

A fingerprint has 64 bits: bit i is set when it is set in more than half of
the hashes of the text's word shingles.  Texts whose fingerprints differ in at
most ``max_bits`` bits are linked, and everything linked, directly or through
others, is one group.

The search cuts fingerprints into segments.  Two fingerprints within
``max_bits`` differ in at most ``max_bits // segments`` bits in one segment,
so each fingerprint is filed there under every value in a small Hamming ball,
and those filed together are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitwise.llm.components import connected_components
from visitwise.llm.storage import stored
from visitwise.llm.words import text_bytes

BITS = 64
SEED = 42
#: Where more fingerprints share a value, those already in its first group are not compared with each other.
CROWDED = 16
_VOTES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of UTF-8 text: A-Z fold to lower case, ASCII white space separates words.

    Repeated shingles vote repeatedly.  A text of fewer words is one shingle;
    a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    width = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - width + 1].tolist(), (ends[width - 1:] - 1).tolist()
    digest, votes = xxhash.xxh64_digest, np.zeros(BITS, np.int64)
    for at in range(0, len(starts), _VOTES_AT_ONCE):
        part = zip(starts[at:at + _VOTES_AT_ONCE], ends[at:at + _VOTES_AT_ONCE])
        hashes = b"".join([digest(joined[a:b], SEED) for a, b in part])
        votes += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fingerprint)`` of every row, the fingerprint as a signed 64-bit integer; a null text has no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            prints = [fingerprint(data[a:b].tobytes(), shingle_words) for a, b in zip(offsets[:-1], offsets[1:])]
            signed = np.array(prints, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(signed)], ["id", "fingerprint"])

    kind = docs.select(F.col(id_col)).schema[0].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(run, f"id {kind}, fingerprint bigint")


def _filed(prints: DataFrame, max_bits: int, segments: int) -> DataFrame:
    """The rows filed under every segment value from which at most the allowed number of bits was cleared.

    Where two fingerprints differ in a segment, clearing in each the bits that
    the other lacks gives the same value, so clearing alone reaches every pair
    in the ball.  ``mask`` marks the segment, ``value`` what is left of it.
    """
    edges = [BITS * i // segments for i in range(segments + 1)]
    filed = []
    for low, high in zip(edges[:-1], edges[1:]):
        mask = _signed(((1 << (high - low)) - 1) << low)
        part = F.col("fingerprint").bitwiseAND(F.lit(mask))
        for bits in range(max_bits // segments + 1):
            for chosen in combinations(range(low, high), bits):
                flip = F.lit(_signed(sum(1 << b for b in chosen)))
                entry = F.struct(F.lit(mask).alias("mask"), part.bitwiseXOR(flip).alias("value"))
                filed.append(F.when(part.bitwiseAND(flip) == flip, entry))
    return prints.select("*", F.inline(F.array_compact(F.array(*filed))))


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def _distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def links(prints: DataFrame, max_bits: int, segments: int = 3) -> DataFrame:
    """Pairs ``(a, b)`` of distinct fingerprints at most ``max_bits`` apart that connect all such fingerprints.

    A dense group has a number of pairs quadratic in its size, so its members
    are first linked to the smallest fingerprint filed under the same value.
    Then all others are compared, and only pairs that join two groups are
    returned.  Every pair within ``max_bits`` ends up connected.  Fewer
    segments suit more fingerprints: balls grow, but share a value more rarely.
    """
    prints = prints.select("fingerprint").distinct()
    filed = _filed(prints, max_bits, segments)
    first = filed.groupBy("mask", "value").agg(F.min("fingerprint").alias("a"))
    to_first = (
        filed.join(first, ["mask", "value"])
        .where((F.col("a") != F.col("fingerprint")) & (_distance("a", "fingerprint") <= max_bits))
        .select("a", F.col("fingerprint").alias("b")).distinct()
    )
    to_first = stored(to_first, "links")
    groups = connected_components(to_first).withColumnRenamed("node", "fingerprint")
    grouped = prints.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    filed = _filed(grouped, max_bits, segments)
    crowded = filed.groupBy("mask", "value").agg(F.min("component").alias("main"), F.count("*").alias("n"))
    crowded = crowded.where(F.col("n") > CROWDED).drop("n")
    others = filed.join(crowded, ["mask", "value"], "left").where("main is null or component <> main").drop("main")
    a, b = others.alias("a"), filed.alias("b")
    between = a.join(
        b,
        (F.col("a.mask") == F.col("b.mask")) & (F.col("a.value") == F.col("b.value"))
        & (F.col("a.component") > F.col("b.component"))
        & (_distance("a.fingerprint", "b.fingerprint") <= max_bits),
    )
    return to_first.union(between.select("a.fingerprint", "b.fingerprint"))


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id, fingerprint, component_id)`` per row; the component is the smallest id of the row's group.

    Rows with one fingerprint, those without words included, are one group.
    An empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    groups = connected_components(links(prints, max_bits)).withColumnRenamed("node", "fingerprint")
    smallest = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    smallest = stored(smallest.join(groups, "fingerprint", "left"), "groups")
    group = F.coalesce("component", "fingerprint").alias("group")
    named = smallest.groupBy(group).agg(F.min("first").alias("component_id"))
    classes = smallest.select("fingerprint", group).join(named, "group").drop("group")
    return prints.join(classes, "fingerprint").select("id", "fingerprint", "component_id")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-identical texts that each document belongs to, to keep one document of each."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicates(docs).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
