"""Exact similarity join of documents by the Jaccard index of their word shingles.

Similar sets are put into groups, and a token-group matrix records which tokens
occur in which group.  A group can hold a set similar to a query only if it has
nearly all of the query's tokens, so at least one of the few rarest that may
not all be missing; those are looked up in the matrix.  Only groups found that way are
opened, where the bound is checked on all tokens before sets are compared.
Looking up a few tokens more raises how many must be found, which spares groups
that share no more than a line with the query.

Sets already known to be connected need no comparison, so groups are first
formed and linked by their smallest hash, then formed anew from what
is connected and from what is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitwise.llm.components import connected_components
from visitwise.llm.rows import map_rows
from visitwise.llm.skew import look_up
from visitwise.llm.storage import stored
from visitwise.llm.words import SPACED, bounded, mixed, word_hashes
from visitwise.operators.relational import bounded_broadcast

#: Sets and tokens that a group holds at most, on average.
GROUP_SETS, GROUP_TOKENS = 128, 500_000
#: How common a token is gets estimated from one in so many documents, or from ``LEAST_SAMPLED`` where those are more.
#: It decides only which tokens are looked up first, not what is found.
SAMPLE_OF, LEAST_SAMPLED = 16, 10_000
MOST_COMMON = 1_000_000


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Sorted hashes of each text's distinct shingles; fewer words are one shingle, and none give an empty set."""
    hashes, firsts = word_hashes(texts, SPACED)
    hashes = mixed(hashes)
    whole = np.zeros(max(len(hashes) - shingle_words + 1, 0), np.uint64)
    for k in range(shingle_words):
        whole = mixed(whole + hashes[k:k + len(whole)])
    for start, end in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        if 0 < end - start < shingle_words:
            few = np.uint64(end - start)
            for word in hashes[start:end]:
                few = mixed(np.array([few + word], np.uint64))[0]
            yield np.array([few], np.uint64)
        else:
            yield np.unique(whole[start:max(end - shingle_words + 1, start)])


def _least_common(n: int, percent: int) -> int:
    """How many tokens of a set of ``n`` a similar set has at least."""
    return (percent * n + 99) // 100


def _must_meet(n: int | Column) -> int | Column:
    """How many of the tokens looked up two similar sets have in common, the smaller having ``n`` tokens."""
    return n // 20 + 1 if isinstance(n, int) else F.floor(n / 20) + 1


def _common_tokens(docs: DataFrame, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The most common tokens of a sample, sorted, and how often each occurs there."""
    rows = docs.count()
    chosen = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < (1 << 20) * max(1 / SAMPLE_OF, min(1, LEAST_SAMPLED / max(rows, 1)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded(batch, 0):
                tokens, n = np.unique(np.concatenate(list(shingle_sets(part.column(0), shingle_words))), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(n)], ["token", "n"])

    tokens = docs.where(chosen).select("text").dropDuplicates().mapInArrow(count, "token bigint, n bigint")
    counts = tokens.groupBy("token").agg(F.sum("n").alias("n")).where("n > 2").orderBy(F.desc("n"), "token").limit(MOST_COMMON)
    found = counts.toArrow()
    tokens, n = (found.column(c).to_numpy() for c in ("token", "n"))
    order = np.argsort(tokens.astype(np.int64).view(np.uint64))
    return tokens.astype(np.int64).view(np.uint64)[order], n[order]


def _described(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``(id, text_hash, n, set, least, rare)``: each document's set by size, digest, smallest common hash and rarest tokens.

    In a text that is mostly common, what is peculiar to it does not count for ``least``, so that variants agree in it.
    """
    common, frequency = _common_tokens(docs, shingle_words)
    schema = pa.schema([("n", pa.int64()), ("set", pa.binary()), ("least", pa.int64()), ("rare", pa.list_(pa.int64()))])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in bounded(batch, 2)):
            rows = []
            for tokens in shingle_sets(part.column(2), shingle_words):
                kept = len(tokens) - _least_common(len(tokens), percent) + _must_meet(len(tokens))
                rare = known = tokens
                if len(common) and len(tokens):
                    at = np.minimum(np.searchsorted(common, tokens), len(common) - 1)
                    often = np.where(common[at] == tokens, frequency[at], 0)
                    rare = tokens[np.argsort(often, kind="stable")]
                    known = tokens[often > 0] if 2 * np.count_nonzero(often) > len(tokens) else tokens
                least = int(known[:1].view(np.int64)[0]) if len(tokens) else None
                rows.append((len(tokens), xxhash.xxh3_128_digest(tokens.tobytes()), least, rare[:kept].view(np.int64)))
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), schema.types)]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *columns], ["id", "text_hash", *schema.names])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        describe, f"id {kind}, text_hash bigint, n bigint, set binary, least bigint, rare array<bigint>"
    )


def _in_groups(sets: DataFrame, by: str) -> DataFrame:
    """Sets with a ``group``: those that agree in ``by``, dealt out so that no group is large, and that value's ``first`` group."""
    sizes = sets.groupBy(by).agg(F.greatest(F.ceil(F.count("*") / GROUP_SETS), F.ceil(F.sum("n") / GROUP_TOKENS)).alias("parts"))
    group = F.xxhash64(by, F.pmod(F.xxhash64("node"), F.col("parts")))
    return stored(look_up(sets, sizes, [by]).withColumn("group", group).withColumn("first", F.xxhash64(by, F.lit(0).cast("bigint"))), "groups")


def _links(x: list[tuple[int, np.ndarray]], y: list[tuple[int, np.ndarray]], percent: int) -> Iterator[tuple[int, int]]:
    """Links between similar sets of two groups that connect all such sets."""
    tokens, union = np.concatenate([s for _, s in y]), np.unique(np.concatenate([s for _, s in y]))
    sizes = np.array([len(s) for _, s in y])
    starts, root = np.cumsum(sizes) - sizes, {node: node for node, _ in x + y}

    def find(node: int) -> int:
        while root[node] != node:
            root[node] = node = root[root[node]]
        return node

    for node, own in x:
        found = union[np.minimum(np.searchsorted(union, own), len(union) - 1)] == own
        if np.count_nonzero(found) < _least_common(len(own), percent):
            continue
        same = own[np.minimum(np.searchsorted(own, tokens), len(own) - 1)] == tokens
        overlap = np.add.reduceat(same, starts, dtype=np.int64)
        for k in np.flatnonzero(100 * overlap >= percent * (len(own) + sizes - overlap)).tolist():
            a, b = find(node), find(y[k][0])
            if a != b:
                root[a] = b
                yield node, y[k][0]


def _opened(pairs: DataFrame, groups: DataFrame, contents: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` between the sets of the pairs ``(x, y)`` of groups; each pair is compared in one piece."""
    pairs = pairs.select("x", "y", F.explode(F.array_distinct(F.array("x", "y"))).alias("group"))
    members = pairs.join(groups.select("group", "node"), "group").join(contents, "node")

    def compare(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (x, y), own in groupby(rows, key=itemgetter(0, 1)):
            sides: dict[int, list] = {x: [], y: []}
            for _, _, group, node, tokens in own:
                sides[group].append((node, np.frombuffer(tokens, np.uint64)))
            if sides[x] and sides[y]:
                yield from _links(sides[x], sides[y], percent)

    ordered = members.select("x", "y", "group", "node", "tokens").repartition("x", "y").sortWithinPartitions("x", "y")
    return stored(map_rows(ordered, compare, "a bigint, b bigint"), "links")


def _reached(groups: DataFrame, postings: DataFrame) -> DataFrame:
    """Pairs of groups that may hold similar sets not yet connected, found in the token-group matrix."""
    labelled = postings.join(groups.select("node", "group", "component", "parts", "n"), "node")
    matrix = stored(labelled.groupBy("token", "group", "component", "parts").agg(F.min("n").alias("n")), "matrix")
    main = matrix.groupBy("token").agg(F.count("*").alias("groups"), F.max(F.when(F.col("component").isNotNull(), F.struct("parts", "component")))["component"].alias("main"))
    entries = matrix.join(main.where("groups > 1").drop("groups"), "token")
    is_main = F.coalesce(F.col("component") == F.col("main"), F.lit(False))
    entries = stored(entries.select("token", "group", "component", "n", is_main.alias("is_main")), "entries")
    a, b = entries.where("not is_main").alias("a"), entries.alias("b")
    apart = F.coalesce(F.col("a.component") != F.col("b.component"), F.lit(True))
    met = a.join(b, (F.col("a.token") == F.col("b.token")) & apart & (F.col("b.is_main") | (F.col("a.group") < F.col("b.group"))))
    met = met.groupBy(F.least("a.group", "b.group").alias("x"), F.greatest("a.group", "b.group").alias("y"))
    pairs = met.agg(F.count("*").alias("met"), F.min(F.least("a.n", "b.n")).alias("n"))
    return pairs.where(F.col("met") >= _must_meet(F.col("n"))).select("x", "y")


def similar_documents(
    docs: DataFrame, shingle_words: int = 4, percent: int = 85, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id, n_shingles, component_id)`` per row: the smallest id that links lead to, the row's own included.

    Two documents are linked if at least ``percent`` of the shingles of either
    occur in both.  Documents without words, null texts included, are linked
    with nothing.  Rows that share an id are separate documents; a component
    without any id is null.  An empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    described = stored(_described(docs, shingle_words, percent), "described")
    sets = described.where("n > 0").groupBy("set").agg(
        F.min("id").alias("id"), F.min("text_hash").alias("text_hash"), F.first("n").alias("n"), F.first("least").alias("least"), F.first("rare").alias("rare")
    )
    sets = stored(sets.withColumn("node", F.monotonically_increasing_id()), "sets")

    postings = sets.select("node", F.explode("rare").alias("token"))
    shared = postings.groupBy("token").count().where("count > 1").select("token")
    postings = stored(postings.join(shared, "token"), "postings")
    promising = sets.drop("rare", "set", "id").join(postings.groupBy("node").agg(F.count("*").alias("met")), "node")
    promising = stored(promising.where(F.col("met") >= _must_meet(F.col("n"))).drop("met"), "promising")

    def tokens(rows: Iterator[tuple]) -> Iterator[tuple]:
        for node, text in rows:
            yield node, next(shingle_sets(pa.array([text]), shingle_words)).tobytes()

    texts = docs.withColumn("text_hash", F.xxhash64("text")).join(bounded_broadcast(promising.select("text_hash", "node")), "text_hash")
    contents = stored(map_rows(texts.select("node", "text"), tokens, "node bigint, tokens binary").dropDuplicates(["node"]), "contents")

    groups = _in_groups(promising, "least")
    sizes = groups.groupBy("group", "first").agg(F.count("*").alias("n"))
    pairs = sizes.where("n > 1").select(F.col("group").alias("x"), F.col("group").alias("y"))
    pairs = pairs.union(sizes.where("group <> first").select("first", "group"))
    links = _opened(pairs, groups, contents, percent)

    found = connected_components(links).withColumnRenamed("node", "member")
    members = promising.join(found, promising["node"] == found["member"], "left").drop("member")
    members = stored(members.withColumn("by", F.coalesce("component", "least")), "members")
    groups = _in_groups(members, "by")
    rest = groups.where("component is null").groupBy("group").agg(F.count("*").alias("n")).where("n > 1")
    pairs = _reached(groups, postings).union(rest.select(F.col("group").alias("x"), F.col("group").alias("y")))
    links = links.union(_opened(pairs.distinct(), groups, contents, percent))

    named = stored(sets.select("set", "node", "id").join(connected_components(links), "node", "left"), "named")
    component = F.coalesce("component", "node")
    smallest = named.groupBy(component.alias("component")).agg(F.min("id").alias("component_id"))
    named = named.withColumn("component", component).join(smallest, "component").select("set", "component_id")
    return look_up(described.select("id", "n", "set"), named, ["set"]).select(
        "id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")
    )


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of documents that share most of their wording with each document, directly or through others."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return similar_documents(docs).withColumnRenamed("id", "doc_id")
