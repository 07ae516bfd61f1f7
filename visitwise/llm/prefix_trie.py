"""Prefix tree of conversations that borrow the beginning of another one.

Conversations come in families: each takes its first turns from the family's
base conversation and continues with its own.  The rebuilt conversations are
never written out.  A sequence of turns is described by its length and a
polynomial hash of its turns; such fingerprints form a monoid, so those of a base's
head and of a conversation's own suffix are combined into the fingerprint of
every rebuilt prefix.  Equal fingerprints form a node of the tree, after a
check that the stored turns they end in are the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitwise.llm.rows import map_rows
from visitwise.llm.skew import look_up
from visitwise.llm.storage import stored

FAMILY = 5
#: A conversation borrows fewer turns than this.
HEADS = 9
#: Fingerprints are polynomials in this base modulo a Mersenne prime.
PRIME = (1 << 127) - 1
BASE = 0x9E3779B97F4A7C15F39CC0605CEDC835 % PRIME
_UNBASE = pow(BASE, -1, PRIME)
_IDS_AT_ONCE = 4096
_NOTHING = hashlib.sha256().hexdigest()


def _value(turn: bytes) -> int:
    return int.from_bytes(turn, "big") % PRIME


def joined(first: int, second: int, turns: int) -> int:
    """Fingerprint of one sequence followed by another that has so many turns."""
    return (first * pow(BASE, turns, PRIME) + second) % PRIME


def _packed(fingerprint: int) -> bytes:
    return fingerprint.to_bytes(16, "big")


def _prefixes(conversations: DataFrame) -> DataFrame:
    """``(conv_id, position, turn, fingerprint, size, bytes)``: each turn with the fingerprint and size of all up to it.

    ``turn`` refers to what the turn says by the SHA-256 of its role and text.

    Turns are ranged over the tasks in order, so a very long conversation is
    cut; what precedes a task's first conversation is then added to its turns.
    """
    content = F.concat(F.octet_length("role").cast("string"), F.lit(":"), F.col("role"), F.col("text"))
    turns = conversations.where("conv_id is not null").select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    turns = turns.select("conv_id", "turn", F.unhex(F.sha2(content, 256)).alias("content"), F.octet_length("text").alias("size"))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "content"]

    def scan(rows: Iterator[tuple]) -> Iterator[tuple]:
        part = TaskContext.get().partitionId()
        for conv_id, own in groupby(rows, key=itemgetter(0)):
            fingerprint = size = 0
            for position, (_, _, turn, more) in enumerate(own, 1):
                fingerprint, size = joined(fingerprint, _value(turn), 1), size + more
                yield conv_id, part, position, turn, _packed(fingerprint), more, size

    columns = "conv_id bigint, part int, position bigint, turn binary, fingerprint binary, size bigint, bytes bigint"
    local = stored(map_rows(turns.repartitionByRange(*order).sortWithinPartitions(*order), scan, columns), "turns")

    sections = local.groupBy("conv_id", "part").agg(F.max(F.struct("position", "fingerprint", "bytes")).alias("total"))
    cut = sections.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "total"))).alias("sections")).where(F.size("sections") > 1)
    before = []
    for conv_id, parts in cut.collect():  # A task starts within at most one conversation, so there are no more rows than tasks.
        position = fingerprint = size = 0
        for part, (turns_in_part, last, more) in parts:
            before.append((conv_id, part, position, _packed(fingerprint), size))
            position, fingerprint, size = position + turns_in_part, joined(fingerprint, _value(last), turns_in_part), size + more
    if not before:
        return local.drop("part")
    table = local.sparkSession.createDataFrame(before, "conv_id bigint, part int, skipped bigint, head binary, head_bytes bigint")

    def add(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, _, position, turn, fingerprint, size, through, skipped, head, more in rows:
            if skipped:
                fingerprint = _packed(joined(_value(head), _value(fingerprint), position))
                position, through = position + skipped, through + more
            yield conv_id, position, turn, fingerprint, size, through

    columns = "conv_id bigint, position bigint, turn binary, fingerprint binary, size bigint, bytes bigint"
    return stored(map_rows(local.join(F.broadcast(table), ["conv_id", "part"], "left").select(*local.columns, *table.columns[2:]), add, columns), "turns")


def _rebuilt(prefixes: DataFrame, borrowed: Column) -> DataFrame:
    """All prefixes of all rebuilt conversations: ``(conv_id, depth, fingerprint, parent, turn, before, length, total)``.

    ``parent`` is the fingerprint without the last turn, ``before`` the bytes of
    the texts without it; ``length`` and ``total`` are the turns and bytes of the
    whole rebuilt conversation.
    """
    nothing, known = F.lit(_packed(0)), F.struct("position", "fingerprint", "turn", "size", "bytes")
    convs = prefixes.groupBy("conv_id").agg(
        F.max("position").alias("turns"), F.max("bytes").alias("own_bytes"), F.sort_array(F.collect_list(F.when(F.col("position") < HEADS, known))).alias("own_head"),
    )
    convs = stored(convs.withColumn("base", F.col("conv_id") - F.col("conv_id") % FAMILY).withColumn("borrowed", borrowed.cast("int")), "conversations")
    joints = convs.join(convs.select(F.col("conv_id").alias("base"), F.col("own_head").alias("base_head")), "base", "left")
    joints = joints.select(
        "conv_id", "borrowed", F.greatest(F.col("turns") - F.col("borrowed"), F.lit(0)).alias("rest"), "own_bytes",
        F.coalesce(F.slice("base_head", F.lit(1), F.col("borrowed")), F.slice("own_head", 1, 0)).alias("head"),
        F.get("own_head", F.least("borrowed", "turns").cast("int") - 1).alias("replaced"),
    )
    last = F.get("head", F.size("head") - 1)
    joints = joints.select(
        "conv_id", "borrowed", "rest", "head", F.size("head").cast("bigint").alias("shift"),
        F.coalesce(last["fingerprint"], nothing).alias("start"), F.coalesce("replaced.fingerprint", nothing).alias("replaced"),
        (F.coalesce(last["bytes"], F.lit(0)) - F.coalesce("replaced.bytes", F.lit(0))).alias("more"), "own_bytes",
    )
    joints = stored(joints.withColumn("length", F.col("shift") + F.col("rest")).withColumn("total", F.col("own_bytes") + F.col("more")), "joints")

    root = joints.select("conv_id", F.lit(0).cast("bigint").alias("depth"), nothing, F.lit(None).cast("binary"), F.lit(None).cast("binary"), F.lit(0).cast("bigint"), "length", "total")
    heads = joints.select("conv_id", "length", "total", "head", F.posexplode("head").alias("at", "last")).select(
        "conv_id", (F.col("at") + 1).cast("bigint"), "last.fingerprint", F.coalesce(F.get("head", F.col("at") - 1)["fingerprint"], nothing),
        "last.turn", F.col("last.bytes") - F.col("last.size"), "length", "total",
    )

    def combine(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, shift, own, turn, fingerprint, before, length, total, start, replaced in rows:
            whole = joined(_value(start) - _value(replaced), _value(fingerprint), own)
            parent = (whole - _value(turn)) * _UNBASE % PRIME
            yield conv_id, shift + own, _packed(whole), _packed(parent), turn, before, length, total

    suffixes = look_up(prefixes, joints.drop("head", "own_bytes"), ["conv_id"]).where("position > borrowed").select(
        "conv_id", "shift", F.col("position") - F.col("borrowed"), "turn", "fingerprint", F.col("bytes") - F.col("size") + F.col("more"),
        "length", "total", "start", "replaced",
    )
    columns = "conv_id bigint, depth bigint, fingerprint binary, parent binary, turn binary, before bigint, length bigint, total bigint"
    return map_rows(suffixes, combine, columns).union(root).union(heads)


def _ends(rows: DataFrame) -> DataFrame:
    """``(depth, fingerprint, ends_sha256)``: digest of the ids of the conversations that end in a node.

    Ids are joined in runs first, so that the task that digests a node used by most conversations reads few rows.
    """
    run = F.floor(F.col("conv_id") / _IDS_AT_ONCE).alias("run")
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    runs = rows.where("depth = length").groupBy("depth", "fingerprint", run).agg(ids.alias("ids"))

    def digest(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (depth, fingerprint), own in groupby(rows, key=itemgetter(0, 1)):
            ends = hashlib.sha256(next(own)[3].encode())
            for _, _, _, more in own:
                ends.update(b"," + more.encode())
            yield depth, fingerprint, ends.hexdigest()

    ordered = runs.repartition("depth", "fingerprint").sortWithinPartitions("depth", "fingerprint", "run")
    return map_rows(ordered, digest, "depth bigint, fingerprint binary, ends_sha256 string")


def prefix_tree(conversations: DataFrame, borrowed: Column) -> DataFrame:
    """One row per node of the prefix tree of all rebuilt conversations.

    A conversation ``c`` starts with the first ``borrowed`` turns, fewer than
    ``HEADS``, of conversation ``c - c % FAMILY`` and goes on with its own turns after
    as many.  Turns are ordered by number, null first, and turns of one number
    by their content.  Null roles and texts are empty; rows without a
    conversation id are left out; an empty table has no nodes.

    A node is named by its smallest member, a conversation that starts with
    it, and its depth.  Of the conversations below a node, each owns the nodes
    it is the smallest member of, which are all from some depth on; sums over
    a subtree are therefore sums over members.
    """
    rows = stored(_rebuilt(_prefixes(conversations), borrowed), "prefixes")
    same = F.when(F.min("turn") != F.max("turn"), F.raise_error(F.lit("different turns have one fingerprint; choose another BASE")))
    nodes = rows.groupBy("depth", "fingerprint").agg(
        F.min("conv_id").alias("conv_id"), (F.count("*") == F.count_if(F.col("depth") == F.col("length"))).alias("leaf"),
        F.min("parent").alias("parent"), F.min("before").alias("before"), F.coalesce(same.cast("boolean"), F.lit(True)).alias("same"),
    )
    nodes = stored(nodes, "nodes")
    first = F.min(F.struct("depth", "before", "parent"))
    owners = nodes.where("same").groupBy("conv_id").agg(first.alias("first"), F.max("leaf").alias("leaf"))
    entries = owners.select("conv_id", "leaf", F.col("first.depth").alias("first"), "first.before", "first.parent")
    above = nodes.select((F.col("depth") + 1).alias("first"), F.col("fingerprint").alias("parent"), F.col("conv_id").alias("above"))
    owners = stored(look_up(stored(entries, "owners"), above, ["first", "parent"]), "owners")

    members = look_up(rows.select("conv_id", "depth", "fingerprint", F.col("before").alias("so_far"), "length", "total"), owners.drop("parent", "above"), ["conv_id"])
    shared = F.coalesce("before", "total") - F.col("so_far")
    child = (F.col("depth") + 1 >= F.col("first")) & (F.col("depth") < F.col("length"))
    sums = members.groupBy("depth", "fingerprint").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if(child).alias("n_children"), F.count_if("leaf").alias("n_leaves"),
        F.sum(F.greatest(shared, F.lit(0))).alias("saved_tokens"),
    )
    sums = stored(sums.join(_ends(rows), ["depth", "fingerprint"], "left"), "sums")
    parent = F.when(F.col("depth") > F.col("first"), F.col("conv_id")).otherwise(F.col("above"))
    return look_up(sums, owners.select("conv_id", "first", "above"), ["conv_id"]).select(
        "conv_id", "depth", parent.alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(_NOTHING)).alias("ends_sha256"),
    )


def conversation_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Prefix tree of all conversations, to see how much work batches save that share beginnings."""
    conversations = spark.read.parquet(f"{folder}/conversations.parquet")
    return prefix_tree(conversations, F.crc32(F.col("conv_id").cast("string").cast("binary")) % HEADS)
