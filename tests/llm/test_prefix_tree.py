"""The prefix tree against one built from whole rebuilt conversations."""

import hashlib
import random
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from visitwise.llm.prefix_trie import HEADS, prefix_tree

def _tree(rows):
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, hashlib.sha256(f"{len((role or '').encode())}:{role or ''}{text or ''}".encode()).digest(), role or "", text or ""))
    own = {c: [t[3:] for t in sorted(turns)] for c, turns in own.items()}
    members = defaultdict(list)
    ends = defaultdict(list)
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 9
        rebuilt = own.get(c - c % 5, [])[:h] + turns[h:]
        ends[tuple(rebuilt)].append(c)
        for d in range(len(rebuilt) + 1):
            members[tuple(rebuilt[:d])].append(c)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, own_members in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(own_members) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted(
        (min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), children[n], leaves[n], saved[n], hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest())
        for n, m in members.items()
    )


def _found(spark, rows):
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    return sorted(tuple(-1 if v is None else v for v in r) for r in prefix_tree(table, F.crc32(F.col("conv_id").cast("string").cast("binary")) % HEADS).collect())


def test_tree_matches_whole_conversations(spark):
    # Made-up chat turns; few different ones, so that many conversations share prefixes.
    draw, rows = random.Random(4), []
    for conv in range(150):
        if conv % 25 != 5:
            rows += [(conv, n, draw.choice(["user", None]), draw.choice(["hi", "ho é", "hi"])) for n in range(draw.randrange(1, 14))]
    rows += [(3, None, "user", "first"), (3, 0, "user", "twice"), (3, 0, "user", "twice"), (7, 2, "user", None), (None, 1, "user", "lost")]
    assert _found(spark, rows) == _tree(rows)
    assert _found(spark, []) == []


def test_a_conversation_cut_by_tasks_stays_whole(spark):
    # Made-up chat turns: two equal conversations hold nearly all rows.
    rows = [(conv, n, "user", f"turn {n}") for conv in (10, 12) for n in range(300)] + [(11, 0, "user", "turn 0")]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert _found(spark, rows) == _tree(rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
