"""Duplicate and benchmark search against brute force, with empty, null, repeated and very long texts."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from visitwise.llm import words
from visitwise.llm.components import connected_components
from visitwise.llm.phrase_index import build_index, contamination, find_passages
from visitwise.llm.simhash import near_duplicates


@pytest.mark.parametrize("piece", [7, 64, 1 << 20])
def test_word_hashes_match_a_regular_expression(monkeypatch, piece):
    monkeypatch.setattr(words, "PIECE_BYTES", piece)
    texts = ["", None, "Hello World", "héllo 12x--Y", "-", " x", "a b " * 50, "q" * 300]
    hashes, firsts = words.word_hashes(pa.array(texts))
    expected = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower()) for t in texts]
    assert np.diff(firsts).tolist() == [len(e) for e in expected]
    flat = [w for e in expected for w in e]
    assert len(set(zip(flat, hashes.tolist()))) == len(set(flat)) == len(set(hashes.tolist()))


def test_components_of_a_path_a_star_and_a_loop(spark):
    edges = [(n, n + 1) for n in range(1, 40)] + [(100, 100 + n) for n in range(1, 30)] + [(200, 200), (1, 2)]
    found = dict(connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect())
    assert found == {n: 1 for n in range(1, 41)} | {100 + n: 100 for n in range(30)} | {200: 200}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def _print(text):
    found = (text or "").lower().split()
    shingles = [" ".join(found[i:i + 4]) for i in range(max(len(found) - 3, 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(documents, prose):
    texts = [prose(n // 5, 400) + " end" * (n % 5) for n in range(40)] + ["", None, "  ", "one two", "one two", prose(1, 60_000)]
    prints = [_print(t) for t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4:
            group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    rows = near_duplicates(documents(texts)).collect()
    assert {r["id"]: (r["fingerprint"] % (1 << 64), r["component_id"]) for r in rows} == dict(enumerate(zip(prints, group)))
    assert len(set(group)) < len(texts)
    assert near_duplicates(documents([])).count() == 0


def test_contamination_counts_words_inside_benchmark_windows(spark, documents, prose):
    item = prose(7, 15)
    texts = [prose(1, 50) + " " + item + " " + prose(2, 50), item.upper(), " ".join(item.split()[:9]), "Short one!", "", None, item]
    items = spark.createDataFrame([(10, item), (9, "short ONE"), (8, None), (7, "?!"), (10, item)], "item_id int, text string")
    rows = {r["id"]: (r["n_words"], r["n_hit"], r["items"]) for r in contamination(documents(texts), items).collect()}
    assert rows == {0: (115, 15, ["10"]), 1: (15, 15, ["10"]), 2: (9, 0, []), 3: (2, 2, ["9"]), 4: (0, 0, []), 5: (0, 0, []), 6: (15, 15, ["10"])}


def test_proximity_finds_a_phrase_with_a_word_inserted(spark, documents, prose):
    item = "red green blue white black brown pink grey gold silver"
    index = build_index(documents([prose(1, 30) + " " + item.replace("white", "white very") + " " + prose(2, 30)]))
    items = spark.createDataFrame([(1, item)], "item_id int, text string")
    assert find_passages(index, items).count() == 0
    assert [r["exact"] for r in find_passages(index, items, slack=1).collect()] == [False]
