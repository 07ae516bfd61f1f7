"""The similarity join against all pairs, with copies, a chain, a large group of variants and odd rows."""

import random
from itertools import combinations

import pytest

from visitwise.llm import shingle_join
from visitwise.llm.shingle_join import similar_documents


def _shingles(text):
    found = (text or "").lower().split()
    return {" ".join(found[i:i + 4]) for i in range(max(len(found) - 3, 1))} if found else set()


@pytest.mark.parametrize("group_sets", [3, 32])
def test_similar_documents_match_all_pairs(documents, prose, monkeypatch, group_sets):
    monkeypatch.setattr(shingle_join, "GROUP_SETS", group_sets)
    draw, texts = random.Random(5), []
    for seed in range(6):
        base = prose(seed, 150).split()
        for n in range(40 if seed == 0 else 8):
            words = list(base)
            for at in draw.sample(range(150), n % 6):
                words[at] = f"changed{n}"
            texts.append(" ".join(words))
    chain = prose(9, 200).split()
    texts += [" ".join(chain[n * 10:n * 10 + 130]) for n in range(8)]
    texts += ["", None, " \n", "One two", "one  TWO", "two one", "one", prose(1, 30_000), prose(1, 30_000) + " end", texts[0], texts[0]]
    sets, group = [_shingles(t) for t in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    rows = similar_documents(documents(texts)).collect()
    assert {r["id"]: (r["n_shingles"], r["component_id"]) for r in rows} == dict(enumerate(zip(map(len, sets), group)))
    assert 20 < len(set(group)) < len(texts) - 30


def test_empty_table_and_rows_without_ids(spark, documents, prose):
    assert similar_documents(documents([])).count() == 0
    rows = [(None, prose(1, 50)), (4, prose(1, 50)), (4, prose(2, 50)), (None, prose(3, 50)), (None, None)]
    found = similar_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(str, (r["component_id"] for r in found))) == ["4", "4", "4", "None", "None"]
