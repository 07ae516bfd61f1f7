"""Filters and classifiers: exact rules against plain Python, learnt ones on held-out texts."""

import random
import re
from collections import Counter

import numpy as np

from visitwise.llm.labelled import training_sample
from visitwise.llm.personal_data import estimate_reliability, personal_spans, with_other_spans, learn_spans, written
from visitwise.llm.quality_model import FEATURES, FactorisationMachine, learn_quality, quality_scores
from visitwise.llm.quality_rules import text_statistics
from visitwise.llm.toxicity import Lexicon, folded, learn_lexicon, toxicity_scores
from visitwise.llm.url_filter import ORDER, judge_urls, sequence_counts


def test_url_rules_and_models(spark):
    urls = [
        ("http://A.Example.com/en/1", "a.example.com", "/en/1", "example.com/en/", "block"),
        ("https://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("http://com/?q", "com", "/", "com/", "allow"), ("http://x.net/fr/?a", "x.net", "/fr/", "net/fr/", "block"),
        ("http://xnet/fr/", "xnet", "/fr/", None, None), ("http://a.com?b", "a.com", "", None, None),
        ("nothing", "", "", None, None), (None, "", "", None, None), ("x" * 50_000, "", "", None, None),
    ]
    table = spark.createDataFrame([(u, "old") for u, *_ in urls], "url string, verdict string")
    rows = {r["url"]: r for r in judge_urls(table).collect()}
    for url, host, path, rule, verdict in urls:
        r = rows[url]
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == verdict if rule else r["verdict"] in ("allow", "block")
    assert judge_urls(table.limit(0)).count() == 0


def test_url_models_block_what_resembles_blocked_urls(spark):
    good = [(f"http://garden{n}.org.com/a/roses-and-tulips-{n}",) for n in range(300)]
    bad = [(f"http://casino{n}.win.net/fr/jackpot-bonus-{n}",) for n in range(300)]
    new = [("http://casino999.win.org/a/jackpot-bonus-7",), ("http://garden999.org.org/a/roses-and-tulips-7",)]
    rows = {r["url"]: r["verdict"] for r in judge_urls(spark.createDataFrame(good + bad + new, "url string")).collect()}
    assert [rows[u] for u, in new] == ["block", "allow"]


def test_every_symbol_sequence_of_urls_has_its_own_count(spark):
    texts = ["".join(random.Random(n).choices("abcdefghijklmnopqrstuvwxyz0123456789", k=100)) for n in range(4000)]
    table = spark.createDataFrame([(t, n % 2 == 0) for n, t in enumerate(texts)], "text string, accepted boolean")
    expected = {""}
    for text in texts:
        symbols = "^" * (ORDER + 1) + text + "$"
        expected |= {symbols[end - n:end] for end in range(ORDER + 1, len(symbols) + 1) for n in range(1, ORDER + 2)}
    counts = sequence_counts(table)
    assert counts.count() == len(expected) > 1 << 20
    assert counts.where("gram = 0").select("good", "bad").first() == (2000 * 102, 2000 * 102)


def test_personal_data_spans(documents):
    # Invented contact data.
    texts = ["a@b.com_x@y.org", "1.2.3.4.5 and 256.1.1.1", "é🙂 +1 (017) 555-7713 x", "4111 1111-1111 1111", None, "", "1" * 50_000]
    rows = personal_spans(documents(texts)).select("doc_id", written("spans").alias("s")).collect()
    assert {r["doc_id"]: r["s"] for r in rows} == {
        0: "email:0:7,email:7:15", 1: "ip:0:7", 2: "phone:3:20", 3: "card:0:19", 4: "", 5: "", 6: "",
    }


def test_labelers_add_spelt_out_addresses(documents):
    # Invented contact data.
    docs = documents([f"Please contact anna{n} [at] mail [dot] com today" for n in range(40)] + ["version (123) 4567 890"] * 40)
    marked = with_other_spans(personal_spans(docs), learn_spans(docs)).select("doc_id", written("spans").alias("s")).collect()
    assert {r["s"].partition(":")[0] for r in marked if r["doc_id"] < 40} == {"other"}
    assert {r["s"] for r in marked if r["doc_id"] >= 40} == {""}
    true = estimate_reliability(np.array([[1, 1, 1, 0], [0, -1, 0, -1]]), np.array([50, 50]))
    assert true[0] > 0.9 > 0.1 > true[1]


def test_text_statistics_match_plain_python(documents, prose):
    texts = [prose(1, 300), "a b c a b c\n\n x \n x \nx#", " \t\n", "", None, "a b", "the the the the", "z " * 30_000]
    for r in text_statistics(documents(texts)).collect():
        text, s = texts[r["doc_id"]] or "", r["statistics"]
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
        often = Counter(runs)
        covered = {p for i, run in enumerate(runs) if often[run] > 1 for p in range(i, i + 3)}
        lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
        assert (s["n_words"], s["word_chars"], s["n_symbols"], s["n_dup_lines"], s["n_repeat_words"]) == (
            len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)
        )


def test_interactions_equal_the_sum_over_pairs():
    random = np.random.default_rng(1)
    model = FactorisationMachine(0.5, random.normal(size=FEATURES), random.normal(size=(3, FEATURES)))
    feature, value = random.choice(FEATURES, 9, replace=False), random.normal(size=9)
    pairs = sum(value[i] * value[j] * model.vectors[:, feature[i]] @ model.vectors[:, feature[j]] for i in range(9) for j in range(i))
    expected = 0.5 + model.weights[feature] @ value + pairs
    assert np.allclose(model.log_odds(np.zeros(9, int), feature, value, 1), expected)


def test_quality_on_held_out_texts(spark, documents, prose):
    texts = [prose(n, 80) if n % 2 else " | ".join(prose(n, 80).upper().split()) for n in range(200)] + ["", None]
    labels = spark.createDataFrame([(n, n % 2) for n in range(100)] + [(200, None)], "doc_id bigint, quality int")
    docs = documents(texts)
    scores = {r["id"]: r["quality"] for r in quality_scores(docs, learn_quality(docs, labels)).collect()}
    assert len(scores) == 202 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[n] > 0.5) == bool(n % 2) for n in range(100, 200)]) > 0.95
    untrained = learn_quality(docs, labels.limit(0))
    assert {r["quality"] for r in quality_scores(docs, untrained).collect()} == {0.5}


def test_toxicity_on_held_out_texts(spark, documents, prose):
    # Invented insults stand for toxic words.
    texts = [prose(n, 80) + (" you GRUMPF0S head" if n % 4 == 0 else "") + " end" for n in range(400)] + ["", None]
    labels = spark.createDataFrame([(n, int(n % 4 == 0)) for n in range(200)], "doc_id bigint, toxic int")
    docs = documents(texts)
    lexicon = learn_lexicon(docs, labels)
    scores = {r["doc_id"]: r["toxicity"] for r in toxicity_scores(docs, lexicon).collect()}
    assert np.mean([(scores[n] >= 0.3) == (n % 4 == 0) for n in range(200, 400)]) > 0.95 and scores[400] < 0.3
    assert {r["toxicity"] for r in toxicity_scores(docs, learn_lexicon(docs, labels.limit(0))).collect()} == {0.0}


def test_folding_and_harmless_phrases():
    assert folded("Іd1ot ＩＤＩＯＴ 10 id10t") == "idiot idiot 10 idiot"
    lexicon = Lexicon({"clown": 2.0})
    assert lexicon.weight("a clown fish") == 0 and lexicon.weight("xclown") == 0 and lexicon.weight("Cl0wns") > 0


def test_training_sample_is_bounded_and_corrected(spark, documents):
    labels = spark.createDataFrame([(n, int(n < 10)) for n in range(100)], "doc_id bigint, toxic int")
    sample, shift = training_sample(documents(["x"] * 100), labels, "toxic", rows_per_class=10)
    assert sample.count() == 20 and np.isclose(shift, np.log(10 / 90))
