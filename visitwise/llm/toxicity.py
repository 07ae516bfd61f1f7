"""Toxicity by a weighted lexicon, matched with the Aho-Corasick algorithm.

Texts are folded first: case, letters of other scripts that look Latin, and
digits that stand for letters within a word.  The lexicon holds beginnings of
words; a document's total weight, less what falls inside harmless phrases, is
normalised by its length and mapped to a probability.

The lexicon is learnt from labelled texts.  Word beginnings that are rare in
clean texts are taken one by one, each time the one that explains the most
toxic texts not yet explained, so that words which merely occur in copies of a
toxic text are left out.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitwise.llm.labelled import fold, training_sample

#: Cyrillic and Greek letters that look like the Latin letters below them.
_LOOKALIKES = str.maketrans(
    "аеорсухіјѕԁһкмтвнαεορτυικν",
    "aeopcyxijsdhkmtbhaeoptuikv",
)
_FOREIGN = re.compile("[Ͱ-ԯ！-～]")
_WIDE = {0xFF01 + n: 0x21 + n for n in range(94)}
#: Digits and signs written for letters.
_SUBSTITUTES = dict(zip("0134578@", "oieastba"))
_SUBSTITUTED = re.compile(r"(?<=[^\W\d_])[0134578@]+(?=[^\W\d_])|\b[0134578@](?=[^\W\d_])|(?<=[^\W\d_])[0134578](?![\w@])")
_WORD = re.compile(r"[^\W\d_]+")

HARMLESS_PHRASES = ("clown fish", "clownfish", "idiot savant", "trash can", "trash bin", "loser bracket", "pathetic fallacy")
#: Lengths of word beginnings that may enter the lexicon.
SHORTEST, LONGEST = 3, 12
#: A term must be this many times as frequent in toxic texts as in others, and occur in this many.
LEAST_RATIO, LEAST_TEXTS = 20.0, 3
MOST_CANDIDATES = 20_000
THRESHOLD = 0.3


def folded(text: str) -> str:
    """The text in lower case with look-alike letters and digits for letters replaced; length is kept."""
    low = text.lower()
    if len(low) != len(text):
        low = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    if not low.isascii() and _FOREIGN.search(low):
        low = low.translate(_WIDE).lower().translate(_LOOKALIKES)
    return _SUBSTITUTED.sub(lambda m: "".join(map(_SUBSTITUTES.__getitem__, m[0])), low)


@dataclass
class Lexicon:
    """Weights of word beginnings, harmless phrases, and how a text's weight turns into log-odds."""

    weights: dict[str, float]
    harmless: tuple[str, ...] = HARMLESS_PHRASES
    intercept: float = -math.inf
    slope: float = 0.0
    _machine: ahocorasick.Automaton | None = field(default=None, repr=False, compare=False)

    def machine(self) -> ahocorasick.Automaton | None:
        if self._machine is None and self.weights:
            self._machine = ahocorasick.Automaton()
            for term, weight in [*((p, 0.0) for p in self.harmless), *self.weights.items()]:
                self._machine.add_word(term, (len(term), weight))
            self._machine.make_automaton()
        return self._machine

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_machine": None}

    def weight(self, text: str | None) -> float:
        """Total weight of the lexicon's words in the text for each square root of a thousand characters."""
        if not text or self.machine() is None:
            return 0.0
        text, total, found, harmless = folded(text), 0.0, [], []
        for end, (length, weight) in self._machine.iter(text):
            start = end - length + 1
            if start and text[start - 1].isalpha():
                continue
            (found if weight else harmless).append((start, end, weight))
        for start, end, weight in found:
            if not any(a <= start and end <= b for a, b, _ in harmless):
                total += weight
        return total / math.sqrt(1 + len(text) / 1000)

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        """Probability that each text is toxic."""
        odds = self.intercept + self.slope * np.log1p([self.weight(t) for t in texts])
        with np.errstate(over="ignore"):
            return 1 / (1 + np.exp(-odds))


def _beginnings(text: str | None) -> set[str]:
    return {w[:n] for w in set(_WORD.findall(folded(text or ""))) for n in range(SHORTEST, min(len(w), LONGEST) + 1)}


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> tuple[float, float]:
    """Intercept and slope by Newton's method; the ridge keeps a separable sample finite."""
    design, beta = np.stack([np.ones_like(x), x], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + ridge * np.eye(2), design.T @ (y - p) - ridge * beta)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def learn_lexicon(docs: DataFrame, labels: DataFrame, target: str = "toxic", id_col: str = "doc_id", text_col: str = "text") -> Lexicon:
    """Fit a lexicon on a bounded sample of labelled documents; without both classes it is empty and scores 0."""
    sample, shift = training_sample(docs.select(id_col, text_col), labels, target, id_col)
    sample = sample.select("label", F.col(text_col).cast("string").alias("text"))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            counts = [Counter(), Counter()]
            for label, text in zip(frame["label"], frame["text"]):
                counts[label].update(_beginnings(text))
            for label in (0, 1):
                terms = counts[label]
                yield pd.DataFrame({"term": list(terms), "label": label, "n": list(terms.values())})

    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return Lexicon({})
    toxic, clean = (F.coalesce(F.sum(F.when(F.col("label") == c, F.col("n"))), F.lit(0)) for c in (1, 0))
    ratio = ((F.col("toxic") + 0.5) / (sizes[1] + 1)) / ((F.col("clean") + 0.5) / (sizes[0] + 1))
    rows = (
        sample.mapInPandas(count, "term string, label int, n bigint").groupBy("term").agg(toxic.alias("toxic"), clean.alias("clean"))
        .where((F.col("toxic") >= LEAST_TEXTS) & (ratio >= LEAST_RATIO))
        .orderBy(F.desc("toxic"), F.length("term"), "term").select("term", F.log(ratio).alias("weight")).limit(MOST_CANDIDATES).collect()
    )
    number, weight = {r["term"]: n for n, r in enumerate(rows)}, [r["weight"] for r in rows]

    def occurring(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"terms": [[number[t] for t in _beginnings(x) if t in number] for x in frame["text"]]})

    texts = [r["terms"] for r in sample.where("label = 1").select("text").mapInPandas(occurring, "terms array<int>").collect()]
    lexicon = Lexicon({rows[n]["term"]: weight[n] for n in _explain(texts, len(rows))})

    def weigh(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"label": frame["label"], "weight": [lexicon.weight(t) for t in frame["text"]]})

    fitted = sample.mapInPandas(weigh, "label int, weight double").toPandas()
    intercept, lexicon.slope = _fit_logistic(np.log1p(fitted["weight"].to_numpy()), fitted["label"].to_numpy())
    lexicon.intercept = intercept + shift
    return lexicon


def _explain(texts: list[list[int]], terms: int) -> list[int]:
    """Few terms that occur in as many of the texts as possible, the most useful first."""
    holding: list[list[int]] = [[] for _ in range(terms)]
    for text, found in enumerate(texts):
        for term in found:
            holding[term].append(text)
    left, open_texts, chosen = np.array([len(h) for h in holding]), np.ones(len(texts), bool), []
    while terms and left.max() >= LEAST_TEXTS:
        best = int(left.argmax())
        chosen.append(best)
        for text in holding[best]:
            if open_texts[text]:
                open_texts[text] = False
                np.subtract.at(left, texts[text], 1)
    return chosen


def toxicity_scores(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """``docs`` with the column ``toxicity``, a probability; a null or empty text counts as one without toxic words.

    An existing column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(texts))

    return docs.withColumn("toxicity", score(F.col(text_col).cast("string")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic, learnt from three quarters of the labels and held out on the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    lexicon = learn_lexicon(docs, labels.where(fold("doc_id", 4) != 2))
    scored = toxicity_scores(docs.select("doc_id", "text"), lexicon)
    return scored.select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )
