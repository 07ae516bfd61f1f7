"""Personal data in texts: fixed patterns, and weak supervision for unusual notations.

Valid e-mail addresses, IP addresses, card and phone numbers are always
reported.  Other runs that might be contact data, such as addresses spelt with
"at" and "dot" or local phone numbers, are judged by labelers that vote yes, no
or nothing: patterns, lists of known endings, and words in the context.
Expectation-maximisation estimates how reliable each labeler is from how they
agree over the whole corpus, and the resulting probabilities train a linear
classifier of spans.  Texts are only touched by built-in functions; what reaches
the driver are counts per combination of votes and features, whose number is
fixed.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_LOCAL = "[A-Za-z0-9._%+-]"
#: Pattern of each kind.  Runs are possessive and start at their first character, so that long texts take linear time.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)
#: What a text must hold for a kind to be searched at all.
_NEEDED = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){11}", "phone": r"\+[0-9]"}
#: Kind of the spans that the classifier adds.
OTHER = "other"
#: What may be contact data in another notation: spelt-out addresses, and numbers with an area code in brackets.
CANDIDATE = (
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]++)++"
    r"|\([0-9]{2,5}\)[\x20-]?[0-9]{3,4}[\x20-][0-9]{3,4}(?![0-9])"
)
#: Characters before a span that count as its context.
CONTEXT = 40
LEAST_PROBABILITY = 0.9

_ENDINGS = r"(?i)(com|org|net|edu|gov|info|io|de|fr|es|uk|eu|it|nl|ch|at)$"
_CONTACT_WORDS = r"(?i)\b(e-?mail|mail|contact|write|call|phone|tel|mobile|fax|kontakt|telefon|courriel|correo|tel[ée]fono)\b"
_OTHER_WORDS = r"(?i)\b(version|order|invoice|isbn|part|page|license|token|password|figure|table)\b"
VOTES = ("shape", "ending", "context", "topic")
FEATURES = ("address", "brackets", "known_ending", "contact_word", "other_word", "long")


def found(text: Column, pattern: str) -> Column:
    """``(start, end, match)`` of all non-overlapping matches, in characters, the end exclusive."""
    matches, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    none = F.array().cast("array<struct<start:int,end:int,match:string>>")
    pairs = F.arrays_zip(matches.alias("match"), F.slice(gaps, 1, F.size(matches)).alias("gap"))
    start = lambda a, x: a["at"] + F.length(x["gap"])
    return F.aggregate(
        pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda a, x: F.struct(
            (start(a, x) + F.length(x["match"])).alias("at"),
            F.concat(a["spans"], F.array(F.struct(
                start(a, x).alias("start"), (start(a, x) + F.length(x["match"])).alias("end"), x["match"].alias("match"),
            ))).alias("spans"),
        ),
        lambda a: a["spans"],
    )


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: F.coalesce(part.try_cast("int"), F.lit(256)) <= 255)
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def personal_spans(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``spans``, an array of ``(start, order, end, kind)`` of the fixed patterns; a null text is empty.

    An existing column named ``spans`` is replaced.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")

    def of_kind(order: int, kind: str) -> Column:
        valid = F.filter(found(text, PATTERNS[kind]), lambda s: _valid(kind, s["match"]))
        named = lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind"))
        return F.when(text.rlike(_NEEDED[kind]), F.transform(valid, named)).otherwise(none)

    return docs.withColumn("spans", F.sort_array(F.concat(*[of_kind(n, kind) for n, kind in enumerate(KINDS)])))


def candidates(text: Column) -> Column:
    """Spans in unusual notation with the votes (1 yes, -1 no, 0 nothing) and features of each."""
    before = lambda s: F.substring(text, F.greatest(s["start"] - CONTEXT, F.lit(0)) + 1, F.least(s["start"], F.lit(CONTEXT)))

    def judged(s: Column) -> Column:
        match = s["match"]
        address = match.rlike(r"[\[(]at[\])]")
        ending, contact, other = match.rlike(_ENDINGS), before(s).rlike(_CONTACT_WORDS), before(s).rlike(_OTHER_WORDS)
        vote = lambda yes, no: F.when(yes, 1).when(no, -1).otherwise(0)
        votes = (vote(address | match.rlike(r"^\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}$"), F.lit(False)), vote(ending, address & ~ending), vote(contact, F.lit(False)), vote(F.lit(False), other))
        features = (address, ~address, ending, contact, other, F.length(match) > 30)
        return F.struct(
            s["start"].alias("start"), s["end"].alias("end"), F.array(*votes).alias("votes"),
            F.array(*[f.cast("int") for f in features]).alias("features"),
        )

    none = F.array().cast("array<struct<start:int,end:int,votes:array<int>,features:array<int>>>")
    return F.when(F.contains(text, F.lit("(")) | F.contains(text, F.lit("[")), F.transform(found(text, CANDIDATE), judged)).otherwise(none)


def estimate_reliability(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each combination of votes marks personal data, by expectation-maximisation.

    Each labeler has its own chance of each vote for true and for false spans.
    The start, the share of yes votes, fixes which class is which.
    """
    true = (1 + (votes == 1).sum(axis=1)) / (2 + (votes != 0).sum(axis=1))
    for _ in range(rounds):
        odds = np.zeros(len(votes))
        for part, sign in ((true, 1), (1 - true, -1)):
            weight = part * counts
            odds += sign * math.log(weight.sum() + 1)
            for labeler in votes.T:
                chance = np.array([weight[labeler == v].sum() + 1 for v in (-1, 0, 1)])
                odds += sign * np.log(chance / chance.sum())[labeler + 1]
        true = 1 / (1 + np.exp(-odds))
    return true


def train_classifier(features: np.ndarray, true: np.ndarray, counts: np.ndarray, steps: int = 500) -> np.ndarray:
    """Weights of a logistic regression, the bias first, on combinations of features weighted by their counts."""
    design, weights = np.column_stack([np.ones(len(features)), features]), np.zeros(features.shape[1] + 1)
    share = counts / max(counts.sum(), 1)
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-design @ weights))
        weights -= 2 * (design.T @ (share * (chance - true)) + 1e-3 * weights)
    return weights


def learn_spans(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Weights of the span classifier learnt from all candidates of the corpus; without any it accepts nothing."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.explode(candidates(text)).alias("s")).groupBy("s.votes", "s.features").count().collect()
    if not rows:
        return np.array([-math.inf] + [0.0] * len(FEATURES))
    votes, features, counts = (np.array([r[i] for r in rows]) for i in range(3))
    return train_classifier(features, estimate_reliability(votes, counts), counts)


def with_other_spans(docs: DataFrame, weights: np.ndarray, text_col: str = "text") -> DataFrame:
    """``docs`` whose column ``spans`` also holds the candidates that the classifier accepts, of kind ``other``, unless they overlap a known span."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    if not np.isfinite(weights).all():
        return docs
    total = lambda s: sum((F.get(s["features"], i) * float(w) for i, w in enumerate(weights[1:])), F.lit(float(weights[0])))
    free = lambda s: ~F.exists("spans", lambda known: (known["start"] < s["end"]) & (s["start"] < known["end"]))
    accepted = F.filter(candidates(text), lambda s: (total(s) >= math.log(LEAST_PROBABILITY / (1 - LEAST_PROBABILITY))) & free(s))
    extra = F.transform(accepted, lambda s: F.struct(s["start"].alias("start"), F.lit(len(KINDS)).alias("order"), s["end"].alias("end"), F.lit(OTHER).alias("kind")))
    return docs.withColumn("spans", F.sort_array(F.concat("spans", extra)))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document by kind and place, to mask or drop it before training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    marked = with_other_spans(personal_spans(docs).withColumn("base", F.col("spans")), learn_spans(docs))
    number = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return marked.select(
        "doc_id", *map(number, KINDS), F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans")
    )
