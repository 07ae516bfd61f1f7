"""URL filter: host and path rules, and character language models for the rest.

A rule is a host and the beginning of a path; it holds for the host and all its
subdomains, and the longest rule that fits decides.  URLs that no rule covers
are judged by two smoothed variable-order Markov models, one of the URLs that
rules allow and one of those they block: the difference of a URL's
log-likelihoods per character is held against a cut-off, set on URLs that the
models have not seen so that few good ones are lost.  The models do not read
the top-level domain and the first path segment, on which rules turn: they would
only repeat the rules and block, say, a whole domain for two of its sections.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitwise.llm.storage import stored
from visitwise.llm.words import text_bytes
from visitwise.operators.relational import bounded_broadcast

ALLOW, BLOCK = "allow", "block"
#: Verdict by host and path beginning.
RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}

#: Longest context in characters.
ORDER = 5
#: URLs are scored in groups of about so many, each with the counts of its own symbol sequences.
TEXTS_AT_ONCE = 4096
#: Weight of the shorter context against a count.
SMOOTHING = 2.0
SYMBOLS = 258
#: One URL in so many is kept from the models to calibrate the cut-off.
CALIBRATION_SHARE = 10
#: Share of accepted URLs that the cut-off may lose.
LOST_SHARE = 0.01
_BIN = 0.01
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash sign or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """What follows the host up to a question mark, hash sign or the end; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judged_text(url: Column) -> Column:
    """What the models read of a URL: the host without its last label, and all after the first path segment."""
    name = F.regexp_replace(host(url), r"\.?[^.]*$", "")
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(?:/[^/?#]*)?(.*)$", 1)
    return F.concat(name, F.lit("/"), F.translate(F.coalesce(rest, F.lit("")), _UPPER, _LOWER))


def matching_rule(host_col: str, path_col: str, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits, else null."""
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, start = rule.partition("/")
        on_host = (F.col(host_col) == name) | F.endswith(F.col(host_col), F.lit("." + name))
        found.append(F.when(on_host & F.startswith(F.col(path_col), F.lit(slash + start)), F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The last 0 to ORDER + 1 symbols at each place, the text of each place, and its number in the text.

    Every text is preceded by start symbols and followed by an end symbol.
    Symbols are the digits of a number, so that each sequence has its own.
    """
    data, offsets = text_bytes(texts)
    size = np.diff(offsets)
    begin = np.arange(len(size)) * (ORDER + 2) + offsets[:-1]
    symbols = np.zeros(len(data) + len(size) * (ORDER + 2), np.int64)
    symbols[np.arange(len(data)) + np.repeat(begin - offsets[:-1], size) + ORDER + 1] = data.astype(np.int64) + 2
    symbols[begin + ORDER + 1 + size] = 1
    text = np.repeat(np.arange(len(size)), size + ORDER + 2)
    place = np.arange(len(symbols)) - begin[text] if len(size) else np.zeros(0, int)
    grams = [np.zeros(len(symbols), np.int64)]
    for length in range(ORDER + 1):
        shifted = np.concatenate([np.zeros(length, np.int64), symbols[:len(symbols) - length]])
        grams.append(grams[-1] + (shifted + 1) * (SYMBOLS + 1) ** length)
    return np.stack(grams), text, place


def sequence_counts(urls: DataFrame) -> DataFrame:
    """``(gram, good, bad)``: how often each symbol sequence stands in the accepted and in the other texts of ``(text, accepted)``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, text, place = _grams(batch.column(0))
            good = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)[text]
            found, at = np.unique(grams[:, place >= ORDER], return_inverse=True)
            is_good = np.tile(good[place >= ORDER], ORDER + 2)
            n = [np.bincount(at.ravel()[chosen], minlength=len(found)) for chosen in (is_good, ~is_good)]
            yield pa.RecordBatch.from_arrays([pa.array(found), *map(pa.array, n)], ["gram", "good", "bad"])

    counted = urls.select("text", "accepted").mapInArrow(count, "gram bigint, good bigint, bad bigint")
    return counted.groupBy("gram").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))


def _difference(texts: pa.Table, counts: pa.Table) -> pa.Table:
    """Each text's log-likelihood as a rejected URL less that as an accepted one, per symbol."""
    column = texts["text"].combine_chunks()
    grams, text, place = _grams(column)
    ends = np.flatnonzero(place > ORDER)
    known = counts["gram"].to_numpy()
    order = np.argsort(known)
    known = np.append(known[order], np.iinfo(np.int64).max)
    used, before = (np.searchsorted(known, grams[:, at]) for at in (ends, ends - 1))
    missing = known[used] != grams[:, ends], known[before] != grams[:, ends - 1]
    likely = []
    for kind in ("good", "bad"):
        n = np.append(counts[kind].to_numpy()[order], 0)
        count, context = np.where(missing[0], 0, n[used]), np.where(missing[1], 0, n[before])
        chance = np.full(len(ends), 1 / SYMBOLS)
        for length in range(ORDER + 1):
            chance = (count[length + 1] + SMOOTHING * chance) / (context[length] + SMOOTHING)
        likely.append(np.log(chance))
    each = np.bincount(text[ends], likely[1] - likely[0], len(column)) / np.bincount(text[ends], minlength=len(column))
    return pa.table({"text": column, "difference": each})


def differences(texts: DataFrame, counts: DataFrame) -> DataFrame:
    """``(text, difference)`` for every distinct text, from the counts of all sequences in it."""
    texts = stored(texts.select("text").distinct(), "texts")
    parts = texts.count() // TEXTS_AT_ONCE + 1
    texts = texts.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(parts)))

    def used(group: pa.Table) -> pa.Table:
        found = np.unique(_grams(group["text"].combine_chunks())[0])
        return pa.table({"part": np.full(len(found), group["part"][0].as_py()), "gram": found})

    known = texts.groupBy("part").applyInArrow(used, "part bigint, gram bigint").join(counts, "gram")
    return texts.groupBy("part").cogroup(known.groupBy("part")).applyInArrow(_difference, "text string, difference double")


def _cutoff(held: DataFrame) -> float:
    """The lowest cut-off at which no more than ``LOST_SHARE`` of these accepted URLs would be blocked."""
    band = F.round(F.col("difference") / _BIN).cast("int").alias("band")
    held = held.groupBy(band).count().toPandas().sort_values("band", ascending=False)
    if not len(held):
        return 0.0
    kept = held["count"].cumsum() > LOST_SHARE * held["count"].sum()
    return float((held["band"][kept].iloc[0] + 0.5) * _BIN)


def judge_urls(urls: DataFrame, rules: Mapping[str, str] = RULES, url_col: str = "url") -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule``, ``verdict`` and the models' ``difference``.

    Existing columns of these names are replaced.  A null URL has no host, no
    path and no rule, and is judged by the models like an empty one.  If rules
    allow or block no URL that the models could learn from, the models block nothing.
    """
    judged = urls.drop("difference").withColumns({"host": host(F.col(url_col)), "path": path(F.col(url_col))})
    judged = judged.withColumn("rule", matching_rule("host", "path", rules)).withColumn("__text", judged_text(F.col(url_col)))
    allowed = F.col("rule").isin([r for r, v in rules.items() if v == ALLOW])
    apart = F.pmod(F.xxhash64(url_col), F.lit(CALIBRATION_SHARE)) == 0
    ruled = judged.where("rule is not null").select(F.col("__text").alias("text"), allowed.alias("accepted"), apart.alias("apart"))
    counts = stored(sequence_counts(ruled.where("not apart")), "counts")
    scores = stored(differences(judged.select(F.col("__text").alias("text")), counts), "differences")
    learnt = counts.where("gram = 0 and good > 0 and bad > 0").count() > 0
    cutoff = _cutoff(ruled.where("apart and accepted").join(scores, "text")) if learnt else float("inf")
    by_model = F.when(F.col("difference") > cutoff, BLOCK).otherwise(ALLOW)
    verdict = F.when(F.col("rule").isNull(), by_model).when(allowed, ALLOW).otherwise(BLOCK)
    scored = judged.join(bounded_broadcast(scores.withColumnRenamed("text", "__text")), "__text").drop("__text")
    return scored.withColumn("verdict", verdict)


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is worth fetching, by rule or by its likeness to allowed and blocked URLs."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return judge_urls(pages.select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict", "difference")
