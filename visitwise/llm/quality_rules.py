"""Rule-based quality filter, computed in one projection of built-in functions.

A table names each statistic and the values that are allowed; all of it is
compiled into a single select, so a document is read once, no Python runs and
nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "der", "die", "das", "und", "von", "mit", "ist",
    "le", "la", "les", "de", "des", "et", "que", "el", "los", "en", "un", "una", "y",
)
#: Lowest and highest value allowed for each ratio; None leaves a side open.
THRESHOLDS: dict[str, tuple[float | None, float | None]] = {
    "mean_word_length": (2.0, 15.0),
    "symbols_per_word": (None, 0.3),
    "duplicate_line_share": (None, 0.5),
    "distinct_stop_words": (1.0, None),
    "upper_case_share": (None, 0.5),
}
#: A text fails outright below so many words, or if more than this percentage of them stands in repeated runs.
LEAST_WORDS, MOST_REPEATED_PERCENT = 50, 50


def _repeated_words(ordered: Column) -> Column:
    """Words in runs of three that occur at least twice, given sorted ``(hash, place)`` of all runs or null."""
    same = lambda entry, other: F.get(ordered, other)["hash"] == entry["hash"]
    places = F.transform(ordered, lambda x, i: F.when(same(x, i - 1) | same(x, i + 1), x["place"]))
    covered = F.aggregate(
        F.sort_array(F.array_compact(places)), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, place: F.struct((a["n"] + place + 3 - F.greatest(place, a["end"])).alias("n"), (place + 3).alias("end")),
        lambda a: a["n"],
    )
    return F.coalesce(covered, F.lit(0))


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the column ``statistics``: counts of words, their characters, symbols and repetitions, and the ratios.

    A word is a run without ASCII white space.  A null text counts as empty,
    and ratios of an empty text are 0.  All columns of ``docs`` stay; one
    named ``statistics`` is replaced.
    """
    kept = [c for c in docs.columns if c != "statistics"]
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    read = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), text.alias("text"))
    read = read.withColumns({"words": F.array_remove(F.split("text", WHITE_SPACE + "+"), ""), "lines": lines})
    run = F.transform("words", lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)))
    read = read.withColumn("runs", F.slice(run, 1, F.greatest(F.size("words") - 2, F.lit(0))))
    placed = F.sort_array(F.transform("runs", lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
    read = read.withColumn("ordered", F.when(F.size(F.array_distinct("runs")) < F.size("runs"), placed))
    count = lambda characters: F.regexp_count("text", F.lit(characters)).cast("bigint")
    read = read.select(
        "row", count("[A-Z]").alias("upper"), F.size("lines").alias("n_lines"),
        F.size("words").cast("bigint").alias("n_words"), (F.length("text") - count(WHITE_SPACE)).alias("word_chars"),
        count(SYMBOLS).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        _repeated_words(F.col("ordered")).cast("bigint").alias("n_repeat_words"),
        F.size(F.array_intersect("words", F.array(*map(F.lit, STOP_WORDS)))).cast("double").alias("distinct_stop_words"),
    )
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    return read.select("row.*", F.struct(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "distinct_stop_words",
        share("word_chars", "n_words").alias("mean_word_length"), share("n_symbols", "n_words").alias("symbols_per_word"),
        share("n_dup_lines", "n_lines").alias("duplicate_line_share"), share("upper", "word_chars").alias("upper_case_share"),
    ).alias("statistics"))


def passes(thresholds: Mapping[str, tuple[float | None, float | None]] = THRESHOLDS) -> Column:
    """The threshold table as one condition on the column ``statistics``."""
    condition = F.lit(True)
    for name, (least, most) in thresholds.items():
        value = F.col(f"statistics.{name}")
        if least is not None:
            condition &= value >= least
        if most is not None:
            condition &= value <= most
    return condition


def fails_outright() -> Column:
    """Whether a text is too short or mostly repetition."""
    words = F.col("statistics.n_words")
    return (words < LEAST_WORDS) | (100 * F.col("statistics.n_repeat_words") > MOST_REPEATED_PERCENT * words)


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each document reads like prose by its length, repetition, symbols, stop words and lines."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    judged = text_statistics(docs).withColumn("base_failed", fails_outright())
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select(
        "doc_id", *[f"statistics.{n}" for n in names], "base_failed", (~F.col("base_failed") & passes()).alias("kept")
    )
