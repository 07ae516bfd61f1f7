"""Benchmark decontamination with a distributed positional inverted index.

The index stores, for blocks of training texts, every word's postings: the
sorted positions at which it occurs.  Any number of test sets can be searched
against it.  A test item is looked up in windows of consecutive words: the
window's rarest word gives candidate places, and the other words' lists,
shifted by their place in the window, are intersected with them from the next
rarest on.  What survives every list is an exact phrase, or, within a few
words' shift, a proximity match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitwise.llm.storage import working_folder
from visitwise.llm.words import word_hashes

WINDOW_WORDS = 10
#: Words per index block, except that a text is never split.
BLOCK_WORDS = 1 << 19
#: Characters of test items searched at once; larger test sets are searched in several passes.
ITEMS_AT_ONCE = 16 << 20
#: Free positions between the texts of a block, so that no match crosses from one text into the next.
_GAP = 64

_INDEX_SCHEMA = "row array<bigint>, {id} array<{kind}>, start array<int>, n_words array<int>, terms binary, firsts binary, positions binary"
_MATCH_SCHEMA = "row bigint, item int, exact boolean, first int, last int"


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the postings of every text and return the stored index, one row per block of texts.

    ``row`` numbers the texts, so repeated ids stay apart; a null text has no words.
    """
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    schema = _INDEX_SCHEMA.format(id="ids", kind=kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            hashes, firsts = word_hashes(batch.column(1))
            begin = 0
            while begin < len(batch):
                end = int(np.searchsorted(firsts, firsts[begin] + BLOCK_WORDS, "right")) - 1
                end = min(max(end, begin + 1), len(batch))
                yield _block(batch.column(0)[begin:end], hashes, firsts[begin:end + 1], row + begin)
                begin = end
            row += len(batch)

    path = working_folder(docs.sparkSession, "postings")
    docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(run, schema).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _block(ids: pa.Array, hashes: np.ndarray, firsts: np.ndarray, row: int) -> pa.RecordBatch:
    """One index row: the words of some texts, inverted."""
    counts = np.diff(firsts)
    gaps = np.arange(len(counts)) * _GAP
    words = hashes[firsts[0]:firsts[-1]]
    places = (np.arange(len(words)) + np.repeat(gaps, counts)).astype(np.int32)
    order = np.argsort(words, kind="stable")
    terms, starts = np.unique(words[order], return_index=True)
    columns = [
        pa.array([range(row, row + len(counts))], pa.list_(pa.int64())),
        pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
        pa.array([(firsts[:-1] - firsts[0] + gaps).astype(np.int32)], pa.list_(pa.int32())),
        pa.array([counts.astype(np.int32)], pa.list_(pa.int32())),
        pa.array([terms.tobytes()]), pa.array([starts.astype(np.int32).tobytes()]), pa.array([places[order].tobytes()]),
    ]
    return pa.RecordBatch.from_arrays(columns, ["row", "ids", "start", "n_words", "terms", "firsts", "positions"])


class Windows:
    """The windows of some test items as word numbers; an item with fewer words is one window."""

    def __init__(self, texts: list[str | None], words: int) -> None:
        hashes, firsts = word_hashes(pa.array(texts, pa.string()))
        self.terms, numbers = np.unique(hashes, return_inverse=True)
        counts = np.diff(firsts)
        lengths = np.minimum(counts, words)
        windows = np.where(counts > 0, counts - lengths + 1, 0)
        self.item = np.repeat(np.arange(len(texts)), windows)
        begin = firsts[:-1][self.item] + np.arange(len(self.item)) - np.repeat(np.cumsum(windows) - windows, windows)
        self.length = lengths[self.item]
        offsets = np.arange(words)
        self.inside = offsets < self.length[:, None]
        self.words = numbers[np.minimum(begin[:, None] + offsets, max(len(hashes) - 1, 0))] if len(hashes) else np.zeros((0, words), int)


def _search(block: dict, windows: Windows, slack: int) -> pd.DataFrame:
    """Places in one index block where a window's words all stand, at most ``slack`` words from their place."""
    terms, firsts = np.frombuffer(block["terms"], np.uint64), np.frombuffer(block["firsts"], np.int32)
    positions = np.frombuffer(block["positions"], np.int32)
    if not len(terms) or not len(windows.terms):
        return pd.DataFrame({"row": [], "item": [], "exact": [], "first": [], "last": []})
    lists = np.append(firsts, len(positions)).astype(np.int64)
    at = np.minimum(np.searchsorted(terms, windows.terms), len(terms) - 1)
    size = np.where(terms[at] == windows.terms, lists[at + 1] - lists[at], 0)
    frequency = np.where(windows.inside, size[windows.words], np.iinfo(np.int64).max)
    window = np.flatnonzero(frequency.min(axis=1) > 0)
    order = np.argsort(frequency[window], axis=1, kind="stable")
    # Postings of all words as one sorted list of (word, position).
    step = np.int64(len(positions) + (len(block["row"]) + 2) * _GAP)
    keys = np.repeat(np.arange(len(terms), dtype=np.int64), np.diff(lists)) * step + positions
    rarest = at[windows.words[window, order[:, 0]]]
    found = lists[rarest + 1] - lists[rarest]
    within = np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found)
    start = positions[np.repeat(lists[rarest], found) + within] - np.repeat(order[:, 0], found)
    window, order = np.repeat(window, found), np.repeat(order, found, axis=0)
    shift = np.zeros(len(start), np.int64)
    for rank in range(1, windows.words.shape[1]):
        used = rank < windows.length[window]
        place = order[:, rank]
        want = at[windows.words[window, place]] * step + start + place
        nearest = np.searchsorted(keys, want)
        away = np.minimum(
            np.abs(keys[np.minimum(nearest, len(keys) - 1)] - want), np.abs(keys[np.maximum(nearest - 1, 0)] - want)
        )
        shift = np.maximum(shift, np.where(used, away, 0))
        keep = shift <= slack
        window, order, start, shift = window[keep], order[keep], start[keep], shift[keep]
    begins = np.asarray(block["start"])
    text = np.maximum(np.searchsorted(begins, start, "right") - 1, 0)
    found = pd.DataFrame({
        "row": np.asarray(block["row"])[text], "item": windows.item[window], "exact": shift == 0,
        "first": start - begins[text], "last": start - begins[text] + windows.length[window],
    })
    inside = (found["first"] >= 0) & (found["last"] <= np.asarray(block["n_words"])[text])
    return _merged(found[inside | ~found["exact"]])


def _merged(found: pd.DataFrame) -> pd.DataFrame:
    """Overlapping windows of one item in one text as one passage."""
    found = found.sort_values(["row", "item", "exact", "first"])
    group = found.groupby(["row", "item", "exact"], sort=False)
    reach = group["last"].cummax()
    new = found["first"] > reach.groupby([found["row"], found["item"], found["exact"]], sort=False).shift(fill_value=-_GAP)
    passage = new.cumsum()
    out = found.groupby(passage.to_numpy()).agg({"row": "first", "item": "first", "exact": "first", "first": "min", "last": "max"})
    return out


def find_passages(
    index: DataFrame, items: DataFrame, words: int = WINDOW_WORDS, slack: int = 0,
    id_col: str = "item_id", text_col: str = "text",
) -> DataFrame:
    """Passages of test items in the indexed texts: ``(row, item_id, exact, first, last)``, by word position.

    ``exact`` passages hold the item's words in sequence; with ``slack``, others
    hold all words of a window, each within that many words of its place.
    Items are read as a stream and searched in passes of bounded size.  A null
    or wordless item matches nothing.
    """
    if not 0 <= slack < _GAP // 4:
        raise ValueError(f"slack must lie between 0 and {_GAP // 4 - 1}")
    spark = index.sparkSession
    kind = items.select(id_col).schema[0].dataType
    path = working_folder(spark, "passages")

    def search(part: list) -> None:
        windows = spark.sparkContext.broadcast(Windows([r[1] for r in part], words))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in batch.to_pylist():
                    found = _search(block, windows.value, slack)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(found[c].to_numpy().astype(t)) for c, t in
                        (("row", "i8"), ("item", "i4"), ("exact", "?"), ("first", "i4"), ("last", "i4"))
                    ], ["row", "item", "exact", "first", "last"])

        names = spark.createDataFrame([(n, r[0]) for n, r in enumerate(part)], f"item int, {id_col} {kind.simpleString()}")
        columns = index.select("row", "start", "n_words", "terms", "firsts", "positions")
        matches = columns.mapInArrow(run, _MATCH_SCHEMA).join(F.broadcast(names), "item")
        matches.select("row", id_col, "exact", "first", "last").write.mode("append").parquet(path)

    part, size = [], 0
    for item in items.select(F.col(id_col), F.col(text_col).cast("string")).toLocalIterator():
        part.append(item)
        size += len(item[1] or "")
        if size >= ITEMS_AT_ONCE:
            search(part)
            part, size = [], 0
    search(part)
    return spark.read.parquet(path)


def contamination(
    docs: DataFrame, items: DataFrame, words: int = WINDOW_WORDS, slack: int = 0,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Per text: its number of words, how many stand in an exact passage of a test item, and from which items.

    Returns ``(id, n_words, n_hit, items, n_near)``; ``items`` are sorted as
    strings and null ids are left out; ``n_near`` counts the proximity passages.
    """
    index = build_index(docs, id_col, text_col)
    found = find_passages(index, items, words, slack)
    spans = F.array_sort(F.collect_list(F.when(F.col("exact"), F.struct("first", "last"))))
    covered = F.aggregate(
        spans, F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("to")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(s["last"] - F.greatest(s["first"], a["to"]), F.lit(0))).alias("n"),
            F.greatest(a["to"], s["last"]).alias("to"),
        ),
        lambda a: a["n"],
    )
    hits = found.groupBy("row").agg(
        covered.alias("n_hit"),
        F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item_id").cast("string")))).alias("items"),
        F.count_if(~F.col("exact")).alias("n_near"),
    )
    texts = index.select(F.inline(F.arrays_zip("row", "ids", "n_words"))).withColumn("n_words", F.col("n_words").cast("bigint"))
    none = F.array().cast("array<string>")
    return texts.join(hits, "row", "left").select(
        F.col("ids").alias("id"), "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
        F.coalesce("items", none).alias("items"), F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items word for word, to keep test questions out of training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return contamination(docs, items, slack=2).select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "n_near",
    )
