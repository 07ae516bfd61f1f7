"""Text quality by a factorisation machine.

Features are the text's hashed words, bands of structure statistics and the
recorded length.  Every feature has a weight and a short vector; each pair of
features interacts by the product of its vectors.  With the sum-of-squares
identity, the sum over all pairs is half of (square of the sum, less the sum of
squares), so scoring takes time linear in the number of features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitwise.llm.labelled import fold, training_sample
from visitwise.llm.words import text_bytes, word_hashes, word_table

WORD_BUCKETS = 1 << 15
BANDS = 16
FACTORS = 8
THRESHOLD = 0.3
#: Text bytes turned into features at once, except that a text is never split.
_BYTES_AT_ONCE = 4 << 20

#: Words as runs without ASCII white space, so that signs attached to a word count as part of it.
_VISIBLE = word_table(bytes(b for b in range(128) if b not in b" \t\n\r\x0b\x0c"), fold_case=False)
_GROUPS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "space": b" \t", "line": b"\n",
    "symbol": b"#*$%&|<>{}[]=+~^_\\/@", "stop": b".?!", "comma": b",;:", "letter": bytes(range(97, 123)) + bytes(range(128, 256)),
}
_MEMBERS = np.array([[b in group for group in _GROUPS.values()] for b in range(256)], float)
#: Statistics: the shares of the groups above, word length, distinct words, words equal to the one before, text length, recorded length.
STATISTICS = len(_GROUPS) + 5
FEATURES = WORD_BUCKETS + STATISTICS * BANDS


def _statistics(data: np.ndarray, offsets: np.ndarray, hashes: np.ndarray, firsts: np.ndarray, recorded: np.ndarray) -> np.ndarray:
    """Structure statistics of each text, each between 0 and 1."""
    size, words = np.diff(offsets), np.diff(firsts)
    counts = np.stack([np.bincount(data[a:b], minlength=256) for a, b in zip(offsets[:-1], offsets[1:])])
    row = np.repeat(np.arange(len(words)), words)
    repeats = np.zeros(len(hashes), bool)
    repeats[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(firsts[:-1], firsts[1:])])
    some = np.maximum(words, 1)
    return np.column_stack([
        np.sqrt(counts @ _MEMBERS / np.maximum(size, 1)[:, None]),
        np.minimum(size / some / 20, 1), distinct / some, np.sqrt(np.bincount(row, repeats, len(words)) / some),
        np.minimum(np.log1p(size) / 16, 1), np.minimum(np.log1p(recorded) / 16, 1),
    ])


def features(texts: pa.Array, recorded: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, feature, value)`` of all texts: word counts scaled to length 1, and one band per statistic."""
    hashes, firsts = word_hashes(texts, _VISIBLE)
    data, offsets = text_bytes(texts)
    row = np.repeat(np.arange(len(texts)), np.diff(firsts))
    bucket = (hashes >> np.uint64(49)).astype(np.int64)
    keys, counts = np.unique(row * WORD_BUCKETS + bucket, return_counts=True)
    row, bucket, value = keys // WORD_BUCKETS, keys % WORD_BUCKETS, np.sqrt(counts)
    value = value / np.sqrt(np.bincount(row, value**2, len(texts)))[row]
    bands = np.minimum(_statistics(data, offsets, hashes, firsts, recorded) * BANDS, BANDS - 1).astype(np.int64)
    bands += WORD_BUCKETS + np.arange(STATISTICS) * BANDS
    rows = np.repeat(np.arange(len(texts)), STATISTICS)
    return (
        np.concatenate([row, rows]), np.concatenate([bucket, bands.ravel()]),
        np.concatenate([value, np.full(len(rows), STATISTICS**-0.5)]),
    )


@dataclass
class FactorisationMachine:
    """Weights and interaction vectors of all features."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def log_odds(self, row: np.ndarray, feature: np.ndarray, value: np.ndarray, rows: int) -> np.ndarray:
        total = self.bias + np.bincount(row, self.weights[feature] * value, rows)
        for vector in self.vectors:
            part = vector[feature] * value
            total += (np.bincount(row, part, rows) ** 2 - np.bincount(row, part**2, rows)) / 2
        return total


def fit(row: np.ndarray, feature: np.ndarray, value: np.ndarray, label: np.ndarray, passes: int = 12, rate: float = 0.1, decay: float = 1e-4) -> FactorisationMachine:
    """Fit by AdaGrad on the logistic loss over batches of texts; rows must ascend."""
    order = np.argsort(row, kind="stable")
    row, feature, value = row[order], feature[order], value[order]
    random, size = np.random.default_rng(0), 64
    model = FactorisationMachine(0.0, np.zeros(FEATURES), random.normal(0, 0.05, (FACTORS, FEATURES)))
    bias_sum, weight_sum, vector_sum = 1e-6, np.full(FEATURES, 1e-6), np.full((FACTORS, FEATURES), 1e-6)
    starts = np.searchsorted(row, np.arange(len(label) + 1))
    for _ in range(passes):
        shuffled = random.permutation(len(label))
        for at in range(0, len(label), size):
            batch = shuffled[at:at + size]
            counts = starts[batch + 1] - starts[batch]
            r = np.repeat(np.arange(len(batch)), counts)
            entries = np.arange(counts.sum()) + np.repeat(starts[batch] - np.cumsum(counts) + counts, counts)
            f, x = feature[entries], value[entries]
            error = 1 / (1 + np.exp(-np.clip(model.log_odds(r, f, x, len(batch)), -30, 30))) - label[batch]
            used, place = np.unique(f, return_inverse=True)
            slope = error[r] * x
            bias_sum += error.mean() ** 2
            model.bias -= rate * error.mean() / np.sqrt(bias_sum)
            for k in range(FACTORS):
                v = model.vectors[k]
                sums = np.bincount(r, v[f] * x, len(batch))
                change = np.bincount(place, slope * (sums[r] - v[f] * x), len(used)) / len(batch) + decay * v[used]
                vector_sum[k, used] += change**2
                v[used] -= rate * change / np.sqrt(vector_sum[k, used])
            change = np.bincount(place, slope, len(used)) / len(batch) + decay * model.weights[used]
            weight_sum[used] += change**2
            model.weights[used] -= rate * change / np.sqrt(weight_sum[used])
    return model


def _groups(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about the bytes processed at once."""
    _, offsets = text_bytes(texts)
    begin = 0
    while begin < len(texts):
        end = int(np.searchsorted(offsets, offsets[begin] + _BYTES_AT_ONCE, "right")) - 1
        end = min(max(end, begin + 1), len(texts))
        yield begin, end
        begin = end


def _recorded(column: pa.Array) -> np.ndarray:
    return np.maximum(column.fill_null(0).to_numpy(zero_copy_only=False), 0)


def _inputs(docs: DataFrame, text_col: str, length_col: str, *others: str) -> DataFrame:
    length = F.col(length_col).cast("bigint") if length_col in docs.columns else F.lit(None).cast("bigint")
    return docs.select(F.col(text_col).cast("string").alias("text"), length.alias("length"), *others)


def learn_quality(
    docs: DataFrame, labels: DataFrame, target: str = "quality", id_col: str = "doc_id", text_col: str = "text", length_col: str = "n_chars"
) -> FactorisationMachine:
    """Fit on a bounded sample of labelled documents; without both classes every text scores 0.5."""
    sample, shift = training_sample(docs, labels, target, id_col)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in _groups(batch.column(0)):
                part = batch.slice(begin, end - begin)
                row, feature, value = features(part.column(0), _recorded(part.column(1)))
                order = np.argsort(row, kind="stable")
                starts = np.searchsorted(row[order], np.arange(1, len(part)))
                pack = lambda x, kind: pa.array([p.tobytes() for p in np.split(x[order].astype(kind), starts)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(2), pack(feature, "i4"), pack(value, "f4")], ["label", "feature", "value"])

    rows = _inputs(sample, text_col, length_col, "label").mapInArrow(extract, "label int, feature binary, value binary").collect()
    label = np.array([r["label"] for r in rows], float)
    if len(set(label)) < 2:
        return FactorisationMachine(0.0, np.zeros(FEATURES), np.zeros((FACTORS, FEATURES)))
    found = [np.frombuffer(r["feature"], np.int32) for r in rows]
    row = np.repeat(np.arange(len(rows)), list(map(len, found)))
    model = fit(row, np.concatenate(found), np.concatenate([np.frombuffer(r["value"], np.float32) for r in rows]), label)
    model.bias += shift
    return model


def quality_scores(docs: DataFrame, model: FactorisationMachine, id_col: str = "doc_id", text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """``(id, quality)`` of every row, a probability; a null text counts as empty and an unknown length as 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in _groups(batch.column(0)):
                part = batch.slice(begin, end - begin)
                odds = shared.value.log_odds(*features(part.column(0), _recorded(part.column(1))), len(part))
                yield pa.RecordBatch.from_arrays([part.column(2), pa.array(1 / (1 + np.exp(-np.clip(odds, -700, 700))))], ["id", "quality"])

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return _inputs(docs, text_col, length_col, id_col).mapInArrow(score, f"id {kind}, quality double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality, learnt from four fifths of the labels and held out on the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = learn_quality(docs, labels.where(fold("doc_id", 5) != 0))
    return quality_scores(docs, model).select(
        F.col("id").alias("doc_id"), (fold("id", 5) == 0).alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= THRESHOLD).cast("int").alias("predicted"),
    )
