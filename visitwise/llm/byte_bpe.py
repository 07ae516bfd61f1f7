"""Byte-level BPE encoding and decoding of whole texts with tiktoken.

The vocabulary is a local file of ranks.  Long texts are encoded in parts, cut
where white space follows a visible character: no match of the split pattern
crosses such a place, so the ids equal those of the text encoded at once.
Decoding joins the tokens' raw bytes, which restores every text exactly, also
where a token ends inside a character.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How texts split before merging: contractions, then runs of letters, digits, other signs and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PART_CHARACTERS = 1 << 16
_SAFE_CUT = re.compile(r"(?<=\S)(?=[ \n\r\t])")
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


@lru_cache(maxsize=4)
def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's contents: lines of a base64 token and its rank."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def parts(text: str, size: int = PART_CHARACTERS) -> Iterator[str]:
    """The text in order, in parts of about ``size`` characters that are encoded alike on their own."""
    at = 0
    while len(text) - at > size:
        cut = _SAFE_CUT.search(text, at + size)
        if cut is None:
            break
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


def encode(encoding: tiktoken.Encoding, text: str, size: int = PART_CHARACTERS) -> Iterator[list[int]]:
    """Token ids of the text, part by part; strings of special tokens are ordinary text."""
    for part in parts(text, size):
        yield encoding.encode_ordinary(part)


def decode(encoding: tiktoken.Encoding, ids: list[int]) -> bytes:
    return encoding.decode_bytes(ids)


def encode_column(docs: DataFrame, ranks: bytes, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of a text column; a null or empty text has no tokens.

    An existing column named ``ids_col`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("array<int>")
    def ids(texts):
        encoding = load_encoding(shared.value)
        return texts.fillna("").map(lambda t: np.concatenate([np.array(p, np.int32) for p in encode(encoding, t)]))

    return docs.withColumn(ids_col, ids(F.col(text_col).cast("string")))


def decode_column(docs: DataFrame, ranks: bytes, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """``docs`` with the raw bytes that a column of token ids stands for; null ids give null."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def raw(ids):
        encoding = load_encoding(shared.value)
        return ids.map(lambda x: None if x is None else decode(encoding, x.tolist()))

    return docs.withColumn(bytes_col, raw(ids_col))


def round_trip(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Digests of every text's ids and of the bytes they decode to: ``(id, n_tokens, ids_sha256, decoded_sha256)``.

    Ids are written in decimal and joined by commas.  Parts are encoded,
    decoded and digested one after another, so memory does not grow with a text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    kind = docs.select(id_col).schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(shared.value)
        decimal = [b"%d," % n for n in range(encoding.n_vocab)]
        for batch in batches:
            rows = []
            for text in batch.column(1):
                n, written, decoded = 0, hashlib.sha256(), hashlib.sha256()
                held = b""
                for ids in encode(encoding, text.as_py() or ""):
                    n += len(ids)
                    held += b"".join([decimal[i] for i in ids])
                    written.update(held[:-1])
                    held = held[-1:]
                    decoded.update(decode(encoding, ids))
                rows.append((n, written.hexdigest(), decoded.hexdigest()))
            n, written, decoded = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(written, pa.string()), pa.array(decoded, pa.string())],
                ["id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    schema = f"id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(run, schema)


def read_ranks(folder: str | None = None) -> bytes:
    """The multilingual rank file of a tokenizer folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def token_round_trip(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Token count and digests of every document encoded and decoded again, to prove that no text is altered."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return round_trip(docs, read_ranks(tokenizer_folder)).withColumnRenamed("id", "doc_id")
