"""Fill-in-middle texts: a document's prefix, middle and suffix put into another order, and back.

Documents travel as pieces of bounded length, keyed by document and position
in the output.  One shuffle brings a document's pieces together, a secondary
sort puts them in order, and each task streams them into running digests, so
no text is ever held as a whole.  Sorting the same partitions by the original
order restores the documents without another shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitwise.llm.rows import map_rows

#: What stands before each part of a rearranged text.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
#: Place of each part in the original text.
ORIGINAL = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
PIECE_CHARS = 4096
PLAIN_FROM, SPM_BELOW = 90, 20


def choose(doc_id: object, text: str, seed: int = 1) -> tuple[str, int, int]:
    """Form of a document and where its prefix and its middle end, drawn from a hash of seed and id.

    A text that is empty or contains one of the marks stays ``plain``, and so
    does a tenth of the others; of the rest, a fifth starts with the suffix.
    """
    drawn = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    h = [int.from_bytes(drawn[i:i + 4], "big") for i in range(0, 16, 4)]
    if not text or h[2] % 100 >= PLAIN_FROM or any(mark in text for mark in ORIGINAL):
        return "plain", 0, 0
    start, end = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    return "spm" if h[3] % 100 < SPM_BELOW else "psm", start, end


def _pieces(text: str, form: str, start: int, end: int) -> Iterator[str]:
    """The rearranged text; every part begins a new piece, led by its mark."""
    bounds = {PREFIX: (0, start), MIDDLE: (start, end), SUFFIX: (end, len(text)), "": (0, len(text))}
    for mark in ORDERS.get(form, ("",)):
        low, high = bounds[mark]
        yield mark + text[low:min(low + PIECE_CHARS, high)]
        for at in range(low + PIECE_CHARS, high, PIECE_CHARS):
            yield text[at:min(at + PIECE_CHARS, high)]


def rearranged(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1) -> DataFrame:
    """Fill-in-middle texts as pieces ``(version, id, position, form, n, start, end, piece)``.

    Pieces joined by ``position`` give the output.  Documents are told apart by
    id and ``version``, a hash of the text, so rows that share an id, or have
    none, do not mix; rows equal in both repeat each piece.  A null text is
    empty.  Partitions hold whole documents, sorted.
    """
    kind = docs.select(F.col(id_col)).schema[0].dataType.simpleString()
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))

    def cut(rows: Iterator[tuple]) -> Iterator[tuple]:
        for version, doc_id, text in rows:
            form, start, end = choose(doc_id, text, seed)
            for position, piece in enumerate(_pieces(text, form, start, end)):
                yield version, doc_id, position, form, len(text), start, end, piece

    pieces = map_rows(
        docs.select(F.xxhash64(text).alias("version"), F.col(id_col).alias("id"), text.alias("text")), cut,
        f"version bigint, id {kind}, position bigint, form string, n bigint, start bigint, end bigint, piece string",
    )
    return pieces.repartition("version", "id").sortWithinPartitions("version", "id", "position")


def _documents(rows: Iterator[tuple]) -> Iterator[tuple[tuple, int, Iterator[tuple]]]:
    """Each document's key, how often its row is repeated, and its rows with every position once."""
    for key, own in groupby(rows, key=itemgetter(0, 1)):
        positions = groupby(own, key=itemgetter(2))
        _, same = next(positions)
        first, copies = next(same), 1 + sum(1 for _ in same)
        yield key, copies, chain([first], (next(same) for _, same in positions))


def restored(pieces: DataFrame) -> DataFrame:
    """Rearranged pieces back in the order of the original text, with a last row for each document.

    Only output and form are used: a piece that starts with a mark begins that
    part.  Rows are ``(version, id, part, position, copies, piece, ...)``; the last,
    of part 3, has no text but the digest of the rearranged text and its facts.
    """
    kind = pieces.schema["id"].dataType.simpleString()

    def reorder(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (version, doc_id), copies, own in _documents(rows):
            output, part = hashlib.sha256(), 0
            for _, _, position, form, n, start, end, piece in own:
                output.update(piece.encode())
                if form != "plain" and piece[:3] in ORIGINAL:
                    part, piece = ORIGINAL[piece[:3]], piece[3:]
                yield version, doc_id, part, position, copies, piece, None, None, None, None, None
            yield version, doc_id, 3, 0, copies, "", output.hexdigest(), form, n, start, end

    back = map_rows(
        pieces, reorder,
        f"version bigint, id {kind}, part int, position bigint, copies bigint, piece string, output_sha256 string, form string, n bigint, "
        "start bigint, end bigint",
    )
    return back.sortWithinPartitions("version", "id", "part", "position")


def digests(back: DataFrame) -> DataFrame:
    """Per document row, the facts of its rearrangement and the digests of the rearranged and the restored text."""
    kind = back.schema["id"].dataType.simpleString()

    def summarise(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (_, doc_id), own in groupby(rows, key=itemgetter(0, 1)):
            text = hashlib.sha256()
            for _, _, part, _, copies, piece, output, form, n, start, end in own:
                text.update(piece.encode())
            plain = form == "plain"
            row = doc_id, n, form, None if plain else start, None if plain else end - start, output, text.hexdigest()
            yield from [row] * copies

    return map_rows(
        back, summarise,
        f"id {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output_sha256 string, restored_sha256 string",
    )


def document_rearrangements(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut for fill-in-middle training, with digests that show that the original can be restored."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return digests(restored(rearranged(docs))).withColumnRenamed("id", "doc_id")
