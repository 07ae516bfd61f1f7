"""Word hashes of whole Arrow text columns, computed with numpy.

A word is a maximal run of bytes marked in a 256-entry table.  Texts are
UTF-8, so tables that mark every byte from 0x80 up treat each non-ASCII
character as part of a word.  Work proceeds in pieces of about a megabyte;
a longer text is cut between words, so memory stays proportional to the
number of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
# Any odd multiplier has an inverse modulo 2^64; this one is the 64-bit golden-ratio constant.
MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(MULTIPLIER, -1, 1 << 64)


def word_table(letters: bytes, fold_case: bool = True, high_bytes: bool = True) -> np.ndarray:
    """Code of every byte value: 0 separates words, equal codes count as the same letter."""
    table = np.zeros(256, np.uint64)
    for b in letters:
        table[b] = b + 1
    if high_bytes:
        table[0x80:] = np.arange(0x81, 0x101, dtype=np.uint64)
    if fold_case:
        table[ord("A"):ord("Z") + 1] = table[ord("a"):ord("z") + 1]
    return table


#: Letters a-z without case, digits and everything beyond ASCII.
ALPHANUMERIC = word_table(b"abcdefghijklmnopqrstuvwxyz0123456789")


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset of every row's start and end; null is empty."""
    column = column.cast(pa.string()) if pa.types.is_null(column.type) else column
    column = column.fill_null("") if column.null_count else column
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    if offsets is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


class _Powers:
    """Powers of the multiplier and of its inverse, extended on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.zeros(0, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = (
                np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, base, np.uint64)]))
                for base in (MULTIPLIER, _INVERSE)
            )
        return self.up[:n], self.down[:n]


_powers = _Powers()


def _cut(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray, at: int) -> int:
    """Where the piece starting at ``at`` ends: at a row's end if one is near, else between two words."""
    end, limit = int(offsets[-1]), at + PIECE_BYTES
    if limit >= end:
        return end
    row_end = int(offsets[np.searchsorted(offsets, limit, "right") - 1])
    if row_end > at:
        return row_end
    gaps = np.flatnonzero(~is_word[data[at:limit]])
    if len(gaps) and gaps[-1]:
        return at + int(gaps[-1])
    stop = int(offsets[np.searchsorted(offsets, at, "right")])
    gaps = np.flatnonzero(~is_word[data[limit:stop]])
    return limit + int(gaps[0]) if len(gaps) else stop


def word_hashes(column: pa.Array, table: np.ndarray = ALPHANUMERIC, least_bytes: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of every row, in order, and the index of each row's first word (one more than rows).

    Words of fewer than ``least_bytes`` are left out.

    The hash is a polynomial in the word's letters modulo 2^64: equal words
    have equal hashes, and different words collide with a chance of about 2^-60.
    """
    data, offsets = text_bytes(column)
    is_word = table != 0
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = _cut(data, offsets, is_word, at)
        raw = data[at:end]
        inside = is_word[raw]
        before = np.concatenate([[False], inside[:-1]])
        edges = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, end)] - at
        before[edges] = False
        first = np.flatnonzero(inside & ~before)
        if len(first):
            after = np.concatenate([inside[1:], [False]])
            after[edges[edges > 0] - 1] = False
            last = np.flatnonzero(inside & ~after)
            long = last - first >= least_bytes - 1
            up, down = _powers(len(raw))
            total = np.cumsum(table[raw] * up, dtype=np.uint64)
            sums = total[last]
            sums[first > 0] -= total[first[first > 0] - 1]
            hashes.append((sums * down[first])[long])
            starts.append(first[long] + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)



def mixed(hashes: np.ndarray) -> np.ndarray:
    """Hashes scattered over all 64 bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


#: Runs of anything but ASCII white space, A-Z folded to lower case.
SPACED = word_table(bytes(set(range(0x80)) - set(b" \t\n\v\f\r")))


def bounded(batch: pa.RecordBatch, column: int, most_bytes: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """The batch in slices whose texts have at most ``most_bytes``, or that hold a single row."""
    offsets, at = text_bytes(batch.column(column))[1], 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, "right")) - 1)
        yield batch.slice(at, min(end, batch.num_rows) - at)
        at = end
