"""Words and lines of a batch of texts as numpy arrays.

Tasks receive texts as Arrow batches.  These helpers find every word and line
of a batch, and a 64-bit hash of each, with array operations on the UTF-8
bytes, so that no Python code runs per word.  Offsets are byte offsets into
the chunk; equal byte strings always hash alike, and different ones collide
with a probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_rng = np.random.default_rng(20260301)
_BYTE_CODE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED_CODE = _BYTE_CODE.copy()
_FOLDED_CODE[65:91] = _BYTE_CODE[97:123]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_IN_WORD = np.ones(256, bool)
_IN_WORD[[32, *range(9, 14)]] = False
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = values ^ (values >> np.uint64(33))
    values *= np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _power(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1) modulo 2**64; the table grows by doubling."""
    table = _powers[base]
    while len(table) < n:
        table = np.concatenate([table, table * np.uint64(pow(base, len(table), 1 << 64))])
        _powers[base] = table
    return table[:n]


class SequenceHash:
    """Hashes of any slices of one sequence of 64-bit codes, from a running sum."""

    def __init__(self, codes: np.ndarray):
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * _power(_BASE, len(codes)), out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        shift = _power(_INVERSE, len(self.sums))
        value = (self.sums[ends] - self.sums[starts]) * shift[starts]
        return mixed(value + (ends - starts).astype(np.uint64))


def totals(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of flags between consecutive offsets."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


@dataclass
class Texts:
    """Some whole texts side by side: text i is data[offsets[i]:offsets[i + 1]]."""

    rows: slice
    data: np.ndarray
    offsets: np.ndarray

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of true bytes; a run never crosses texts."""
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        filled = self.offsets[1:] > self.offsets[:-1]
        heads, tails = self.offsets[:-1][filled], self.offsets[1:][filled] - 1
        first[heads] = inside[heads]
        last[tails] = inside[tails]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    def words(self, fold_case: bool, inside: np.ndarray = _IN_WORD) -> Words:
        """Runs of the bytes marked in ``inside``: all but space and the controls 9 to 13."""
        starts, ends = self.spans(inside[self.data])
        codes = (_FOLDED_CODE if fold_case else _BYTE_CODE)[self.data]
        return Words(starts, ends, SequenceHash(codes).of(starts, ends), np.searchsorted(starts, self.offsets))

    def word_characters(self) -> np.ndarray:
        """Code points inside words, per text."""
        return totals(_IN_WORD[self.data] & ((self.data & 0xC0) != 0x80), self.offsets)

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the non-empty pieces between line feeds."""
        return self.spans(self.data != 10)

    def byte_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return SequenceHash(_BYTE_CODE[self.data]).of(starts, ends)


@dataclass
class Words:
    """Words in text order; those of text i are bounds[i] to bounds[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def texts(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words inside one text."""
        n = np.diff(self.bounds)
        counts = np.maximum(n - size + 1, 0)
        firsts = np.repeat(self.bounds[:-1] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return firsts, SequenceHash(self.hashes).of(firsts, firsts + size)


def chunks(column: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Whole texts in groups of about ``chunk_bytes``; a null is an empty text."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    array = pc.fill_null(array, "").cast(pa.large_string())
    if not len(array):
        return
    offsets = np.frombuffer(array.buffers()[1], np.int64)[array.offset : array.offset + len(array) + 1]
    data = np.frombuffer(array.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(array):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + chunk_bytes, "right")) - 1)
        yield Texts(slice(at, to), data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def batches(parts: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Each chunk of texts with the rows that it comes from."""
    for batch in parts:
        for texts in chunks(batch.column(column)):
            yield batch.slice(texts.rows.start, texts.rows.stop - texts.rows.start), texts
