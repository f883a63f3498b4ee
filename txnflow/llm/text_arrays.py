"""Whole batches of texts as numpy arrays: words, lines and their hashes.

A Spark task reads texts as Arrow batches.  ``TextBatch`` finds the words and
lines of a whole batch at once on the UTF-8 bytes, so no operator loops over
words in Python.  A word is a run of bytes other than ASCII white space
(space and 0x09-0x0D); null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True

# Text bytes handled at once; keeps the arrays of a task within some 150 MB.
SLICE_BYTES = 1 << 21

_rng = np.random.default_rng(20240607)
_BYTE_CODE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_CODE_LOWER = _BYTE_CODE.copy()
_BYTE_CODE_LOWER[65:91] = _BYTE_CODE[97:123]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            factors = np.full(n, base, dtype=np.uint64)
            factors[0] = 1
            _powers[i] = np.multiply.accumulate(factors)
    return _powers[0][:n], _powers[1][:n]


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into row ranges of about ``max_bytes`` of text; one long text stays whole."""
    if batch.num_rows == 0:
        return
    ends = np.cumsum(text_lengths(batch.column(column)))
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_lengths(texts: pa.Array) -> np.ndarray:
    """UTF-8 byte length of each text; 0 for null."""
    import pyarrow.compute as pc

    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)


class TextBatch:
    """Texts of a batch as one byte array, with lazily found words and lines."""

    def __init__(self, texts: pa.Array):
        import pyarrow.compute as pc

        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        self.texts = texts
        self.rows = len(texts)
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + self.rows + 1] if self.rows else np.zeros(1, np.int64)
        whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        self.data = whole[bounds[0]:bounds[-1]]
        self.offsets = bounds - bounds[0]

    def take(self, keep: np.ndarray) -> TextBatch:
        """The batch of the texts whose flag in ``keep`` is set."""
        return TextBatch(self.texts.filter(pa.array(keep)))

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Count set byte flags in each text."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    @cached_property
    def white(self) -> np.ndarray:
        return WHITE[self.data]

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start byte, end byte and text number of every word, in order."""
        n = len(self.data)
        if n == 0:
            none = np.zeros(0, np.int64)
            return none, none, none
        white = self.white
        before, after = np.empty(n, bool), np.empty(n, bool)
        before[0], before[1:] = True, white[:-1]
        after[-1], after[:-1] = True, white[1:]
        filled = self.offsets[:-1] < self.offsets[1:]
        before[self.offsets[:-1][filled]] = True
        after[self.offsets[1:][filled] - 1] = True
        starts = np.flatnonzero(~white & before)
        ends = np.flatnonzero(~white & after) + 1
        return starts, ends, np.searchsorted(self.offsets, starts, side="right") - 1

    @cached_property
    def word_counts(self) -> np.ndarray:
        return np.bincount(self.words[2], minlength=self.rows).astype(np.int64)

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """64-bit hash of each byte range, the same wherever the bytes stand; ``lower`` folds A-Z."""
        codes = (_BYTE_CODE_LOWER if lower else _BYTE_CODE)[self.data]
        power, inverse = _powers_up_to(len(self.data) + 1)
        total = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(codes * power[:-1], out=total[1:])
        value = (total[ends] - total[starts]) * inverse[starts]
        return mix(value ^ (ends - starts).astype(np.uint64))

    def word_hashes(self, lower: bool = False) -> np.ndarray:
        return self.hashes(self.words[0], self.words[1], lower)

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start byte, end byte and text number of every line; an empty text has one empty line."""
        breaks = np.flatnonzero(self.data == 10)
        text_of_break = np.searchsorted(self.offsets, breaks, side="right") - 1
        starts = np.concatenate([self.offsets[:-1], breaks + 1])
        ends = np.concatenate([breaks, self.offsets[1:]])
        texts = np.concatenate([np.arange(self.rows), text_of_break])
        order = np.lexsort((starts, texts))
        end_order = np.lexsort((ends, np.concatenate([text_of_break, np.arange(self.rows)])))
        return starts[order], ends[end_order], texts[order]


def windows(hashes: np.ndarray, texts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within one text, and the index of its first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    value = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        value = (value + hashes[i:n + i]) * np.uint64(_BASE)
        value ^= value >> np.uint64(29)
    first = np.flatnonzero(texts[:n] == texts[size - 1:])
    return mix(value[first]), first
