"""Words of many texts at once, as numpy arrays over Arrow string buffers.

Texts reach Python tasks in Arrow batches.  The helpers here find words, hash
them and count them without making a Python object per word.  Batches are cut
into slices of about ``SLICE_BYTES`` of text, so memory in a task follows the
longest single text and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

# White space that separates words: space and the control characters 9 to 13.
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit integers (the splitmix64 finaliser)."""
    x = values + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) & 0xFFFFFFFFFFFFFFFF)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int, cache: dict[int, np.ndarray]) -> np.ndarray:
    have = cache.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 2 * SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        have = cache[base] = np.multiply.accumulate(steps)
    return have[:n]


_POWERS: dict[int, np.ndarray] = {}


def string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offset of each text (one more than texts).

    A null counts as an empty text.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or at[0] == at[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def sliced(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of about ``SLICE_BYTES`` of text, one row at least."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes.astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


class Words:
    """The words of a column of texts, in order.

    ``start`` and ``end`` are byte offsets into ``data``; ``first`` gives the
    index of each text's first word (one entry more than there are texts);
    ``hashes`` holds a 64-bit hash per word.  With ``lower``, A-Z count as a-z.
    """

    def __init__(self, column: pa.Array, lower: bool = False):
        raw, self.text_at = string_buffers(column)
        self.data = _LOWER[raw] if lower else raw
        n = len(raw)
        space = _IS_SPACE[raw]
        opens = np.ones(n + 1, bool)  # a word may open where a space or another text ends
        opens[1:] = np.append(space[:-1], True) if n else True
        if n:
            inner = self.text_at[(self.text_at > 0) & (self.text_at < n)]
            opens[inner] = True
            closes = np.append(space[1:], True)
            closes[inner - 1] = True
            self.start = np.flatnonzero(opens[:n] & ~space)
            self.end = np.flatnonzero(closes & ~space) + 1
        else:
            self.start = self.end = np.zeros(0, np.int64)
        self.first = np.searchsorted(self.start, self.text_at)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.start, self.end)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span ``data[start:end]``, from one running sum."""
    if not len(start):
        return np.zeros(0, np.uint64)
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, n, _POWERS), out=sums[1:])
    spans = (sums[end] - sums[start]) * _powers(_BASE_INVERSE, n, _POWERS)[start]
    return mix(spans + mix((end - start).astype(np.uint64), 7))


def window_hashes(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and the first of each text.

    A text with fewer words, but not none, gives one hash of its whole
    sequence, so every text with words has at least one.
    """
    counts = np.diff(first)
    short = np.flatnonzero((counts > 0) & (counts < size))
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_first = np.concatenate([[0], np.cumsum(made)])
    out = np.zeros(out_first[-1], np.uint64)
    text = np.repeat(np.arange(len(counts)), made)
    at = first[text] + np.arange(len(out)) - out_first[text]
    full = counts[text] >= size
    base, run = at[full], np.zeros(int(full.sum()), np.uint64)
    for k in range(size):
        run = run * np.uint64(_BASE) + hashes[base + k]
    out[full] = mix(run, size)
    for i in short:
        run = 0
        for h in hashes[first[i] : first[i + 1]].tolist():
            run = (run * _BASE + h) & 0xFFFFFFFFFFFFFFFF
        out[out_first[i]] = mix(np.array([run], np.uint64), int(counts[i]))[0]
    return out, out_first


def to_signed(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit hashes as Spark's bigint."""
    return values.view(np.int64)
