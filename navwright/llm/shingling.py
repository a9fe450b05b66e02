"""Word shingles of whole texts as sets of 64-bit hashes, computed over Arrow buffers with numpy.

A word is a maximal run of bytes other than space and 0x09-0x0D, with A-Z
lower-cased. A text's set holds its distinct runs of ``width`` words; a
shorter text has its whole word sequence as its only shingle, and a text
without words, or a null, has the empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in slices of about this many bytes, which bounds a task's memory; longer texts go alone.
SLICE_BYTES = 1 << 19

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
SEPARATORS = np.zeros(256, bool)
SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[SEPARATORS] = 0
    return values


_BYTE_VALUES = _byte_values()


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the multiplier and of its inverse, grown to the longest slice seen."""

    up = _powers(_MULTIPLIER, 1 << 10)
    down = _powers(_INVERSE, 1 << 10)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(_MULTIPLIER, n), _powers(_INVERSE, n)
        return cls.up[:n], cls.down


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and for each text the number of words before it (one more entry than texts)."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    separator = SEPARATORS[data]
    begins = ~separator
    begins[1:] &= separator[:-1]
    first = bounds[:-1][bounds[:-1] < len(data)]
    begins[first] = ~separator[first]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    up, down = _Powers.to(len(data))
    sums = np.add.reduceat(_BYTE_VALUES[data] * up, starts)
    return mix(sums * down[starts]), np.searchsorted(starts, bounds)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word runs of every text, with the offsets of each text's runs; repeats are kept."""
    n_words = np.diff(offsets)
    counts = np.where(n_words >= width, n_words - width + 1, np.minimum(n_words, 1))
    out_offsets = np.concatenate([[0], np.cumsum(counts)])
    if not out_offsets[-1]:
        return np.empty(0, np.uint64), out_offsets
    runs = np.zeros(len(words), np.uint64)
    for j in range(width):
        runs[: len(words) - j] += words[j:] * np.uint64(pow(_MULTIPLIER, 2 * j + 3, 1 << 64))
    at = np.arange(out_offsets[-1]) + np.repeat(offsets[:-1] - out_offsets[:-1], counts)
    hashes = runs[at]
    for i in np.flatnonzero((n_words > 0) & (n_words < width)):
        h = int(n_words[i])
        for w in words[offsets[i]:offsets[i + 1]]:
            h = (h * _MULTIPLIER + int(w)) % (1 << 64)
        hashes[out_offsets[i]] = h
    return mix(hashes), out_offsets


def slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, bounds of each text in them) over a string column, nulls as empty texts."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offset_buffer, data_buffer = texts.buffers()
    bounds = np.frombuffer(offset_buffer, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None and data_buffer.size else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + SLICE_BYTES, side="right")) - 1)
        end = min(end, len(texts))
        yield row, end, data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
        row = end


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, _, data, bounds in slices(texts):
        hashes, offsets = shingle_hashes(*word_hashes(data, bounds), width)
        for a, b in zip(offsets[:-1], offsets[1:]):
            yield np.unique(hashes[a:b])
