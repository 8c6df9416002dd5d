"""Word hashes and shingle sets of whole texts, vectorised over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SEPARATORS = np.array([0x20, *range(0x09, 0x0E)])
_SLICE_BYTES = 4 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def _byte_values(fold_case: bool) -> np.ndarray:
    values = mixed(np.arange(1, 257, dtype=np.uint64) * _STEP)
    if fold_case:
        values[65:91] = values[97:123]
    values[SEPARATORS] = 0
    return values


def text_slices(texts: pa.Array, size: int = _SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``size`` bytes: first row, UTF-8 bytes, row offsets.

    Null texts are empty. A text longer than a slice forms its own.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word and the number of the text it stands in.

    A word is a longest run of bytes other than space, tab and line ends.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    values = _byte_values(fold_case)[data]
    inside = values != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    powers = np.full(int(place.max()) + 1, np.uint64(0xD1342543DE82EF95))
    powers[0] = 1
    values = values[starts[0] :] * np.multiply.accumulate(powers)[place]
    hashes = mixed(np.add.reduceat(values, starts - starts[0]))
    return hashes, np.searchsorted(offsets, starts, side="right") - 1


def shingle_sets(texts: pa.Array, width: int, fold_case: bool = True) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text, in row order.

    A text with fewer than ``width`` words has its whole word sequence as its
    only shingle; one without words has none.
    """
    for _, data, offsets in text_slices(texts):
        words, owner = word_hashes(data, offsets, fold_case)
        ends = np.searchsorted(owner, np.arange(len(offsets)))
        rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for i in range(width):
            rolled = rolled * _STEP + words[i : i + len(rolled)]
        rolled = mixed(rolled)
        for start, end in zip(ends[:-1], ends[1:], strict=True):
            if end - start >= width:
                yield np.unique(rolled[start : end - width + 1])
            else:
                h = np.zeros(1, np.uint64)
                for w in words[start:end]:
                    h = h * _STEP + w
                yield mixed(h + np.uint64(end - start)) if end > start else h[:0]
