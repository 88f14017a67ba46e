"""Word shingles of whole texts as sets of 64-bit hashes, computed on Arrow buffers.

Words are runs of characters other than space, tab, line feed, vertical tab, form feed
and carriage return, with A-Z in lower case. A text's shingles are its runs of ``width``
neighbouring words; a shorter text has its whole word sequence as its only shingle, and a
text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text turned into shingles at once: bounds the working memory of a task.
CHUNK_BYTES = 2 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


_LETTER = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_LETTER[65:91] = _LETTER[97:123]
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_POWERS = np.cumprod(np.full(1 << 12, _ODD, dtype=np.uint64)) | np.uint64(1)


def _powers(n: int) -> np.ndarray:
    global _POWERS
    if n > len(_POWERS):
        _POWERS = np.cumprod(np.full(1 << int(n - 1).bit_length(), _ODD, dtype=np.uint64)) | np.uint64(1)
    return _POWERS


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column's UTF-8 bytes and its row offsets into them; null rows are empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[ends[0] : ends[-1]], ends - ends[0]


def word_hashes(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word in ``data`` and where it starts; no word crosses a border."""
    letters = ~_SPACE[data]
    begins = letters & np.concatenate(([True], ~letters[:-1]))[: len(letters)]
    borders = borders[borders < len(data)]
    begins[borders] = letters[borders]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    first = np.cumsum(letters)[starts] - 1
    lengths = np.diff(np.append(first, np.count_nonzero(letters)))
    at = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    values = _LETTER[data[letters]] * _powers(int(lengths.max()))[at]
    return mix(np.add.reduceat(values, first) + lengths.astype(np.uint64)), starts


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each row, in row order."""
    data, ends = text_buffer(column)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(ends, ends[row] + CHUNK_BYTES, "right")) - 1)
        borders = ends[row : last + 1] - ends[row]
        words, starts = word_hashes(data[ends[row] : ends[last]], borders)
        cuts = np.searchsorted(starts, borders)
        runs = words[: max(0, len(words) - width + 1)].copy()
        for k in range(1, width):
            runs = runs * _ODD + words[k : k + len(runs)]
        runs = mix(runs)
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            if b - a >= width:
                one = np.sort(runs[a : b - width + 1])
                yield one[np.concatenate(([True], one[1:] != one[:-1]))]
            elif b > a:
                short = np.array([b - a], np.uint64)
                for k in range(a, b):
                    short = mix(short * _ODD + words[k : k + 1])
                yield short
            else:
                yield np.zeros(0, np.uint64)
        row = last
