"""Words of whole texts as 64-bit hashes, computed on the UTF-8 bytes of an Arrow column.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Texts are handled in slices of about ``SLICE_BYTES``,
so memory does not follow the size of an Arrow batch; a text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of unsigned 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _factors(n: int) -> np.ndarray:
    return mixed(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


_FACTORS = _factors(4096)


@dataclass
class Slice:
    """Some consecutive texts of a column: their bytes and words."""

    first: int  # position of the first text in the column
    data: np.ndarray  # bytes of all texts
    offsets: np.ndarray  # len(texts) + 1 positions in data
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    bounds: np.ndarray  # len(texts) + 1 positions in starts
    hashes: np.ndarray  # one unsigned 64-bit integer for each word

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_slices(column: pa.Array, lower: bool = True, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """The texts of ``column`` in order, in slices; a null counts as an empty text.

    With ``lower``, words that differ only in the case of A to Z hash alike.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    a = 0
    while a < n:
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + size, "right")) - 1)
        own = offsets[a : b + 1] - offsets[a]
        yield _sliced(a, data[offsets[a] : offsets[b]], own, lower)
        a = b


def _sliced(first: int, data: np.ndarray, offsets: np.ndarray, lower: bool) -> Slice:
    word = ~_SPACE[data]
    before = np.zeros(len(data), bool)
    before[1:] = word[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    before[cuts] = False
    starts = np.flatnonzero(word & ~before)
    after = np.zeros(len(data), bool)
    after[:-1] = word[1:]
    after[cuts[cuts > 0] - 1] = False
    ends = np.flatnonzero(word & ~after) + 1
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return Slice(first, data, offsets, starts, ends, bounds, np.zeros(0, np.uint64))
    lengths = ends - starts
    factors = _FACTORS if lengths.max() <= len(_FACTORS) else _factors(int(lengths.max()))
    # Bytes of words only, one after the other, each with its place in its word.
    begins = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    place = np.arange(int(lengths.sum())) - np.repeat(begins, lengths)
    letters = data[word]
    letters = (_LOWER[letters] if lower else letters).astype(np.uint64) + np.uint64(1)
    hashes = mixed(np.add.reduceat(letters * factors[place], begins))
    return Slice(first, data, offsets, starts, ends, bounds, hashes)


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for every run of ``n`` consecutive words, by its first word."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    last = len(hashes) - n + 1
    out = np.full(last, np.uint64(n))
    for k in range(n):
        out = mixed(out + hashes[k : k + last])
    return out


def shingles(hashes: np.ndarray, n: int) -> np.ndarray:
    """The distinct ``n``-word windows of one text in ascending order.

    A text with fewer words, but at least one, has its whole sequence as its only window.
    """
    return np.unique(windows(hashes, min(n, max(1, len(hashes)))))
