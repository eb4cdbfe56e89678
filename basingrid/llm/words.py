"""Hashes of words and word shingles, computed on whole Arrow text columns at once.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage
return, with A-Z lower-cased. All of them are ASCII, so the UTF-8 bytes can be split directly.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
SEGMENT_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 64-bit integers that spreads their bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * BASE)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
_PLACE_FACTOR = mix(np.arange(301, 301 + SHINGLE_WORDS, dtype=np.uint64) * BASE) | np.uint64(1)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset of each text in them; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    ones = np.ones(length, dtype=np.uint64)
    up, down = ones * BASE, ones * BASE_INVERSE
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _segments(data: np.ndarray):
    """Cut points that leave every word whole and segments of about SEGMENT_BYTES."""
    start = 0
    while start < len(data):
        end = start + SEGMENT_BYTES
        while end < len(data):
            spaces = np.flatnonzero(_IS_SPACE[data[end:end + SEGMENT_BYTES]])
            if len(spaces):
                end += int(spaces[0])
                break
            end += SEGMENT_BYTES
        yield start, min(end, len(data))
        start = end


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of a text column, in order, and the offset of each text's first word."""
    data, offsets = text_bytes(column)
    hashes, places = [np.empty(0, dtype=np.uint64)], [np.empty(0, dtype=np.int64)]
    for start, end in _segments(data):
        part = data[start:end]
        word = ~_IS_SPACE[part]
        first, last = word.copy(), word.copy()
        first[1:] &= ~word[:-1]
        last[:-1] &= ~word[1:]
        cuts = offsets[(offsets > start) & (offsets < end)] - start
        first[cuts] = word[cuts]
        last[cuts - 1] = word[cuts - 1]
        first, last = np.flatnonzero(first), np.flatnonzero(last)
        size = 1 << max(20, int(len(part)).bit_length())
        up, down = _powers(size)
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUE[part] * up[:len(part)], out=sums[1:])
        hashes.append(mix((sums[last + 1] - sums[first]) * down[first]))
        places.append(first + start)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets)


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, joined, and the offset of each text's set.

    A text with fewer than five words has one shingle, its whole sequence; one without words has none.
    """
    words, offsets = word_hashes(column)
    rolled = np.zeros(len(words), dtype=np.uint64)
    for place, factor in enumerate(_PLACE_FACTOR):
        rolled[:max(len(words) - place, 0)] += words[place:] * factor
    sets = []
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        count = end - start
        if count >= SHINGLE_WORDS:
            sets.append(np.unique(mix(rolled[start:end - SHINGLE_WORDS + 1])))
        elif count:
            whole = np.uint64(count) + (words[start:end] * _PLACE_FACTOR[:count]).sum(dtype=np.uint64)
            sets.append(mix(np.array([whole], dtype=np.uint64)))
        else:
            sets.append(rolled[:0])
    sizes = np.array([len(x) for x in sets], dtype=np.int64)
    joined = np.concatenate(sets) if sets else rolled[:0]
    return joined, np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def slices(texts: pa.Array, most_bytes: int = 4 << 20, most_rows: int = 2000):
    """Offset and length of runs of rows that hold about ``most_bytes`` of text, so that working memory stays bounded."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, min(start + most_rows, int(np.searchsorted(sizes, before + most_bytes, side="right"))))
        yield start, end - start
        start = end
