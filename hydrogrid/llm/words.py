"""Hashed words and word n-grams of Arrow text columns, computed on whole batches with numpy.

A word is a run of characters other than ASCII white space (U+0009-U+000D, U+0020).
Words are hashed to 64 bits, so that any two tasks, runs or machines give equal
words equal numbers.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

#: Texts are worked on in runs of rows of about this many bytes, so that memory stays flat.
SLICE_BYTES = 1 << 21
#: The same for work that holds many times the bytes of its texts, such as hashes of all their words.
SMALL_SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_POWERS = np.ones(1, np.uint64)
_INVERSES = np.ones(1, np.uint64)
_SYMBOL = np.array([chr(b) in string.punctuation for b in range(256)], np.uint8)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit moves every output bit."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    global _POWERS, _INVERSES
    if len(_POWERS) < count:
        size = 1 << (count - 1).bit_length()
        factors = np.full((2, size), _BASE, np.uint64)
        factors[1] = pow(_BASE, -1, 1 << 64)
        factors[:, 0] = 1
        _POWERS, _INVERSES = np.cumprod(factors, axis=1, dtype=np.uint64)
    return _POWERS, _INVERSES


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, UTF-8 bytes, row offsets into them) for runs of rows of about ``size`` bytes; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        yield start, data[offsets[start]:offsets[end]], offsets[start:end + 1] - offsets[start]
        start = end


def word_spans(data: np.ndarray, offsets: np.ndarray, symbols: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word in order, and the offsets of each row's words among them.

    With ``symbols``, runs of ASCII punctuation are words of their own.
    """
    kinds = np.zeros(len(data) + 2, np.uint8)
    kinds[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    if symbols:
        kinds[1:-1] += _SYMBOL[data]
    changes = kinds[1:] != kinds[:-1]
    changes[offsets] = True  # a row's ends bound its words even without white space between rows
    starts = changes[:-1] & (kinds[1:-1] > 0)
    ends = changes[1:] & (kinds[1:-1] > 0)
    first, stop = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return first, stop, np.searchsorted(first, offsets)


def span_hasher(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function from first bytes and ends of spans of ``data`` to hashes of their bytes."""
    powers, inverses = _powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:len(data)], out=total[1:])
    return lambda first, stop: mix((total[stop] - total[first]) * inverses[first])


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the offsets of each row's words among them."""
    first, stop, at = word_spans(data, offsets)
    return span_hasher(data)(first, stop), at


def hashed_ngrams(words: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words within a row; a row of fewer words has one run of them all."""
    counts = np.diff(offsets)
    sizes = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    out = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=out[1:])
    first = np.repeat(offsets[:-1] - out[:-1], sizes) + np.arange(out[-1])
    stop = np.repeat(offsets[1:], sizes)
    grams = np.zeros(len(first), np.uint64)
    for k in range(n):
        at = first + k
        there = at < stop
        word = words[np.minimum(at, max(len(words) - 1, 0))] if len(words) else grams
        grams = grams * np.uint64(0x2545F4914F6CDD1D) + np.where(there, word | np.uint64(1), np.uint64(0))
    return mix(grams), out
