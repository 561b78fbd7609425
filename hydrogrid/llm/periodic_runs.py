"""Periodic runs of words in texts: where a text repeats itself several times in a row.

A run is a stretch of words with a smallest period q (words q apart are equal) that spans several
periods and that no neighbouring word extends. Runs are found on a grid: words p apart that belong
to a run of period p stay equal for so long that the stretch holds a multiple of a step in
proportion to p, so one comparison a step and period is enough, n log n in all.

A comparison asks how far the text goes on alike from two places. Only suffixes at places of a
difference cover are sorted. Any two places reach sorted ones within a few words, which are
compared one by one; a range minimum over the common prefixes of neighbouring suffixes, from a
sparse table, gives the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrogrid.llm.words import text_slices, word_spans

#: Any difference modulo 13 is one of two members of the cover.
_MODULUS, _COVER = 13, np.array([0, 1, 3, 9])
_PLACE = np.full(_MODULUS, -1)
_PLACE[_COVER] = np.arange(len(_COVER))
#: Steps from places with two residues to the next two in the cover.
_SHIFT = np.array([[next(k for k in range(_MODULUS) if _PLACE[(a + k) % _MODULUS] >= 0 and _PLACE[(b + k) % _MODULUS] >= 0)
                    for b in range(_MODULUS)] for a in range(_MODULUS)])
#: Comparisons made at once.
_QUERIES = 1 << 20

_RUNS = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])


class CommonExtensions:
    """How far a sequence of numbers goes on alike from any two places. Its last number occurs once."""

    def __init__(self, numbers: np.ndarray):
        self.numbers = np.append(numbers, np.zeros(_MODULUS + 1, numbers.dtype))
        blocks = -(-len(numbers) // _MODULUS)
        places = (np.arange(blocks)[:, None] * _MODULUS + _COVER).ravel()
        places = places[places < len(numbers)]
        width = int(numbers.max()).bit_length()
        name = np.zeros(len(places), np.int64)
        for k in range(_MODULUS):  # order by the first words, up to the next place of the same residue
            if int(name.max()).bit_length() + width > 63:
                name = np.unique(name, return_inverse=True)[1]
            name = name << width | self.numbers[places + k]
        names, reach = [np.unique(name, return_inverse=True)[1]], len(_COVER)
        while names[-1].max() < len(places) - 1:
            ahead = np.zeros(len(places), np.int64)
            ahead[:-reach] = names[-1][reach:] + 1
            names.append(np.unique(names[-1] * (len(places) + 1) + ahead, return_inverse=True)[1])
            reach *= 2
        self.rank = names.pop().astype(np.int32)
        order = np.argsort(self.rank)
        one, other = order[:-1].copy(), order[1:].copy()
        for level in range(len(names) - 1, -1, -1):
            same = names[level][one] == names[level][other]
            one[same] += len(_COVER) << level
            other[same] += len(_COVER) << level
        at, begins = places[one], places[order[:-1]]
        common = at - begins + self._compare(at, places[other], np.full(len(at), _MODULUS))
        self.least = [common.astype(np.int32)]
        while 2 << len(self.least) - 1 <= len(common):
            half = 1 << len(self.least) - 1
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def _compare(self, one: np.ndarray, other: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many numbers from two places on are equal one by one, up to ``most``."""
        found, still = most.copy(), np.flatnonzero(most > 0)
        for k in range(int(most.max(initial=0))):
            same = self.numbers[one[still] + k] == self.numbers[other[still] + k]
            found[still[~same]] = k
            still = still[same]
            still = still[most[still] > k + 1]
        return found

    def __call__(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """The common length from each two different places on."""
        shift = _SHIFT[one % _MODULUS, other % _MODULUS]
        found = self._compare(one, other, shift)
        far = np.flatnonzero(found == shift)
        ranks = [self.rank[at // _MODULUS * len(_COVER) + _PLACE[at % _MODULUS]] for at in (one[far] + shift[far], other[far] + shift[far])]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        for k in np.unique(level):
            now = level == k
            found[far[now]] += np.minimum(self.least[k][low[now]], self.least[k][high[now] - (1 << k)])
        return found


def word_runs(words: np.ndarray, offsets: np.ndarray, repeats: int, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs in texts whose word numbers lie end to end: text, start within it, length and period, in this order.

    A run has at least ``least`` words and ``repeats`` periods.
    """
    sizes, texts = np.diff(offsets), np.arange(len(offsets) - 1)
    ends = words.max(initial=0) + 1 + np.arange(len(offsets))  # numbers that occur once bound all texts
    numbers = np.insert(words, offsets, ends)
    first = offsets[:-1] + texts + 1
    periods = np.where(sizes >= least, sizes // repeats, 0)
    found = [np.zeros((4, 0), np.int64)]
    if periods.any():
        ahead, back = CommonExtensions(numbers), CommonExtensions(numbers[::-1])
        bounds = np.cumsum(periods)
        start = 0
        while start < bounds[-1]:  # pairs of a text and a period, numbered through
            pair = np.arange(start, min(start + _QUERIES // 8, bounds[-1]))
            text = np.searchsorted(bounds, pair, "right")
            period = pair - bounds[text] + periods[text] + 1
            step = np.maximum(least, repeats * period) - period
            points = np.cumsum(-(-(sizes[text] - period) // step))
            size = max(1, int(np.searchsorted(points, _QUERIES, "right")))
            start += min(size, len(pair))
            text, period, step, points = (x[:size] for x in (text, period, step, points))
            count = np.diff(points, prepend=0)
            which = np.repeat(np.arange(len(text)), count)
            at = first[text[which]] + (np.arange(points[-1]) - (points - count)[which]) * step[which]
            same = numbers[at] == numbers[at + period[which]]
            at, which = at[same], which[same]
            text, period, step = text[which], period[which], step[which]
            before = back(len(numbers) - at, len(numbers) - at - period)
            after = ahead(at, at + period)
            run = (before < step) & (before + after >= step)  # a stretch counts at its first point
            found.append(np.stack([text, at - before - first[text], before + after + period, period])[:, run])
    text, begin, length, period = np.concatenate(found, axis=1)
    order = np.lexsort([period, length, begin, text])
    text, begin, length, period = (x[order] for x in (text, begin, length, period))
    new = np.ones(len(text), bool)  # a stretch also has the multiples of its smallest period
    new[1:] = (text[1:] != text[:-1]) | (begin[1:] != begin[:-1]) | (length[1:] != length[:-1])
    text, begin, length, period = (x[new] for x in (text, begin, length, period))
    order = np.lexsort([period, begin, text])
    return text[order], begin[order], length[order], period[order]


def _with_runs(batches: Iterator[pa.RecordBatch], repeats: int, least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_slices(batch.column("text")):
            first, stop, at = word_spans(data, offsets)
            inside = np.ones(len(data), bool)
            inside[(data == 32) | (data >= 9) & (data <= 13)] = False
            bounds = np.append(0, np.cumsum(stop - first))
            words = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(bounds), pa.py_buffer(data[inside])])
            text, start, length, period = word_runs(words.dictionary_encode().indices.to_numpy().astype(np.int64), at, repeats, least)
            later = np.zeros(len(first) + 1, np.int64)
            np.add.at(later, at[text] + start + period, 1)
            np.add.at(later, at[text] + start + length, -1)
            kept = np.cumsum(later[:-1]) == 0
            listed = pa.ListArray.from_arrays(np.append(0, np.cumsum(kept))[at].astype(np.int32), words.filter(pa.array(kept)).cast(pa.string()))
            runs = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], fields=list(_RUNS))
            yield pa.RecordBatch.from_arrays(
                [*[c.slice(row, len(offsets) - 1) for c in batch.columns[:-1]],
                 pa.ListArray.from_arrays(np.searchsorted(text, np.arange(len(offsets))).astype(np.int32), runs), pc.binary_join(listed, " ")],
                [*batch.schema.names[:-1], "runs", "collapsed"])


def find_runs(docs: DataFrame, text_col: str = "text", repeats: int = 4, least_words: int = 6) -> DataFrame:
    """``docs`` with the text column replaced by ``runs`` and ``collapsed``.

    ``runs`` lists the text's runs of at least ``least_words`` words and ``repeats`` periods: start
    (number of the first word, from 0), length and period in words, by start, then period.
    ``collapsed`` is the text's words, joined by one space, without those that a run repeats after its
    first period. Words are separated by ASCII white space. A null text counts as empty; a text without
    words has no runs and an empty ``collapsed``. Both take the place of input columns of their names.
    Memory grows with the longest text, by some hundred bytes a word.
    """
    names = [c for c in docs.columns if c.lower() not in (text_col.lower(), "runs", "collapsed")]
    rows = docs.select(*[F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(names)],
                       F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))
    schema = ", ".join([f"{n} {t}" for n, t in rows.dtypes[:-1]]
                       + ["runs array<struct<start: bigint, length: bigint, period: bigint>>", "collapsed string"])
    return rows.mapInArrow(lambda batches: _with_runs(batches, repeats, least_words), schema).toDF(*names, "runs", "collapsed")
