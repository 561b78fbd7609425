"""Ranked lexical search: the documents that score highest for the terms of each query.

Documents are indexed in blocks. Every document has a Bloom filter of its terms, and a block keeps
the filters bit-sliced: one bitmap over its documents for every bit position. The bitmaps of a
term's positions, and-ed, mark all documents that hold it and few others. So do those of "the term,
at least twice", "four times" and so on. Weighted by the most that a term can add at such a
frequency in a text of that length, they sum up to a bound that no document's score exceeds.

The documents with the highest bounds are scored first. Their k-th best score shows which others
can't be among the k best; all the rest are scored exactly, however many they are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrogrid.llm.words import mix, span_hasher, text_slices
from hydrogrid.session import scratch_path

#: A byte in lower case if it belongs to a term, else 0. Terms are runs of ASCII letters, digits and other characters from U+0080 on.
_LOWER = np.array([ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b * (b > 127) for b in range(256)], np.uint8)

#: A document's filter also holds its terms that occur at least so often.
_LEVELS = np.array([1, 2, 4, 8, 16])
#: Bitmaps that an entry sets, and filter bits for each entry at least.
_HASHES, _BITS = 3, 8
#: A block has at most so many documents and about so many entries.
_BLOCK_DOCS, _BLOCK_ENTRIES = 1024, 1 << 20


def text_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All terms of texts that lie end to end, in order, and the offsets of each text's terms among them."""
    lower = _LOWER[data]
    inside = lower > 0
    starts = np.append(inside, False)
    starts[1:-1] &= ~inside[:-1]
    edges = offsets[offsets < len(data)]
    starts[edges] = inside[edges]
    first = np.flatnonzero(starts)
    bounds = np.append(0, np.cumsum(inside))[np.append(first, len(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(bounds), pa.py_buffer(lower[inside])]), np.searchsorted(first, offsets)


def _positions(hashes: np.ndarray, levels: np.ndarray | int, bits: int) -> np.ndarray:
    """Bit positions, one row for each of the _HASHES, of terms at a level in filters of ``bits`` bits, a power of two."""
    spread = mix(hashes + np.asarray(levels, np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    steps = np.arange(_HASHES, dtype=np.uint64)[:, None] * (spread >> np.uint64(32) | np.uint64(1))
    return ((spread + steps) & np.uint64(bits - 1)).astype(np.int64)


def _term_hashes(terms: pa.Array) -> np.ndarray:
    _, offsets, data = terms.buffers()
    offsets = np.frombuffer(offsets, np.int64)[:len(terms) + 1]
    return span_hasher(np.frombuffer(data or b"", np.uint8))(offsets[:-1], offsets[1:])


def _block(bits: int, docs: list[tuple[int, int, np.ndarray]]) -> tuple[int, list[int], list[int], bytes]:
    """Bit-sliced filters of ``docs``: (id, terms with repeats, entries' positions)."""
    sliced = np.zeros((bits, len(docs)), bool)
    for k, (_, _, positions) in enumerate(docs):
        sliced[positions, k] = True
    return bits, [d[0] for d in docs], [d[1] for d in docs], np.packbits(sliced, axis=1).tobytes()


def signature_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Blocks of documents of similar length: bits, ids, sizes (terms with repeats), and the sliced filters.

    Documents without an id or without terms are left out. The index serves any number of searches; store it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, entries = {}, {}
        emit = lambda blocks: pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(zip(*blocks), (pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()))],
            ["bits", "ids", "sizes", "slices"])
        for batch in batches:
            for start, data, offsets in text_slices(batch.column("text")):
                terms, at = text_terms(data, offsets)
                coded = terms.dictionary_encode()
                hashes, count = _term_hashes(coded.dictionary), len(coded.dictionary)
                text = np.repeat(np.arange(len(at) - 1), np.diff(at))
                pair, often = np.unique(text * count + coded.indices.to_numpy(), return_counts=True)
                levels = np.searchsorted(_LEVELS, often, "right")
                level = np.arange(levels.sum()) - np.repeat(np.cumsum(levels) - levels, levels)
                pair = np.repeat(pair, levels)
                bounds = np.searchsorted(pair, np.arange(len(at)) * count) if count else np.zeros(len(at), np.int64)
                for k, doc in enumerate(batch.column("id").slice(start, len(at) - 1).to_pylist()):
                    size = int(bounds[k + 1] - bounds[k])
                    if not size:
                        continue
                    bits = _BITS << (size - 1).bit_length()
                    entry = slice(bounds[k], bounds[k + 1])
                    waiting.setdefault(bits, []).append((doc, int(at[k + 1] - at[k]), _positions(hashes[pair[entry] % count], level[entry], bits)))
                    entries[bits] = entries.get(bits, 0) + size
                    if entries[bits] >= _BLOCK_ENTRIES or len(waiting[bits]) == _BLOCK_DOCS:
                        yield emit([_block(bits, waiting.pop(bits))])
                        entries[bits] = 0
        for bits, some in waiting.items():
            yield emit([_block(bits, some)])

    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "bits int, ids array<bigint>, sizes array<bigint>, slices binary")


class Queries:
    """Some queries, numbered from 0: their distinct terms and, once set, the corpus' counts."""

    def __init__(self, texts: list[str | None]):
        self.count = len(texts)
        found = [(k, *text_terms(data, offsets)) for k, data, offsets in text_slices(pa.array(texts, pa.string()))]
        coded = pa.chunked_array([terms for _, terms, _ in found], pa.large_binary()).combine_chunks().dictionary_encode()
        self.terms = coded.dictionary
        of = np.concatenate([np.repeat(np.arange(len(at) - 1) + k, np.diff(at)) for k, _, at in found])
        pair = np.unique(coded.indices.to_numpy().astype(np.int64) * self.count + of)
        self.queries = pair % self.count
        self.first = np.searchsorted(pair, np.arange(len(self.terms) + 1) * self.count)
        self.hashes = _term_hashes(self.terms)

    def set_counts(self, documents: int, total: int, holding: np.ndarray) -> None:
        """Take the number of documents with terms, of all terms in them, and of the documents that hold each query term."""
        self.documents, self.total = documents, max(total, 1)
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)

    def occurring(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Query terms in texts: text, term and number of occurrences; and the size of every text in terms."""
        terms, at = text_terms(data, offsets)
        which = pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
        known = np.flatnonzero(which >= 0)
        text = np.searchsorted(at, known, "right") - 1
        pair, often = np.unique(text * max(len(self.terms), 1) + which[known], return_counts=True)
        return *np.divmod(pair, max(len(self.terms), 1)), often, np.diff(at)

    def share(self, often: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """What an occurrence count adds to a text's score, before the term's weight. It grows with the count."""
        length = 10 + 90 * sizes * self.documents // self.total
        return 1_000_000_000 * often // (1000 * often + 8 * length)

    def sums(self, text: np.ndarray, term: np.ndarray, share: np.ndarray, texts: int) -> np.ndarray:
        """Scores, texts by queries, from the weighted shares of each text's terms."""
        count = self.first[term + 1] - self.first[term]
        ends = np.cumsum(count)
        query = self.queries[np.repeat(self.first[term] - ends + count, count) + np.arange(ends[-1] if len(ends) else 0)]
        cell = np.repeat(text, count) * self.count + query
        return np.bincount(cell, np.repeat(self.weights[term] * share, count), texts * self.count).astype(np.int64).reshape(texts, -1)

    def bounds(self, bits: int, sizes: np.ndarray, slices: bytes) -> np.ndarray:
        """Upper bounds of all scores, documents of a block by queries."""
        slices = np.frombuffer(slices, np.uint8).reshape(bits, -1)
        marked = np.bitwise_and.reduce(slices[_positions(self.hashes, 0, bits)])
        term, doc = np.nonzero(np.unpackbits(marked, axis=1, count=len(sizes)))
        most = np.append(_LEVELS[1:] - 1, 0)
        share, still = self.share(np.minimum(most[0], sizes[doc]), sizes[doc]), np.arange(len(doc))
        for level in range(1, len(_LEVELS)):
            byte = np.bitwise_and.reduce(slices[_positions(self.hashes[term[still]], level, bits), doc[still] >> 3])
            still = still[(byte >> (7 - (doc[still] & 7)) & 1) > 0]
            size = sizes[doc[still]]
            share[still] = self.share(np.minimum(most[level], size) if most[level] else size, size)
        return self.sums(doc, term, share, len(sizes))


def _count_terms(docs: DataFrame, queries: Queries, text_col: str) -> None:
    """One pass over all texts for the counts that scores depend on."""
    terms = len(queries.terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(terms + 2, np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                _, term, _, sizes = queries.occurring(data, offsets)
                found += np.append(np.bincount(term, minlength=terms), [np.count_nonzero(sizes), sizes.sum()])
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[some])], ["term", "found"])

    counts = np.zeros(terms + 2, np.int64)
    for row in docs.select(F.col(text_col).cast("string")).mapInArrow(run, "term bigint, found bigint").groupBy("term").agg(F.sum("found").alias("found")).collect():
        counts[row.term] = row.found
    queries.set_counts(int(counts[-2]), int(counts[-1]), counts[:-2])


def _candidates(index: DataFrame, queries: Queries, least: np.ndarray, most: int | None = None) -> DataFrame:
    """(query, doc_id) whose bound is at least the query's ``least``; with ``most``, so many of each query with the highest bounds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, held = least.copy(), np.zeros((3, 0), np.int64)
        emit = lambda rows: pa.RecordBatch.from_arrays([pa.array(x) for x in rows], ["query", "doc_id", "bound"])
        for batch in batches:
            for bits, ids, sizes, slices in zip(*batch.columns):
                bounds = queries.bounds(bits.as_py(), sizes.values.to_numpy(), slices.as_buffer())
                doc, query = np.nonzero(bounds >= low)
                found = np.stack([query, ids.values.to_numpy()[doc], bounds[doc, query]])
                if most is None:
                    yield emit(found)
                    continue
                held = np.concatenate([held, found], axis=1)
                held = held[:, np.lexsort([-held[2], held[0]])]
                place = np.arange(held.shape[1]) - np.searchsorted(held[0], held[0])
                full = place == most - 1
                low[held[0][full]] = held[2][full]
                held = held[:, place < most]
        if most is not None:
            yield emit(held)

    found = index.mapInArrow(run, "query bigint, doc_id bigint, bound bigint")
    if most is not None:
        found = found.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("bound"), "doc_id"))).where(F.col("place") <= most)
    return found.select("query", "doc_id")


def _scores(docs: DataFrame, queries: Queries, candidates: DataFrame) -> DataFrame:
    """(query, doc_id, score) of every candidate, from the documents' texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, offsets in text_slices(batch.column("text")):
                part = batch.slice(start, len(offsets) - 1)
                text, term, often, sizes = queries.occurring(data, offsets)
                scores = queries.sums(text, term, queries.share(often, sizes[text]), len(sizes))
                wanted = part.column("queries")
                row, query = pc.list_parent_indices(wanted).to_numpy(), wanted.flatten().to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(query), part.column("id").take(pa.array(row)), pa.array(scores[row, query])], ["query", "doc_id", "score"])

    path = scratch_path(docs.sparkSession, "candidates")
    candidates.groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("query").alias("queries")).write.parquet(path)
    wanted = docs.sparkSession.read.parquet(path)  # of a known size, so that a small one is broadcast and texts stay where they are
    return docs.join(wanted, "id").select("id", "text", "queries").mapInArrow(run, "query bigint, doc_id bigint, score bigint")


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", query_id_col: str = "item_id",
           query_text_col: str = "text", index: DataFrame | None = None, block_bytes: int = 4 << 20, block_queries: int = 1000) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query: item_id, rank from 1, doc_id, score.

    A term is a run of letters, digits and characters beyond ASCII, with A to Z in lower case. A text's
    score sums, over the query's distinct terms, the term's weight floor(1000 ln((2 N + 2) / (2 df + 1)))
    times 10^9 tf // (1000 tf + 8 m), where m = 10 + 90 n N // L, N documents have terms, L terms in all,
    df documents hold the term, and it is tf of the text's n terms. Equal scores go by ascending id.

    A null text has no terms. Documents with a null id count in N, L and df but aren't returned;
    those that share an id are ranked each for itself. Equal rows of ``queries`` count once, and rows that
    share only an id are ranked each for itself. Queries are taken in blocks of about ``block_bytes`` and
    ``block_queries``, so that what tasks hold of them is bounded. ``index`` is a stored
    :func:`signature_index` of ``docs``; without one, it is made and stored in the checkpoint folder.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    if index is None:
        path = scratch_path(spark, "signatures")
        signature_index(rows, "id", "text").write.parquet(path)
        index = spark.read.parquet(path)
    asked = queries.select(F.col(query_id_col).cast("bigint").alias("id"), F.col(query_text_col).cast("string").alias("text")).distinct()
    count, size = asked.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    blocks = max(1, -(-count // block_queries), -(-(size or 0) // block_bytes))
    found = spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    for number in range(blocks):
        some = asked.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == number).collect()
        if not some:
            continue
        block = Queries([r.text for r in some])
        _count_terms(rows, block, "text")
        least = np.ones(len(some), np.int64)
        first = _scores(rows, block, _candidates(index, block, least, 3 * k))
        for row in first.groupBy("query").agg(F.slice(F.sort_array(F.collect_list("score"), False), k, 1).alias("score")).where(F.size("score") > 0).collect():
            least[row["query"]] = max(1, row.score[0])
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        names = spark.createDataFrame([(n, r.id) for n, r in enumerate(some)], "query bigint, item_id bigint")
        best = _scores(rows, block, _candidates(index, block, least)).where("score > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        found = found.union(best.join(names, "query").select("item_id", "rank", "doc_id", "score"))
    return found
