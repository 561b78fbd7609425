"""SentencePiece encoding and decoding of text columns with merge-type (BPE) vocabularies.

A text becomes symbols, one a character, and an agenda of adjacent pairs: the pair whose joined
piece has the highest score merges first, of equal scores the leftmost, until no pair makes a
piece. Characters without a piece become their UTF-8 bytes. No piece holds a space after another
character, so texts are cut there, and equal parts of a batch are merged once, all parts side by
side: each round takes the top of every part's agenda.

:func:`round_trip` checks any table of texts against the sentencepiece library.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrogrid.llm.words import text_slices

MODEL_FILE = "piece_bpe_32k.model"

#: What stands for a space in pieces.
SPACE_MARK = "▁"
#: Parts of more symbols are merged one by one, others together.
_LONG_PART = 64
_NEVER = np.int32(2**31 - 1)
#: A task forgets the parts that the library has confirmed once it knows more than these.
_AGREED = 300_000

codecs.register_error("hydrogrid.each_byte", lambda error: ("�" * (error.end - error.start), error.end))


def _library(model: bytes):
    from sentencepiece import SentencePieceProcessor
    return SentencePieceProcessor(model_proto=model)


class Vocabulary:
    """Pieces of a model file: their text, and which two merge into which in what order."""

    def __init__(self, model: bytes):
        self.model, library = model, _library(model)
        count = library.vocab_size()
        texts = [library.id_to_piece(k).replace(SPACE_MARK, " ") for k in range(count)]
        special = {k for k in range(count) if library.is_control(k) or library.is_unknown(k) or library.is_byte(k)}
        pieces = {text: k for k, text in enumerate(texts) if k not in special}
        surfaces = [text.encode() if k not in special else b"" for k, text in enumerate(texts)]
        self.byte_ids = np.zeros(256, np.int32)
        for k in special:
            if library.is_byte(k):
                value = int(texts[k][1:-1], 16)
                self.byte_ids[value], surfaces[k] = k, bytes([value])
            elif library.is_unknown(k):
                surfaces[k] = library.decode([k]).encode()
        if not self.byte_ids[1:].all() or not {c for p in pieces for c in p} <= set(pieces) or any(" " in p.lstrip(" ") for p in pieces):
            raise ValueError("the vocabulary needs pieces for all bytes and for its own characters, and none with a space after another character")
        self.characters = np.full(0x110000, -1, np.int32)
        for text, k in pieces.items():
            if len(text) == 1:
                self.characters[ord(text)] = k
        scores = [library.get_score(k) for k in range(count)]
        place = {score: rank for rank, score in enumerate(sorted(set(scores), reverse=True))}
        pairs = sorted((pieces[p[:k]] << 32 | pieces[p[k:]], place[scores[joined]], joined) for p, joined in pieces.items()
                       for k in range(1, len(p)) if p[:k] in pieces and p[k:] in pieces)
        self.pairs, self.ranks, self.joined = (np.array(x, t) for x, t in zip(zip(*pairs), (np.int64, np.int32, np.int32)))
        self.sizes = np.array([len(s) for s in surfaces], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(surfaces), np.uint8)
        self.spaced = np.array([k not in special and s[:1] == b" " for k, s in enumerate(surfaces)])

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Read ``path``, or the 32k model in the folder that TOKENIZER_DIR names, and try it on its own pieces.

        Raises ValueError for models that these merges don't reproduce, such as those of the unigram type.
        """
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
            found = cls(file.read())
        texts = [found.data[a:a + n].tobytes().decode(errors="ignore") for a, n in zip(found.starts, found.sizes)]
        ids, at, _ = encode_texts(found, pa.array(texts, pa.large_string()))
        if [ids[a:b].tolist() for a, b in zip(at, at[1:])] != _library(found.model).encode(texts, num_threads=1):
            raise ValueError("the model isn't a plain merge-type vocabulary")
        return found

    def merged(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each pair's place on the agenda (0 first, or _NEVER) and the piece that it makes."""
        pair = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], _NEVER), self.joined[at]

    def decode(self, ids: np.ndarray) -> str:
        """The text of one list of ids, as the library gives it: bytes that form no character become U+FFFD each."""
        sizes = self.sizes[ids]
        shown = np.flatnonzero(sizes)
        if len(shown) < len(ids):  # bytes on both sides of a control piece form no character
            text = "".join(self._text(run) for run in np.split(ids, np.flatnonzero(sizes == 0)))
        else:
            text = self._text(ids)
        return text[1:] if len(shown) and self.spaced[ids[shown[0]]] else text

    def _text(self, ids: np.ndarray) -> str:
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        data = self.data[np.repeat(self.starts[ids] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
        return data.tobytes().decode(errors="hydrogrid.each_byte")


def _merge_together(vocabulary: Vocabulary, symbol: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge many short parts whose symbols lie end to end; return the pieces left and the part of each."""
    part, order = np.repeat(np.arange(len(size)), size), np.arange(len(symbol))
    rank, joined = np.full(len(part), _NEVER), np.zeros(len(part), np.int32)
    pair = np.flatnonzero(part[1:] == part[:-1])
    rank[pair], joined[pair] = vocabulary.merged(symbol[pair], symbol[pair + 1])
    done = [(order[:0], symbol[:0], part[:0])]
    while len(part):
        edge = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        count, best = np.diff(np.append(edge, len(part))), np.minimum.reduceat(rank, edge)
        over = np.repeat(best == _NEVER, count)
        done.append((order[over], symbol[over], part[over]))
        part, order, symbol, rank, joined = (x[~over] for x in (part, order, symbol, rank, joined))
        top = np.flatnonzero(rank == np.repeat(best, count)[~over])
        top = top[np.append(True, part[top[1:]] != part[top[:-1]])[:len(top)]]
        symbol[top] = joined[top]
        stay = np.ones(len(part), bool)
        stay[top + 1] = False
        top -= np.arange(len(top))
        part, order, symbol, rank, joined = (x[stay] for x in (part, order, symbol, rank, joined))
        rank[top] = _NEVER
        for at in (top[top + 1 < len(part)], top[top > 0] - 1):
            at = at[part[at] == part[at + 1]]
            rank[at], joined[at] = vocabulary.merged(symbol[at], symbol[at + 1])
    order, symbol, part = (np.concatenate(x) for x in zip(*done))
    sort = np.argsort(order)
    return symbol[sort], part[sort]


def _merge_alone(vocabulary: Vocabulary, symbol: np.ndarray) -> np.ndarray:
    """Merge one long part by a queue over a linked list."""
    rank, joined = vocabulary.merged(symbol[:-1], symbol[1:])
    symbol, after, before = symbol.tolist(), [*range(1, len(symbol)), -1], [*range(-1, len(symbol) - 1)]
    agenda = [(rank[k], k, symbol[k], symbol[k + 1], joined[k]) for k in np.flatnonzero(rank != _NEVER).tolist()]
    heapq.heapify(agenda)
    while agenda:
        _, at, left, right, made = heapq.heappop(agenda)
        other = after[at]
        if symbol[at] != left or other < 0 or symbol[other] != right:
            continue
        symbol[at], symbol[other], after[at] = int(made), -1, after[other]
        if after[at] >= 0:
            before[after[at]] = at
        near = [k for k in (before[at], at) if k >= 0 and after[k] >= 0]
        rank, joined = vocabulary.merged(np.array([symbol[k] for k in near], np.int64), np.array([symbol[after[k]] for k in near], np.int64))
        for k, place, made in zip(near, rank, joined):
            if place != _NEVER:
                heapq.heappush(agenda, (place, k, symbol[k], symbol[after[k]], made))
    return np.array([s for s in symbol if s >= 0], np.int32)


def _part_tokens(vocabulary: Vocabulary, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all parts in order, and how many each has."""
    data = b"".join(parts)
    points = np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)
    data = np.frombuffer(data, np.uint8)
    lead = (data & 0xC0) != 0x80
    symbol = vocabulary.characters[points][np.cumsum(lead) - 1]
    stay = lead | (symbol < 0)
    symbol = np.where(symbol < 0, vocabulary.byte_ids[data], symbol)[stay]
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))
    ends = np.append(0, np.cumsum(stay))[ends]
    size = np.diff(ends, prepend=0)
    short = size <= _LONG_PART
    ids, where = _merge_together(vocabulary, symbol[np.repeat(short, size)], size[short])
    long = np.flatnonzero(~short)
    alone = [_merge_alone(vocabulary, symbol[ends[k] - size[k]:ends[k]]) for k in long]
    where = np.concatenate([np.flatnonzero(short)[where], np.repeat(long, [len(x) for x in alone])]).astype(np.int64)
    return np.concatenate([ids, *alone])[np.argsort(where, kind="stable")], np.bincount(where, minlength=len(parts))


def encode_texts(vocabulary: Vocabulary, texts: pa.Array, library=None, step: int = 1, agreed: set[bytes] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all texts in order, the offsets of each text's ids among them, and whether ``library`` agrees.

    The library, if given, is asked for one in ``step`` distinct parts, but not again for those in
    ``agreed``, to which the parts are added on which it agrees.
    """
    space, empty = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    texts = pc.replace_substring(texts.cast(pa.large_string()), SPACE_MARK, " ")
    texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(space, texts, empty))
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    space = np.append(data == 32, True)
    starts = space & np.append(True, ~space[:-1])
    starts[offsets] = True
    first = np.flatnonzero(starts[:-1])
    parts = pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(np.append(first, len(data))), pa.py_buffer(data)]).dictionary_encode()
    distinct = parts.dictionary.to_pylist()
    ids, counts = _part_tokens(vocabulary, distinct)
    which, where = parts.indices.to_numpy(), np.cumsum(counts) - counts
    differs = np.zeros(len(counts), bool)
    if library:  # it puts a space before each text, as every part has
        agreed = set() if agreed is None else agreed
        asked = [k for k in range(0, len(distinct), step) if distinct[k] not in agreed]
        for k, other in zip(asked, library.encode([distinct[k][1:].decode() for k in asked], num_threads=1)):
            own = ids[where[k]:where[k] + counts[k]].tolist()
            differs[k] = own != other and (len(own) > 1 or other != [])  # to the library, a space alone is no text
        if len(agreed) > _AGREED:
            agreed.clear()
        agreed.update(distinct[k] for k in asked if not differs[k] and len(distinct[k]) <= _LONG_PART)
    text_parts = np.searchsorted(first, offsets)
    differing = np.append(0, np.cumsum(differs[which]))[text_parts]
    where, counts = where[which], counts[which]
    ends = np.cumsum(counts)
    ids = ids[np.repeat(where - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)]
    return ids, np.append(0, ends)[text_parts], np.diff(differing) == 0


def _encoded(vocabulary: Vocabulary, batch: pa.RecordBatch, library=None, step: int = 1, agreed: set[bytes] | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of a batch's rows: first row, and what :func:`encode_texts` returns."""
    texts = batch.column("text")
    for start, _, offsets in text_slices(texts):
        yield start, *encode_texts(vocabulary, texts.slice(start, len(offsets) - 1), library, step, agreed)


def _rows(docs: DataFrame, col: str, made: str) -> tuple[DataFrame, list[str]]:
    """``docs`` with columns c0, c1, … and ``col`` last, without a column named as the one to be made; and the names."""
    names = [c for c in docs.columns if c.lower() not in (col.lower(), made)]
    return docs.select(*[F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(names)], F.col(f"`{col}`").alias(col)), names


def encode(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text") -> DataFrame:
    """``docs`` with the text column replaced by ``tokens``, the ids of its pieces without begin or end.

    A null text counts as empty and has no tokens. Strings that look like special pieces are
    ordinary text. ``tokens`` takes the place of an input column of that name.
    """
    rows, names = _rows(docs, text_col, "tokens")
    rows = rows.withColumn(text_col, F.coalesce(F.col(text_col).cast("string"), F.lit(""))).withColumnRenamed(text_col, "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, ids, at, _ in _encoded(vocabulary, batch):
                others = [batch.column(k).slice(start, len(at) - 1) for k in range(len(names))]
                tokens = pa.ListArray.from_arrays(at.astype(np.int32), ids.astype(np.int32))
                yield pa.RecordBatch.from_arrays([*others, tokens], [*batch.schema.names[:-1], "tokens"])

    schema = ", ".join([f"{n} {t}" for n, t in rows.dtypes[:-1]] + ["tokens array<int>"])
    return rows.mapInArrow(run, schema).toDF(*names, "tokens")


def decode(encoded: DataFrame, vocabulary: Vocabulary, tokens_col: str = "tokens") -> DataFrame:
    """``encoded`` with the tokens column replaced by ``text``. Null stays null; control pieces have no text.

    ``text`` takes the place of an input column of that name.
    """
    rows, names = _rows(encoded, tokens_col, "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if x.values is None else vocabulary.decode(x.values.to_numpy(zero_copy_only=False)) for x in batch.column(len(names))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*batch.schema.names[:-1], "text"])

    schema = ", ".join([f"{n} {t}" for n, t in rows.dtypes[:-1]] + ["text string"])
    return rows.mapInArrow(run, schema).toDF(*names, "text")


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))


def round_trip(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text", compare_every: int = 1) -> DataFrame:
    """Digests of every text's tokens and of what they decode to, checked against the sentencepiece library.

    Returns one row per row of ``docs``: doc_id, n_tokens, ids_sha256 (over the decimal ids joined by
    commas), decoded_sha256 (over the decoded text in UTF-8), both in lowercase hex, and agrees, whether
    the library gives the same ids. It is asked for every distinct part (words, mostly), unless a greater
    ``compare_every`` asks for only one in so many. A null text counts as empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library, agreed = _library(vocabulary.model), set()
        for batch in batches:
            for start, ids, at, agrees in _encoded(vocabulary, batch, library, compare_every, agreed):
                listed = pc.binary_join(pa.ListArray.from_arrays(at.astype(np.int32), pa.array(ids).cast(pa.string())), ",")
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(start, len(at) - 1), pa.array(np.diff(at)),
                    pa.array([hashlib.sha256(x.as_buffer()).hexdigest() for x in listed]),
                    pa.array([hashlib.sha256(vocabulary.decode(ids[a:b]).encode()).hexdigest() for a, b in zip(at, at[1:])]), pa.array(agrees)],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "agrees"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string, agrees boolean")
