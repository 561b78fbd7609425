"""Byte-level BPE encoding and decoding of text columns with a public rank file.

Texts are cut into pieces without a regular expression: every code point gets a class, a class
is a transition function of a small automaton, and since such functions can be composed in any
grouping, all positions of a batch are worked out in blocks at once. Equal pieces are merged
once and kept in a cache. Every token keeps the byte offset at which it ends, which links it to
the text when decoding.

The pieces are those of this pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import unicodedata
from collections.abc import Iterator
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrogrid.llm.words import SMALL_SLICE_BYTES, text_slices

RANK_FILE = "byte_bpe_50k.tiktoken"

#: Classes of code points, by what stands around them. APOSTROPHE and the next open a contraction
#: with one or two letters; PREFIX is a space and ALONE another white space before other text.
LETTER, NUMBER, OTHER, SPACE, PREFIX, ALONE, SHORT, LONG = range(8)
#: States: what the piece so far can take next.
FRESH, LETTERS, NUMBERS, OTHERS, SPACES, PREFIXED, ONE_LETTER, TWO_LETTERS = range(8)
_WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Pieces of more bytes are merged one by one, others together.
_LONG_PIECE = 48
_CACHED_PIECES = 1 << 17
_NEVER = np.int32(2**31 - 1)


def _transitions() -> tuple[np.ndarray, np.ndarray]:
    """Next state and whether a piece starts, by class * 8 + state; classes from 8 on start a text."""
    state, starts = np.zeros((16, 8), np.uint8), np.ones((16, 8), bool)
    goes_on = {LETTER: {LETTERS: LETTERS, PREFIXED: LETTERS, TWO_LETTERS: ONE_LETTER, ONE_LETTER: FRESH},
               NUMBER: {NUMBERS: NUMBERS, PREFIXED: NUMBERS}, OTHER: {OTHERS: OTHERS, PREFIXED: OTHERS},
               SHORT: {OTHERS: OTHERS, PREFIXED: OTHERS}, LONG: {OTHERS: OTHERS, PREFIXED: OTHERS},
               SPACE: {SPACES: SPACES}, PREFIX: {}, ALONE: {}}
    begins = {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS, SPACE: SPACES, PREFIX: PREFIXED, ALONE: FRESH,
              SHORT: ONE_LETTER, LONG: TWO_LETTERS}
    for kind, begun in begins.items():
        state[[kind, kind + 8]] = begun
        for before, after in goes_on[kind].items():
            state[kind, before], starts[kind, before] = after, False
    return state.ravel(), starts.ravel()


_NEXT, _STARTS = _transitions()


@cache
def code_point_classes() -> np.ndarray:
    """LETTER, NUMBER, SPACE or OTHER for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    table[_WHITE_SPACE] = SPACE
    return table


def _code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the code points' first bytes, and the code points."""
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    head = data[lead]
    points = head.astype(np.uint32)
    for size, least, below in ((2, 0xC0, 0xE0), (3, 0xE0, 0xF0), (4, 0xF0, 0xF8)):
        wide = np.flatnonzero((head >= least) & (head < below))
        value = points[wide] & (0x7F >> size)
        for k in range(1, size):
            value = value << 6 | (data[lead[wide] + k] & 0x3F)
        points[wide] = value
    return lead, points


def piece_starts(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Byte offsets at which pieces start, over texts that lie end to end in ``data``."""
    lead, points = _code_points(data)
    if not len(lead):
        return lead
    kind = classes[points]
    first = np.zeros(len(lead) + 3, bool)  # the first code point of a text, and the end
    first[np.searchsorted(lead, offsets)] = True
    space = kind == SPACE
    before_text = np.append(~space[1:], False) & ~first[1:len(lead) + 1]
    kind[space & before_text] = np.where(points[space & before_text] == 32, PREFIX, ALONE)
    quote = np.flatnonzero(points == 39)
    after = np.append(points, [0, 0])
    one = np.where(first[quote + 1], 0, after[quote + 1])
    two = np.where(first[quote + 1] | first[np.minimum(quote + 2, len(lead))], 0, after[np.minimum(quote + 2, len(lead))])
    kind[quote[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    kind[quote[((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))]] = LONG
    return lead[_scan(kind + (first[:len(lead)] * 8).astype(np.uint8))]


def _scan(kind: np.ndarray, steps: int = 256) -> np.ndarray:
    """Positions that start a piece: compose each block's functions, scan over blocks, then apply."""
    blocks = -(-len(kind) // steps)
    lanes = np.full(blocks * steps, ALONE, np.uint8)
    lanes[:len(kind)] = kind
    lanes = np.ascontiguousarray(lanes.reshape(blocks, steps).T).astype(np.intp) * 8
    whole = np.tile(np.arange(8), (blocks, 1))
    for row in lanes:
        whole = _NEXT[row[:, None] + whole]
    reach = 1
    while reach < blocks:
        whole[reach:] = np.take_along_axis(whole[reach:], whole[:-reach].astype(np.intp), axis=1)
        reach *= 2
    state = np.append(np.uint8(FRESH), whole[:-1, FRESH])
    starts = np.empty(lanes.shape, bool)
    for k, row in enumerate(lanes):
        at = row + state
        starts[k], state = _STARTS[at], _NEXT[at]
    return np.flatnonzero(starts.T.ravel()[:len(kind)])


class Vocabulary:
    """Tokens of a rank file, and which two of them merge into which."""

    def __init__(self, tokens: list[bytes]):
        ids = {token: k for k, token in enumerate(tokens)}
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)[:-1]])
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.bytes = np.array([ids[bytes([b])] for b in range(256)], np.int32)
        pairs = sorted((ids[t[:k]] << 32 | ids[t[k:]], rank) for rank, t in enumerate(tokens)
                       for k in range(1, len(t)) if t[:k] in ids and t[k:] in ids)
        self.pairs = np.array([p for p, _ in pairs], np.int64)
        self.ranks = np.array([r for _, r in pairs], np.int32)
        self.classes = code_point_classes()

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Read ``path``, or the 50k file in the folder that TOKENIZER_DIR names. Ranks run from 0 without gaps."""
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
            ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, file)}
        return cls([ranked[k] for k in range(len(ranked))])

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair makes, which is also its rank, or _NEVER."""
        pair = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], _NEVER)

    @cached_property
    def pair_ranks(self) -> dict[tuple[int, int], int]:
        """The token that each pair makes, by pair; made when a long piece needs it."""
        return dict(zip(zip((self.pairs >> 32).tolist(), (self.pairs & 0xFFFFFFFF).tolist()), self.ranks.tolist()))

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all tokens, end to end."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        return self.data[np.repeat(self.starts[ids] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


def _merge_together(vocabulary: Vocabulary, data: np.ndarray, first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of many short pieces, and how many each has: in every round each piece makes its best merge."""
    piece = np.repeat(np.arange(len(size)), size)
    ends = np.cumsum(size)
    token = vocabulary.bytes[data[np.repeat(first - ends + size, size) + np.arange(len(piece))]]
    done_piece, done_token, done_order = [], [], []
    order = np.arange(len(piece))
    rank = np.full(len(piece), _NEVER)
    same = piece[1:] == piece[:-1]
    rank[:-1][same] = vocabulary.merged(token[:-1][same], token[1:][same])
    while len(piece):
        edge = np.flatnonzero(np.append(True, piece[1:] != piece[:-1]))
        count = np.diff(np.append(edge, len(piece)))
        best = np.minimum.reduceat(rank, edge)
        over = np.repeat(best == _NEVER, count)
        if over.any():
            done_piece.append(piece[over]), done_token.append(token[over]), done_order.append(order[over])
            piece, token, order, rank = (x[~over] for x in (piece, token, order, rank))
            count, best = count[best != _NEVER], best[best != _NEVER]
            if not len(piece):
                break
        least = np.flatnonzero(rank == np.repeat(best, count))
        least = least[np.append(True, piece[least[1:]] != piece[least[:-1]])]
        token[least] = rank[least]
        stay = np.ones(len(piece), bool)
        stay[least + 1] = False
        moved = least - np.arange(len(least))
        piece, token, order, rank = (x[stay] for x in (piece, token, order, rank))
        for at in (moved, moved[moved > 0] - 1):
            near = at[at + 1 < len(piece)]
            near = near[piece[near] == piece[near + 1]]
            rank[at] = np.where(piece[at] == piece[np.minimum(at + 1, len(piece) - 1)], rank[at], _NEVER)
            rank[near] = vocabulary.merged(token[near], token[near + 1])
        rank[-1] = _NEVER
    piece, token, order = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (done_piece, done_token, done_order))
    sort = np.argsort(order)
    return token[sort].astype(np.int32), np.bincount(piece, minlength=len(size))


def _merge_alone(vocabulary: Vocabulary, piece: np.ndarray) -> np.ndarray:
    """Tokens of one long piece: a queue of possible merges over a linked list."""
    token = vocabulary.bytes[piece].tolist()
    after, before = [*range(1, len(token)), -1], [*range(-1, len(token) - 1)]
    known = vocabulary.pair_ranks
    queue = [(known[p], k, *p) for k, p in enumerate(zip(token, token[1:])) if p in known]
    heapq.heapify(queue)
    while queue:
        rank, at, left, right = heapq.heappop(queue)
        other = after[at]
        if token[at] != left or other < 0 or token[other] != right:
            continue
        token[at], token[other], after[at] = rank, -1, after[other]
        if after[at] >= 0:
            before[after[at]] = at
        for k in (before[at], at):
            if k >= 0 and after[k] >= 0 and (p := (token[k], token[after[k]])) in known:
                heapq.heappush(queue, (known[p], k, *p))
    return np.array([t for t in token if t >= 0], np.int32)


class Encoder:
    """Encodes slices of texts; remembers the tokens of pieces it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._forget()

    def _forget(self) -> None:
        self.pieces: dict[bytes, int] = {}
        self.where, self.counts, self.tokens = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _learn(self, pieces: list[bytes]) -> None:
        size = np.fromiter(map(len, pieces), np.int64, len(pieces))
        data, first, short = np.frombuffer(b"".join(pieces), np.uint8), np.cumsum(size) - size, size <= _LONG_PIECE
        tokens, counts = _merge_together(self.vocabulary, data, first[short], size[short])
        alone = [_merge_alone(self.vocabulary, data[a:a + n]) for a, n in zip(first[~short], size[~short])]
        counts = np.concatenate([counts, [len(x) for x in alone]]).astype(np.int64)
        numbers = np.concatenate([np.flatnonzero(short), np.flatnonzero(~short)]).tolist()
        self.pieces.update(zip([pieces[k] for k in numbers], range(len(self.counts), len(self.counts) + len(pieces))))
        self.where = np.concatenate([self.where, np.cumsum(counts) - counts + len(self.tokens)])
        self.counts, self.tokens = np.concatenate([self.counts, counts]), np.concatenate([self.tokens, tokens, *alone])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all texts in order, and the offsets of each text's tokens among them."""
        first = piece_starts(data, offsets, self.vocabulary.classes)
        bounds = np.append(first, len(data)).astype(np.int64)
        found = pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))]).dictionary_encode()
        pieces = found.dictionary.to_pylist()
        if len(self.pieces) > _CACHED_PIECES:
            self._forget()
        self._learn([p for p in pieces if p not in self.pieces])
        at = np.array([self.pieces[p] for p in pieces], np.int64)[found.indices.to_numpy()]
        counts = self.counts[at]
        ends = np.cumsum(counts)
        tokens = self.tokens[np.repeat(self.where[at] - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)]
        return tokens, np.append(0, ends)[np.searchsorted(first, offsets)]


def _encoded(vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace column text by lists of tokens and ends, the byte offset at which each token ends."""
    encoder = Encoder(vocabulary)
    for batch in batches:
        others = [c for c in batch.schema.names if c != "text"]
        for start, data, offsets in text_slices(batch.column("text"), SMALL_SLICE_BYTES):
            tokens, at = encoder.encode(data, offsets)
            ends = np.cumsum(vocabulary.sizes[tokens]) - np.repeat(offsets[:-1], np.diff(at))
            lists = [pa.ListArray.from_arrays(at.astype(np.int32), x.astype(np.int32)) for x in (tokens, ends)]
            yield pa.RecordBatch.from_arrays([*[batch.column(c).slice(start, len(at) - 1) for c in others], *lists],
                                             [*others, "tokens", "ends"])


def _rows(docs: DataFrame, text_col: str) -> DataFrame:
    names = [f"c{k}" for k in range(len(docs.columns))]
    text = names[docs.columns.index(text_col)]
    return docs.toDF(*names).withColumn("text", F.coalesce(F.col(text).cast("string"), F.lit(""))).drop(text)


def encode(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text") -> DataFrame:
    """``docs`` with the text column replaced by ``tokens`` (ids) and ``ends``.

    ``ends`` holds, for every token, the UTF-8 byte offset in the text at which it ends. A null text
    counts as empty and has no tokens. Strings that look like special tokens are ordinary text.
    Both columns take the place of input columns of their names.
    """
    docs = docs.drop(*[c for c in ("tokens", "ends") if c != text_col])
    rows = _rows(docs, text_col)
    schema = ", ".join([f"{n} {t}" for n, t in rows.dtypes if n != "text"] + ["tokens array<int>", "ends array<int>"])
    names = [c for c in docs.columns if c != text_col]
    return rows.mapInArrow(lambda batches: _encoded(vocabulary, batches), schema).toDF(*names, "tokens", "ends")


def decode(encoded: DataFrame, vocabulary: Vocabulary, tokens_col: str = "tokens") -> DataFrame:
    """``encoded`` with the tokens column replaced by ``bytes``, those that the tokens stand for. Null stays null."""
    names = [f"c{k}" for k in range(len(encoded.columns))]
    tokens = names[encoded.columns.index(tokens_col)]
    rows = encoded.toDF(*names)
    others = [n for n in names if n != tokens]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [None if x.as_py() is None else np.array(x.as_py(), np.int64) for x in batch.column(tokens)]
            found = [None if x is None else vocabulary.decode(x).tobytes() for x in ids]
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in others], pa.array(found, pa.binary())],
                                             [*others, "bytes"])

    schema = ", ".join([f"{n} {t}" for n, t in rows.dtypes if n != tokens] + ["bytes binary"])
    return rows.mapInArrow(run, schema).toDF(*[c for c in encoded.columns if c != tokens_col], "bytes")


def round_trip(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Digests of every text's tokens and of what they decode to, to compare runs and texts without storing tokens.

    Returns one row per row of ``docs``: doc_id, n_tokens, ids_sha256 (over the ids as little-endian
    unsigned 32-bit integers), decoded_sha256 (over the decoded bytes), both in lowercase hex.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _encoded(vocabulary, batches):
            tokens = batch.column("tokens")
            at, ids = tokens.offsets.to_numpy(), tokens.values.to_numpy()
            decoded, ends = vocabulary.decode(ids), batch.column("ends").values.to_numpy()
            sizes = np.where(np.diff(at) > 0, np.append(ends, 0)[at[1:] - 1], 0)
            bounds, raw = np.append(0, np.cumsum(sizes)), ids.astype("<u4")
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(np.diff(at).astype(np.int64)),
                pa.array([hashlib.sha256(raw[a:b]).hexdigest() for a, b in zip(at, at[1:])]),
                pa.array([hashlib.sha256(decoded[a:b]).hexdigest() for a, b in zip(bounds, bounds[1:])])],
                ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return rows.mapInArrow(run, "id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string") \
        .withColumnRenamed("id", "doc_id")
