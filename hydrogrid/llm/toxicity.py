"""Toxicity of texts by a chain of linear classifiers.

Each category has a logistic regression on the words of a text, on the beginnings of its words
and on the probabilities of the categories before it in the chain. For training, those
probabilities come from models that haven't seen the text (out-of-fold), as they will be for
new texts. The chain is fitted on a bounded sample of labelled texts and then applied to all.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrogrid.llm.words import SMALL_SLICE_BYTES, mix, span_hasher, text_slices, word_spans

#: Bytes of a word's beginnings that are features beside the whole word.
STEMS = (4, 5)
_SLOTS = 20


@dataclass(frozen=True)
class Link:
    """One category's model: its word features (sorted), their weights, those of earlier categories, the constant."""

    category: str
    features: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    constant: float


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row number and 32-bit hash of every word and beginning of a word."""
    first, stop, at = word_spans(data, offsets, symbols=True)
    hashed = span_hasher(data)
    row = np.repeat(np.arange(len(at) - 1, dtype=np.int64), np.diff(at))
    kinds = [(row, hashed(first, stop) >> np.uint64(32))]
    for size in STEMS:
        long = stop - first > size
        kinds.append((row[long], (hashed(first[long], first[long] + size) + np.uint64(size << 32)) >> np.uint64(32)))
    return np.concatenate([r for r, _ in kinds]), np.concatenate([h for _, h in kinds]).astype(np.uint32)


def _feature_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, data, offsets in text_slices(pc.utf8_lower(batch.column("text")), SMALL_SLICE_BYTES):
            row, feature = _features(data, offsets)
            pairs = np.unique(row.astype(np.uint64) << np.uint64(32) | feature)
            cuts = np.searchsorted(pairs, np.arange(1, len(offsets) - 1, dtype=np.uint64) << np.uint64(32))
            sets = [x.astype(np.uint32).tobytes() for x in np.split(pairs, cuts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(start, len(sets)), batch.column("labels").slice(start, len(sets)),
                 pa.array(sets, pa.binary())], ["id", "labels", "features"])


def _fit(x: np.ndarray, y: np.ndarray, penalty: float) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton's method; the last column of ``x`` is constant."""
    weights, ridge = np.zeros(x.shape[1], np.float64), np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights.astype(x.dtype), -30, 30)))
        slope = x.T @ (p - y).astype(x.dtype) + ridge * weights
        curve = (x * (p * (1 - p)).astype(x.dtype)[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curve.astype(np.float64), slope)
        weights -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-3:
            break
    return weights


def _arrays(rows: pa.Table) -> Iterator[np.ndarray]:
    for chunk in rows.column("features").chunks:
        yield from (np.frombuffer(x.as_buffer(), np.uint32) for x in chunk)


def _common(features: np.ndarray, least: int = 3) -> np.ndarray:
    """The features that stand at least ``least`` times in ``features``, sorted; sorts ``features`` in place."""
    features.sort()
    return np.unique(features[least - 1:][features[least - 1:] == features[:max(0, len(features) - least + 1)]])


def _slots(names: np.ndarray, features: np.ndarray) -> np.ndarray:
    """The place of each feature in the sorted ``names``, or -1."""
    if not len(names):
        return np.full(len(features), -1, np.int32)
    at = np.minimum(np.searchsorted(names, features), len(names) - 1).astype(np.int32)
    at[names[at] != features] = -1
    return at


def _select(total: np.ndarray, hits: np.ndarray, share: float, most: int) -> np.ndarray:
    """The features whose share of texts differs most surely from ``share``, that of the whole class."""
    score = np.abs(hits - share * total) / np.sqrt(total * share * (1 - share) + 1)
    best = np.argsort(-score, kind="stable")[:most]
    return np.sort(best[score[best] > 2])


def fit_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str] = ("quality", "toxic"),
              id_col: str = "doc_id", text_col: str = "text", most_rows: int = 20_000, most_features: int = 256,
              folds: int = 3, penalty: float = 0.3, seed: int = 1) -> list[Link]:
    """Fit one model per category of ``labels`` (columns of 0 and 1), in the given order.

    At most ``most_rows`` labelled documents are used, a random choice by ``seed``; this bounds what
    reaches the driver: of documents or labels that share an id, one counts. Rows with a null label
    are not used. A category with only one value among them gets a constant model; without any
    labelled document it says 0.
    """
    known = [F.col(c).cast("int") for c in categories]
    sample = labels.select(F.col(id_col).cast("bigint").alias("label_id"), F.array(*known).alias("labels")) \
        .where(F.col("label_id").isNotNull() & F.forall("labels", F.isnotnull)) \
        .groupBy("label_id").agg(F.min("labels").alias("labels")).orderBy(F.xxhash64(F.lit(seed), "label_id"), "label_id").limit(most_rows)
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")) \
        .join(F.broadcast(sample), F.col("id") == F.col("label_id")).select("id", "labels", "text") \
        .mapInArrow(_feature_sets, "id bigint, labels array<int>, features binary") \
        .groupBy("id").agg(F.min(F.struct("labels", "features")).alias("one")).select("id", "one.*").toArrow()
    values = np.array(rows.column("labels").to_pylist(), np.float64).reshape(len(rows), len(categories))
    fold = mix(np.array(rows.column("id").to_pylist(), np.int64).view(np.uint64) + np.uint64(seed)) % np.uint64(folds)
    # Features are compared a sixteenth at a time, which keeps the driver's memory near that of the sample.
    names = np.concatenate([_common(np.concatenate([np.zeros(0, np.uint32), *[x[slice(*np.searchsorted(x, part))] for x in _arrays(rows)]]))
                            for part in ((np.uint64(k << 28), np.uint64(k + 1 << 28)) for k in range(16))])
    counts = np.zeros((len(categories) + 1, len(names)), np.int32)
    for labelled, features in zip(values, _arrays(rows)):
        found = _slots(names, features)
        counts[np.ix_(np.append(True, labelled > 0), found[found >= 0])] += 1

    chain, earlier = [], np.zeros((len(values), 0), np.float32)
    for k, category in enumerate(categories):
        y = values[:, k]
        if not len(y) or y.min() == y.max():
            constant = 30.0 if len(y) and y[0] else -30.0
            chain.append(Link(category, np.zeros(0, np.uint32), np.zeros(0), np.zeros(k), constant))
            earlier = np.column_stack([earlier, np.full(len(y), float(constant > 0), np.float32)])
            continue
        chosen = names[_select(counts[0], counts[k + 1], y.mean(), most_features)]
        x = np.zeros((len(y), len(chosen) + k + 1), np.float32)
        for number, features in enumerate(_arrays(rows)):
            found = _slots(chosen, features)
            x[number, found[found >= 0]] = 1
        x[:, len(chosen):-1] = earlier
        x[:, -1] = 1
        unseen = np.full(len(y), y.mean())
        for f in range(folds if k + 1 < len(categories) else 0):
            held = fold == f
            if held.any() and len(set(y[~held])) == 2:
                unseen[held] = 1 / (1 + np.exp(-np.clip(x[held] @ _fit(x[~held], y[~held], penalty).astype(x.dtype), -30, 30)))
        weights = _fit(x, y, penalty)
        chain.append(Link(category, chosen, weights[:len(chosen)], weights[len(chosen):-1], float(weights[-1])))
        earlier = np.column_stack([earlier, unseen.astype(np.float32)])
    del rows
    pa.default_memory_pool().release_unused()
    return chain


def _probabilities(chain: Sequence[Link]):
    known = np.unique(np.concatenate([x.features for x in chain]))
    likely = np.zeros(1 << _SLOTS, bool)
    likely[known >> np.uint32(32 - _SLOTS)] = True
    weights = np.zeros((len(chain), len(known) + 1))
    for k, link in enumerate(chain):
        weights[k, np.searchsorted(known, link.features)] = link.weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, offsets in text_slices(pc.utf8_lower(batch.column("text")), SMALL_SLICE_BYTES):
                count = len(offsets) - 1
                row, feature = _features(data, offsets)
                near = likely[feature >> np.uint32(32 - _SLOTS)]
                row, feature = row[near], feature[near]
                slot = _slots(known, feature)
                pairs = np.unique(row[slot >= 0] * (len(known) + 1) + slot[slot >= 0])
                row, slot = np.divmod(pairs, len(known) + 1)
                found = np.zeros((count, len(chain)))
                for k, link in enumerate(chain):
                    score = np.bincount(row, weights=weights[k, slot], minlength=count) + link.constant
                    score += found[:, :k] @ link.earlier
                    found[:, k] = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c).slice(start, count) for c in batch.schema.names if c != "text"],
                     *[pa.array(found[:, k]) for k in range(len(chain))]],
                    [*[c for c in batch.schema.names if c != "text"], *[f"p{k}" for k in range(len(chain))]])
    return run


def category_probabilities(docs: DataFrame, chain: Sequence[Link], id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, and the probability of each category of ``chain`` under its name.

    A null text counts as empty. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    scored = rows.mapInArrow(_probabilities(chain), "id bigint, " + ", ".join(f"p{k} double" for k in range(len(chain))))
    return scored.select(F.col("id").alias("doc_id"), *[F.col(f"p{k}").alias(x.category) for k, x in enumerate(chain)])


def without_toxic(docs: DataFrame, chain: Sequence[Link], category: str = "toxic", threshold: float = 0.5,
                  text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose probability of ``category`` is below ``threshold``, with all their columns."""
    names = [f"c{k}" for k in range(len(docs.columns))]
    rows = docs.toDF(*names)
    text = F.coalesce(F.col(names[docs.columns.index(text_col)]).cast("string"), F.lit(""))
    number = [x.category for x in chain].index(category)
    kept = rows.withColumn("text", text)
    schema = ", ".join(f"{n} {t}" for n, t in rows.dtypes) + ", " + ", ".join(f"p{k} double" for k in range(len(chain)))
    scored = kept.mapInArrow(_probabilities(chain), schema)
    return scored.where(F.col(f"p{number}") < threshold).select(names).toDF(*docs.columns)
