"""Nearest vectors by inner product: inverted lists scanned by adaptive distance tests.

Vectors are lengthened by one dimension so that the largest inner product is the least distance,
and rotated at random, so that the distance over the first dimensions estimates the whole. Lists
of near vectors are stored in blocks of bounded size, dimension by dimension. A query scans the
blocks of its nearest lists a few dimensions at a time and abandons a candidate as soon as a
hypothesis test on the partial distance says that it can't be among the nearest. What remains is
scored on the original vectors.

Lists are probed in waves, each four times as long as the one before. The k-th best score of a wave
is the limit of the next, whose blocks return only what reaches it. So a query gathers a few times k
rows a wave, not k rows from every list that it probes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrogrid.session import ensure_checkpoint_dir

#: Dimensions that are added to partial distances between two tests.
_STEP = 16
#: Width of the test: greater means fewer wrong abandonments and more work.
_EPSILON = 2.1
#: Lists that a query probes in the first wave; every later wave ends at this many times as many.
_FIRST_WAVE, _WAVE_GROWTH = 2, 4


@dataclass(frozen=True)
class Index:
    """Rotation and list centres, fitted on a sample; ``longest`` bounds the vectors' lengths."""

    rotation: np.ndarray
    centres: np.ndarray
    longest: float
    probes: int

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """Lengthened and rotated vectors, whose distances fall as inner products with queries rise."""
        rest = np.maximum(self.longest ** 2 - (vectors ** 2).sum(axis=1), 0)
        return np.column_stack([vectors, np.sqrt(rest)]) @ self.rotation

    def place_queries(self, vectors: np.ndarray) -> np.ndarray:
        """Queries get length 1 and nothing in the new dimension; neither changes their order of neighbours."""
        unit = vectors / np.sqrt((vectors ** 2).sum(axis=1, keepdims=True))
        return np.column_stack([unit * self.longest, np.zeros(len(vectors))]) @ self.rotation


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a ** 2).sum(axis=1)[:, None] - 2 * a @ b.T + (b ** 2).sum(axis=1)[None, :]


def valid_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """id and vector of the rows that can be compared: no null, no component null or not finite, not all zero.

    Of rows with the same id, the one with the least vector counts; vectors of another length than
    most are an error of the caller's.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col(id_col).cast("bigint").alias("id"), vector.alias("vector")) \
        .where(F.isnotnull("id") & F.isnotnull("vector")).where(finite & F.exists("vector", lambda x: x != 0)) \
        .groupBy("id").agg(F.min("vector").alias("vector"))


def fit_index(valid: DataFrame, k: int, recall: float = 0.95, list_rows: int = 1024, most_lists: int = 1024,
              sample_rows: int = 20_000, seed: int = 1) -> Index | None:
    """Fit an index for rows of :func:`valid_vectors` on at most ``sample_rows`` of them, chosen by hash.

    The number of probed lists is the least that finds ``recall`` of the true neighbours in the
    sample, where neighbours are farther apart than among all rows. None if there are no rows.
    """
    count, longest = valid.agg(F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()
    if not count:
        return None
    rows = valid.orderBy(F.xxhash64(F.lit(seed), "id"), "id").limit(sample_rows).select("vector").toArrow()
    sample = np.concatenate([c.values.to_numpy(zero_copy_only=False) for c in rows.column(0).chunks]).reshape(len(rows), -1)
    random = np.random.default_rng(seed)
    rotation = np.linalg.qr(random.standard_normal((sample.shape[1] + 1,) * 2))[0]
    index = Index(rotation, np.zeros((1, len(rotation))), float(np.sqrt(longest)), 1)
    placed = index.place(sample)
    lists = int(min(most_lists, max(1, count // list_rows), max(1, len(sample) // 16)))
    centres = placed[random.choice(len(placed), lists, replace=False)]
    for _ in range(8):
        nearest = _distances(placed, centres).argmin(axis=1)
        size = np.bincount(nearest, minlength=lists)
        total = np.zeros_like(centres)
        np.add.at(total, nearest, placed)
        centres = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], centres)
    home = _distances(placed, centres).argmin(axis=1)
    asked = random.choice(len(sample), min(256, len(sample)), replace=False)
    queries = index.place_queries(sample[asked])
    apart = _distances(queries, placed)
    apart[np.arange(len(asked)), asked] = np.inf
    near = np.argsort(apart, axis=1)[:, :max(1, min(k, len(sample) - 1))]
    order = np.argsort(np.argsort(_distances(queries, centres), axis=1), axis=1)
    needed = np.sort(np.take_along_axis(order, home[near], axis=1).ravel())
    probes = int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))]) + 1
    return Index(rotation, centres, index.longest, probes)


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("vector")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _assign(index: Index, queries: bool):
    """Each vector's nearest list, or for queries all lists to probe, nearest first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, 2048) for k in range(0, len(batch), 2048)):
                vectors = _vectors(part)
                apart = _distances((index.place_queries if queries else index.place)(vectors), index.centres)
                count = min(index.probes if queries else 1, len(index.centres))
                lists = np.argsort(apart, axis=1)[:, :count].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("vector"),
                     pa.ListArray.from_arrays(np.arange(0, lists.size + 1, count, dtype=np.int32), lists.ravel())],
                    ["id", "vector", "lists"])
    return run


def _scan(query: np.ndarray, columns: np.ndarray, k: int, limit: float) -> np.ndarray:
    """Candidates (columns of ``columns``) that may be among the ``k`` nearest of this block and within ``limit``."""
    size, count = columns.shape
    if count > 2 * k:
        seed = ((columns[:, :2 * k] - query[:, None]) ** 2).sum(axis=0)
        limit = min(limit, np.partition(seed, k - 1)[k - 1] * (1 + 1e-9))
    if limit == np.inf:
        return np.arange(count)
    alive, partial = np.arange(count), np.zeros(count)
    for start in range(0, size, _STEP):
        end = min(start + _STEP, size)
        block = columns[start:end] if len(alive) == count else columns[start:end, alive]
        partial = partial + ((block - query[start:end, None]) ** 2).sum(axis=0)
        # With rotated vectors, end / size of the distance is expected here; the test allows for its spread.
        bound = limit if end == size else limit * end / size * (1 + _EPSILON / np.sqrt(end)) ** 2
        stay = partial <= bound
        alive, partial = alive[stay], partial[stay]
    return alive


def _search(index: Index, k: int):
    def run(unit: pa.Table) -> pa.Table:
        unit = unit.combine_chunks()
        asks = unit.column("asks").to_numpy(zero_copy_only=False)
        ids = unit.column("id").to_numpy()
        vectors = unit.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
        floors = unit.column("floor").to_numpy(zero_copy_only=False)[asks]
        known, known_ids = vectors[~asks], ids[~asks]
        order = np.argsort(known_ids)
        known, known_ids = known[order], known_ids[order]
        columns = np.ascontiguousarray(index.place(known).T) if len(known) else np.zeros((len(index.rotation), 0))
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for query_id, query, placed, floor in zip(ids[asks], vectors[asks], index.place_queries(vectors[asks]), floors):
            # The squared distance of a vector that scores ``floor``, and a little for rounding.
            far = 2 * index.longest * (index.longest - floor / np.sqrt((query ** 2).sum()))
            near = _scan(placed, columns, k + 1, far + 1e-9 * index.longest ** 2)
            near = near[known_ids[near] != query_id]
            score = (known[near] * query).sum(axis=1)
            near, score = near[score >= floor], score[score >= floor]
            best = np.lexsort((known_ids[near], -score))[:k]
            found.append((np.full(len(best), query_id), known_ids[near][best], score[best]))
        query_ids, near_ids, scores = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
        return pa.table({"query_id": pa.array(query_ids, pa.int64()), "vec_id": pa.array(near_ids, pa.int64()),
                         "score": pa.array(scores, pa.float64())})
    return run


def nearest(vectors: DataFrame, is_query: str, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            block_rows: int = 4096, **options) -> DataFrame:
    """The ``k`` rows with the largest inner product for every row that meets the SQL condition ``is_query`` on ``id``.

    Returns query_id, rank (from 1), vec_id, score: the inner product of the original vectors in
    double precision; ties go to the smaller vec_id, and a row isn't its own neighbour. Search is
    approximate; ``options`` go to :func:`fit_index`. Rows that :func:`valid_vectors` leaves out take
    no part. Queries and lists are cut into blocks of about ``block_rows``, so a list that holds
    very many rows is the work of many tasks.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    valid = valid_vectors(vectors, id_col, vector_col).checkpoint()
    schema = "query_id bigint, vec_id bigint, score double"
    index = fit_index(valid, k, **options)
    if index is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    placed = "id bigint, vector array<double>, lists array<int>"
    known = valid.mapInArrow(_assign(index, False), placed).select("id", "vector", F.col("lists")[0].alias("list")).checkpoint()
    asked = valid.where(is_query).mapInArrow(_assign(index, True), placed).checkpoint()
    # One row per list, at most ``most_lists``.
    known_blocks = known.groupBy("list").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("known_blocks")).checkpoint()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    best, start, length = spark.createDataFrame([], schema), 0, _FIRST_WAVE
    while start < index.probes:
        # Before k rows are found, any score is welcome.
        floor = best.groupBy("query_id").agg(F.min("score").alias("floor"), F.count("*").alias("found")) \
            .where(F.col("found") == k).select(F.col("query_id").alias("id"), "floor")
        wave = asked.select("id", "vector", F.explode(F.slice("lists", start + 1, length)).alias("list")) \
            .join(floor, "id", "left").select("id", "vector", "list", F.coalesce("floor", F.lit(float("-inf"))).alias("floor"))
        found = _blocks(known, wave, known_blocks, block_rows).groupBy("list", "a", "b").applyInArrow(_search(index, k), schema)
        best = best.union(found).withColumn("rank", rank).where(F.col("rank") <= k).select(*best.columns).checkpoint()
        start, length = start + length, (start + length) * (_WAVE_GROWTH - 1)
    return best.withColumn("rank", rank).select("query_id", "rank", "vec_id", "score")


def _blocks(known: DataFrame, asked: DataFrame, known_blocks: DataFrame, block_rows: int) -> DataFrame:
    """Both sides of every list, cut so that each pair (a, b) of a list's blocks is a group of bounded size."""
    blocks = F.broadcast(known_blocks.join(
        asked.groupBy("list").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("asked_blocks")), "list"))
    number = lambda total: F.pmod(F.xxhash64("id"), F.col(total)).cast("int")
    every = lambda total: F.explode(F.sequence(F.lit(0), F.col(total) - 1))
    return known.join(blocks, "list").select("list", number("known_blocks").alias("a"), every("asked_blocks").alias("b"),
                                             "id", "vector", F.lit(0.0).alias("floor"), F.lit(False).alias("asks")) \
        .union(asked.join(blocks, "list").select("list", every("known_blocks").alias("a"), number("asked_blocks").alias("b"),
                                                 "id", "vector", "floor", F.lit(True).alias("asks")))
