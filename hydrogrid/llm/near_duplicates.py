"""Near-duplicate documents: a Jaccard join on word n-grams by MinHash banding.

1. Documents of equal text are one text from here on; only their number is kept.
2. Every text gets MinHash values of its word n-grams, cut into bands. How many bands of
   how many rows follows from the similarity asked for and the recall to reach there.
3. Band hashes are shuffled. Texts that share one are candidates; candidates that hang
   together, directly or through others, form a candidate group.
4. Within each group the full n-gram sets are compared. Large groups are cut into blocks and
   each pair of blocks is compared by itself, so no task holds more than two blocks.
   Comparisons give counts and a spanning forest, never a row for each pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrogrid.llm.components import components
from hydrogrid.llm.words import SMALL_SLICE_BYTES, hashed_ngrams, hashed_words, mix, text_slices
from hydrogrid.session import ensure_checkpoint_dir

#: N-grams that one block of a candidate group holds at most, about (8 bytes each).
BLOCK_GRAMS = 1_000_000
#: Texts that one block holds at most, about; a comparison holds a byte for each pair of texts of two blocks.
BLOCK_TEXTS = 3_000
#: Texts that are compared with all others at once, and columns of the text-by-n-gram matrix multiplied at once.
_ROWS = 512
_COLUMNS = 1024


def banding(similarity: float, recall: float) -> tuple[int, int]:
    """Number of bands and rows per band for MinHash values.

    Takes the fewest rows for which a pair at half the similarity becomes a candidate in at
    most one case of five, and as many bands as find a pair at ``similarity`` with
    probability ``recall``.
    """
    for rows in range(1, 33):
        bands = max(1, math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows)))
        if 1 - (1 - (similarity / 2) ** rows) ** bands <= 0.2:
            break
    return bands, rows


def _band_hashes(n: int, bands: int, rows: int, seed: int):
    random = np.random.default_rng(seed)
    factors = random.integers(0, 1 << 63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    addends = random.integers(0, 1 << 63, bands * rows, dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, offsets in text_slices(batch.column("text"), SMALL_SLICE_BYTES):
                grams, at = hashed_ngrams(*hashed_words(data, offsets), n)
                count = np.diff(at)
                full = count > 0
                hashes = np.zeros((len(count), bands), np.uint64)
                if full.any():
                    for k, (factor, addend) in enumerate(zip(factors, addends)):
                        least = np.minimum.reduceat(grams * factor + addend, at[:-1][full])
                        hashes[full, k // rows] = mix(hashes[full, k // rows] ^ least)
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(start, len(count)), batch.column("key").slice(start, len(count)),
                    pa.array(count.astype(np.int64)),
                    pa.ListArray.from_arrays(
                        np.concatenate([[0], np.cumsum(full * bands)]).astype(np.int32),
                        hashes[full].ravel().view(np.int64)),
                ], ["id", "key", "grams", "bands"])
    return run


def _gram_sets(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, offsets in text_slices(batch.column("text"), SMALL_SLICE_BYTES):
                grams, at = hashed_ngrams(*hashed_words(data, offsets), n)
                sets = [np.unique(x).tobytes() for x in np.split(grams, at[1:-1])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c).slice(start, len(sets)) for c in ("key", "group", "blocks")]
                    + [pa.array(sets, pa.binary())], ["key", "group", "blocks", "grams"])
    return run


def _links(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Boolean matrix of the pairs of sets whose Jaccard similarity is ``similarity`` or more."""
    sizes = np.array([len(x) for x in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    row, column = row[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column, width = row[order], column[order], int(shared.sum())
    linked = np.zeros((len(sets), len(sets)), bool)
    for top in range(0, len(sets), _ROWS):
        # Only with texts from here on: the earlier ones have been compared with these.
        common = np.zeros((min(_ROWS, len(sets) - top), len(sets) - top), np.float32)
        for start in range(0, width, _COLUMNS):
            a, b = np.searchsorted(column, [start, start + _COLUMNS])
            at = a + np.flatnonzero(row[a:b] >= top)
            present = np.zeros((len(sets) - top, min(_COLUMNS, width - start)), np.float32)
            present[row[at] - top, column[at] - start] = 1
            common += present[:_ROWS] @ present.T
        union = sizes[top:top + _ROWS, None] + sizes[None, top:] - common
        found = common >= similarity * union - 1e-6
        linked[top:top + _ROWS, top:], linked[top:, top:top + _ROWS] = found, found.T
    return linked


def _compare(similarity: float):
    def run(unit: pa.Table) -> pa.Table:
        keys = unit.column("key").to_pylist()
        blocks = unit.column("block").to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in unit.column("grams").to_pylist()]
        linked = _links(sets, similarity)
        np.fill_diagonal(linked, False)
        if unit.column("first")[0].as_py() != unit.column("second")[0].as_py():
            linked &= blocks[:, None] != blocks[None, :]
        root = np.full(len(keys), -1)
        for start in range(len(keys)):
            if root[start] < 0:
                root[start], front = start, np.array([start])
                while len(front):
                    front = np.flatnonzero(linked[front].any(axis=0) & (root < 0))
                    root[front] = start
        return pa.table({"key": keys, "root": [keys[r] for r in root],
                         "links": pa.array(linked.sum(axis=1), pa.int64())})
    return run


def block_counts(sizes: DataFrame, block_grams: int = BLOCK_GRAMS, block_texts: int = BLOCK_TEXTS) -> DataFrame:
    """Number of blocks for each group of ``sizes``, which has a row for each text with its group and number of n-grams."""
    wanted = F.greatest(F.ceil(F.sum("grams") / block_grams), F.ceil(F.count("*") / block_texts))
    return sizes.groupBy("group").agg(wanted.cast("int").alias("blocks"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5,
                    similarity: float = 0.8, recall: float = 0.999, seed: int = 1,
                    block_grams: int = BLOCK_GRAMS, block_texts: int = BLOCK_TEXTS) -> DataFrame:
    """Near-duplicate classes of documents whose sets of ``n``-word runs are alike.

    Returns one row per row of ``docs``:

    * ``doc_id``;
    * ``class_id``: least doc_id of its class, the documents reached over links and copies;
    * ``links``: number of other texts, different from its own, with a Jaccard similarity of
      ``similarity`` or more;
    * ``copies``: number of rows with exactly its text, itself included;
    * ``text_id``: least doc_id with exactly its text; ``text_key``: MD5 of its text.

    A null text counts as empty. All texts without words that are equal are copies of each
    other and have no links. A text of fewer than ``n`` words has one run, all its words.
    Repeated rows are copies. Rows with a null doc_id take part; a class that has only such
    rows has a null class_id. Other columns are ignored; an empty table gives an empty one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    bands, rows = banding(similarity, recall)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.md5(text).alias("key"), text.alias("text"))
    hashed = docs.mapInArrow(_band_hashes(n, bands, rows, seed),
                             "id bigint, key string, grams bigint, bands array<bigint>").checkpoint()
    texts = hashed.groupBy("key").agg(F.min("id").alias("text_id"), F.count("*").alias("copies"))
    # Copies in one task collapse before the shuffle, so a text with very many copies is one row.
    buckets = hashed.select("key", F.posexplode("bands").alias("band", "hash")).distinct()
    stars = buckets.groupBy("band", "hash").agg(F.min("key").alias("a"), F.max("key").alias("other")) \
        .where("a <> other").drop("other")
    # A text has at most one star's centre per band. It and the other centres are tied to the least of them,
    # which joins the same texts with about one edge for each instead of one per band.
    centres = buckets.join(stars, ["band", "hash"]).where("a <> key").groupBy("key").agg(F.collect_set("a").alias("centres"))
    groups = components(centres.select(F.array_min("centres").alias("a"), F.explode(F.array_append("centres", F.col("key"))).alias("b"))
                        .where("a <> b"))

    sizes = hashed.groupBy("key").agg(F.min("id").alias("id"), F.max("grams").alias("grams")) \
        .join(groups.withColumnRenamed("node", "key").withColumnRenamed("root", "group"), "key").checkpoint()
    wanted = sizes.join(block_counts(sizes, block_grams, block_texts), "group").select("key", "id", "group", "blocks")
    same = (docs["key"] == wanted["key"]) & docs["id"].eqNullSafe(wanted["id"])
    sets = docs.join(wanted, same).select(docs["key"], "group", "blocks", "text").dropDuplicates(["key"]) \
        .mapInArrow(_gram_sets(n), "key string, group string, blocks int, grams binary")
    own = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    units = sets.withColumn("block", own).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("group", F.least("block", "with").alias("first"), F.greatest("block", "with").alias("second"),
                "key", "block", "grams")
    compared = units.groupBy("group", "first", "second") \
        .applyInArrow(_compare(similarity), "key string, root string, links bigint").checkpoint()

    classes = components(compared.where("key <> root").select(F.col("key").alias("a"), F.col("root").alias("b")))
    links = compared.groupBy("key").agg(F.sum("links").alias("links"))
    found = texts.join(classes.withColumnRenamed("node", "key"), "key", "left").join(links, "key", "left") \
        .select("key", "text_id", "copies", F.coalesce("root", "key").alias("root"),
                F.coalesce("links", F.lit(0)).alias("links"))
    least = found.groupBy("root").agg(F.min("text_id").alias("class_id"))
    found = found.join(least, "root")
    return hashed.select("id", "key").join(found, "key") \
        .select(F.col("id").alias("doc_id"), "class_id", "links", "copies", "text_id", F.col("key").alias("text_key"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` with one document of each near-duplicate class: that of the least id.

    Takes the options of :func:`near_duplicates` and keeps all columns. Of rows that repeat
    both id and text one stays. A class that has no id at all keeps one of its texts.
    """
    found = near_duplicates(docs, id_col, text_col, **options)
    kept = found.where(F.col("doc_id").eqNullSafe(F.col("class_id"))) \
        .groupBy("class_id", "doc_id").agg(F.min("text_key").alias("text_key"))
    kept = kept.where("class_id is not null").union(
        found.where("class_id is null").select("class_id", "doc_id", "text_key").distinct())
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("bigint").alias("row_id"),
                       F.md5(F.coalesce(F.col(text_col).cast("string"), F.lit(""))).alias("row_key"))
    same = rows["row_id"].eqNullSafe(kept["doc_id"]) & (rows["row_key"] == kept["text_key"])
    return rows.join(kept, same).dropDuplicates(["row_id", "row_key"]).select("row.*")
