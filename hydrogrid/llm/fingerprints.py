"""SimHash fingerprints of texts, and the search for fingerprints that differ in few bits.

Every word votes with its weight on each of 64 bits, for or against, as its hash has the bit or
not; the fingerprint has the bits that win. Long words weigh more than short ones, which are the
same in most texts. All of it is built-in functions, aggregates and joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
#: A word weighs the third power of its length, of this length at most.
LONGEST = 8


def fingerprints(texts: DataFrame, keys: Sequence[str], text_col: str = "text") -> DataFrame:
    """The fingerprint of every text: ``keys`` and ``fingerprint``, 64 bits as a bigint.

    ``keys`` must tell different texts apart; rows that are equal in them and in the text make one
    row. Equal texts have equal fingerprints. A null text, and any without words, has 0.
    """
    words = F.explode(F.split(F.coalesce(F.col(text_col).cast("string"), F.lit("")), r"[\x20\x09-\x0D]+"))
    size = F.least(F.char_length("_word"), F.lit(LONGEST)).cast("bigint")
    votes = texts.select(*keys, words.alias("_word")) \
        .select(*keys, F.xxhash64("_word").alias("_hash"), (size * size * size).alias("_weight"))
    sums = [F.sum(F.when(F.shiftright("_hash", k).bitwiseAND(1) == 1, F.col("_weight")).otherwise(-F.col("_weight"))).alias(f"_{k}")
            for k in range(BITS)]
    bits = [F.when(F.col(f"_{k}") > 0, F.lit(1 << k if k < 63 else -(1 << 63))).otherwise(F.lit(0)) for k in range(BITS)]
    fingerprint = bits[0]
    for bit in bits[1:]:
        fingerprint = fingerprint.bitwiseOR(bit)
    return votes.groupBy(*keys).agg(*sums).select(*keys, fingerprint.cast("bigint").alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of the bits in which two fingerprints agree, from 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as 16 hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def within_radius(queries: DataFrame, known: DataFrame, radius: int = 3, blocks: int = 5) -> DataFrame:
    """All pairs of a fingerprint of ``queries`` and a different one of ``known`` at most ``radius`` bits apart.

    Both have a column ``fingerprint``; repeated values count once. Fingerprints are cut into
    ``blocks`` blocks. If two differ in at most ``radius`` bits, they agree in all but ``radius``
    blocks, so a table for every choice of the other blocks, with those as its key, finds each pair.
    Returns fingerprint, found, distance, each pair once.
    """
    if not 0 <= radius < blocks:
        raise ValueError("there must be more blocks than bits that may differ")
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    masks = [sum(((1 << edges[b + 1]) - (1 << edges[b])) for b in kept) for kept in combinations(range(blocks), blocks - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]

    def tables(rows: DataFrame, name: str) -> DataFrame:
        keys = F.array(*[F.col(name).bitwiseAND(F.lit(m).cast("bigint")) for m in signed])
        return rows.select(F.col("fingerprint").alias(name)).where(F.isnotnull(name)).distinct() \
            .select(name, F.posexplode(keys).alias("table", "key"))

    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("found")))
    return tables(queries, "fingerprint").join(tables(known, "found"), ["table", "key"]) \
        .where((F.col("fingerprint") != F.col("found")) & (distance <= radius)) \
        .select("fingerprint", "found", distance.alias("distance")).distinct()
