"""Mixing sources to target weights by Sainte-Laguë apportionment of equal blocks of words.

A source's documents are split over shards of bounded size. In a shard they stand in a
seeded order, as one line of words cut into equal blocks. The number of blocks of the whole
mix is dealt to the sources, and each source's to its shards, by highest quotients. A shard
gives as many whole passes over its words as its quota holds, and the rest as single blocks
that the seed selects. All of it is joins, windows and aggregates over document sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrogrid.session import ensure_checkpoint_dir

#: A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Steps over the blocks of a shard; a prime, so that they visit every block once.
_STRIDE = 1000003
#: Sources that should give fewer blocks are dealt single words, which are taken in one run.
_FEW_BLOCKS = 64


def apportion(parties: DataFrame, group: Sequence[str], key: str, votes: str, seats: str) -> DataFrame:
    """Sainte-Laguë: add column ``quota``, the seats of each party, highest quotients first.

    ``seats`` holds the number of seats of the party's group, the same in all its rows. Quotients
    are votes / 1, 3, 5, ...; ties go to the smaller ``key``. Seats whose quotient is surely high
    enough are counted, not listed: at most about two rows per party are ranked.
    """
    whole = Window.partitionBy(*group)
    n, total = F.count("*").over(whole), F.sum(votes).over(whole)
    # Seats with a quotient of at least t are (votes / t + 1) / 2 rounded down, so t can be bounded.
    sure = F.when((F.col("_total") > 0) & (2 * F.col(seats) > F.col("_n")), F.floor(
        (F.col(votes) * (2 * F.col(seats) - F.col("_n")) / F.col("_total") + 1) / 2 - 1e-9)).otherwise(0)
    most = F.when(F.col("_total") > 0, F.floor(
        (F.col(votes) * (2 * F.col(seats) + F.col("_n")) / F.col("_total") + 1) / 2) + 1).otherwise(0)
    bounded = parties.withColumn("_n", n).withColumn("_total", total) \
        .withColumn("_sure", F.greatest(sure, F.lit(0)).cast("bigint")).withColumn("_most", most.cast("bigint")) \
        .withColumn("_open", F.col(seats) - F.sum("_sure").over(whole))
    open_seats = bounded.where((F.col("_most") > F.col("_sure")) & (F.col(votes) > 0)) \
        .select(*group, key, votes, "_open", F.explode(F.sequence("_sure", F.col("_most") - 1)).alias("_seat"))
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(
        F.desc(F.col(votes) / (2 * F.col("_seat") + 1)), key, "_seat"))
    won = open_seats.withColumn("_rank", rank).where("_rank <= _open") \
        .groupBy(*group, key).agg(F.count("*").alias("_won"))
    return bounded.join(won, [*group, key], "left") \
        .withColumn("quota", F.col("_sure") + F.coalesce("_won", F.lit(0))) \
        .drop("_n", "_total", "_sure", "_most", "_open", "_won")


def source_targets(sizes: DataFrame, weights: Sequence[float], limit: float) -> DataFrame:
    """Words that each source should give: its weight's share of all words, at most ``limit`` times its own.

    ``sizes`` has one row per source: source, source_size. What a source can't give is shared by
    weight among the others. Adds ``number`` (from 1, by code point, null last) and ``target``.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("number") - 1) % len(weights) + 1))
    sources = sizes.withColumn("number", F.row_number().over(order)).withColumn("weight", weight) \
        .withColumn("most", F.col("source_size") * float(limit))
    # Sources reach their limit in the order of limit / weight; the level is the words per weight of the rest.
    full = Window.orderBy(F.col("most") / F.col("weight"), "number")
    before, after = full.rowsBetween(Window.unboundedPreceding, -1), full.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) \
        / F.sum("weight").over(after)
    sources = sources.withColumn("level", level)
    common = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(everything)
    return sources.withColumn("common", common) \
        .withColumn("target", F.coalesce(F.least("most", F.col("common") * F.col("weight")), F.col("most"))) \
        .select("source", "source_size", "number", "target")


def _salted(rows: DataFrame, small: DataFrame, on: Sequence[str], salts: int = 32) -> DataFrame:
    """Join ``rows`` with one row per key of ``small``; a frequent key is spread over ``salts`` tasks."""
    spread = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return rows.withColumn("_salt", F.pmod(F.col("order"), F.lit(salts)).cast("int")) \
        .join(spread, [*on, "_salt"]).drop("_salt")


def mix_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: Sequence[float] = (5, 2, 1), limit: int = 3, block_words: int = 128,
             shard_words: int = 1 << 20, seed: int = 1) -> DataFrame:
    """How much of every document a mix of all sources takes.

    Sources, ordered by code point with null last, have ``weights`` in turn. The mix has as many
    words as ``docs``. Returns one row per row of ``docs``:

    * ``doc_id``, ``source``, ``text_key`` (a hash of the text), ``size`` in words (null text: 0);
    * ``source_size``, ``target``: words of its source, and how many of them the mix should take;
    * ``passes``: how often the whole document is taken;
    * ``parts``: word ranges taken once more, as (from, to), ends exclusive, from 0;
    * ``taken``: words taken in all, at most ``limit`` times ``size``.

    The same rows, options and seed give the same result. Rows with an equal id and text are alike,
    so it doesn't matter which of them gets which share. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    sized = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                        F.xxhash64(text).alias("text_key"),
                        F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("size")) \
        .withColumn("order", F.xxhash64(F.lit(seed), "doc_id", "text_key")).checkpoint()

    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = source_targets(sizes, weights, limit) \
        .withColumn("unit", F.when(F.col("target") < _FEW_BLOCKS * block_words, 1).otherwise(block_words)) \
        .withColumn("blocks", F.round(F.sum("target").over(Window.partitionBy("unit")) / F.col("unit")).cast("bigint"))
    sources = apportion(sources, ["unit"], "number", "target", "blocks") \
        .select("unit", "source", F.coalesce("source", F.lit("")).alias("name"), F.isnull("source").alias("unnamed"),
                "number", "source_size", "target", F.col("quota").alias("source_quota"),
                F.ceil(F.greatest("source_size", F.lit(1)) / shard_words).alias("shards")).checkpoint()

    named = sized.withColumn("name", F.coalesce("source", F.lit(""))).withColumn("unnamed", F.isnull("source"))
    placed = _salted(named, sources.drop("source"), ["name", "unnamed"]) \
        .withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "order"), "shards"))
    shards = placed.groupBy("number", "shard").agg(F.sum("size").alias("words"), F.first("source_quota").alias("source_quota"), F.first("unit").alias("unit"))
    shards = apportion(shards, ["number"], "shard", "words", "source_quota") \
        .withColumn("blocks", F.greatest(F.lit(1), F.round(F.col("words") / F.col("unit"))).cast("bigint")) \
        .withColumn("quota", F.least("quota", F.col("blocks") * limit)) \
        .withColumn("stride", F.when(F.col("unit") == 1, 1).otherwise(_STRIDE)) \
        .select("number", "shard", "words", "blocks", "stride", F.expr("quota div blocks").alias("passes"),
                F.expr("quota % blocks").alias("extra"))

    line = Window.partitionBy("number", "shard").orderBy("order", "doc_id", "text_key")
    laid = placed.drop("unit").join(shards, ["number", "shard"]) \
        .withColumn("end", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("start", F.col("end") - F.col("size"))
    blocks = F.expr("sequence(((start + 1) * blocks - 1) div words, (end * blocks - 1) div words)")

    def chosen(block: Column) -> Column:
        return F.pmod(block * F.col("stride") + F.pmod(F.hash(F.lit(seed), "number", "shard"), F.lit(1 << 30)), "blocks") < F.col("extra")

    def part(block: Column) -> Column:
        edge = lambda k: F.floor(k * F.col("words") / F.col("blocks"))
        return F.struct((F.greatest("start", edge(block)) - F.col("start")).alias("from"),
                        (F.least("end", edge(block + 1)) - F.col("start")).alias("to"))

    parts = F.when((F.col("size") > 0) & (F.col("extra") > 0), F.transform(F.filter(blocks, chosen), part)) \
        .otherwise(F.expr("array()").cast("array<struct<from:bigint,to:bigint>>"))
    taken = F.aggregate("parts", F.col("passes") * F.col("size"), lambda total, p: total + p["to"] - p["from"])
    return laid.withColumn("parts", parts).withColumn("taken", taken) \
        .select("doc_id", "source", "text_key", "size", "source_size", "target", "passes", "parts", "taken")


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    **options) -> DataFrame:
    """The documents of the mix that :func:`mix_plan` lays out, with the columns of ``docs``.

    A document that is taken several times has a row for each; one that is taken in part has
    those words only, with the white space that follows them. A text without words is never
    taken. Takes the options of :func:`mix_plan`.
    """
    plan = mix_plan(docs, id_col, text_col, source_col, **options).where("taken > 0") \
        .select(F.col("doc_id").alias("plan_id"), F.col("source").alias("plan_source"), F.col("text_key").alias("plan_key"),
                "size", "passes", "parts")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("row_id"),
                       F.col(source_col).cast("string").alias("row_source"), F.xxhash64(text).alias("row_key")) \
        .dropDuplicates(["row_id", "row_source", "row_key"])
    same = F.col("row_id").eqNullSafe(F.col("plan_id")) & (F.col("row_key") == F.col("plan_key")) \
        & F.col("row_source").eqNullSafe(F.col("plan_source"))
    rest = F.aggregate("parts", F.lit(0).cast("bigint"), lambda total, p: total + p["to"] - p["from"])
    words = F.regexp_extract_all(F.col("row")[text_col], F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    cut = F.array_join(F.flatten(F.transform("parts", lambda p: F.slice(
        F.col("words"), (p["from"] + 1).cast("int"), (p["to"] - p["from"]).cast("int")))), "")
    mixed = rows.join(plan, same) \
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("passes") + (F.size("parts") > 0).cast("int")))) \
        .withColumn("whole", (F.col("copy") <= F.col("passes")) | (rest == F.col("size"))) \
        .withColumn("words", F.when(~F.col("whole"), words)) \
        .withColumn("mixed", F.when(F.col("whole"), F.col("row")[text_col]).otherwise(cut))
    return mixed.select(*[F.col("mixed" if c == text_col else f"row.`{c}`").alias(c) for c in docs.columns])
