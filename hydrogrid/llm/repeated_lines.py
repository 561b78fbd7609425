"""Removal of repeated passages of whole lines, found by a suffix array over line ids.

Every line has an id; a document is a sequence of ids. A suffix is named by the document and
line at which it starts. Prefix doubling sorts the suffixes by their first 1, 2, 4, ... lines:
a suffix's rank for twice as many lines follows from its own rank and that of the suffix so
many lines further on. Ranks are worked out from counts, in slices, so that a line that stands
in very many documents is no burden, and suffixes that have become unique drop out.

Suffixes that share their first m lines are an interval of that order, a longest-common-prefix
interval. Doubling stops at the length at which any passage holds enough words, since longer
repeated passages are made up of overlapping ones of that length. The first copy stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrogrid.session import ensure_checkpoint_dir

_SPACE = r"[\x20\x09-\x0D]"
_WORD = r"[^\x20\x09-\x0D]+"
_DOC = ["id", "key"]


def _smaller(groups: DataFrame, within: list[str], order: str, part: Column) -> DataFrame:
    """Add ``smaller``: the sum of ``n`` over the rows of ``within`` that come before in ``order``.

    ``part`` cuts the order into slices. Sums run inside slices and then over slices, so that no
    window holds all of a large group.
    """
    sliced = groups.withColumn("part", part)
    inner = Window.partitionBy(*within, "part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    outer = Window.partitionBy(*within).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sliced.groupBy(*within, "part").agg(F.sum("n").alias("in_part")) \
        .withColumn("before", F.coalesce(F.sum("in_part").over(outer), F.lit(0))).drop("in_part")
    return sliced.withColumn("inside", F.coalesce(F.sum("n").over(inner), F.lit(0))) \
        .join(before, [*within, "part"]) \
        .withColumn("smaller", F.col("before") + F.col("inside")).drop("part", "inside", "before")


def _repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines that stand in the table more than once: id, key, line, pos, words, rank.

    ``pos`` numbers a document's lines that have words; ``rank`` sorts by line id, equal lines equal.
    """
    lines = F.filter(F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("line"), x.alias("text"))),
                     lambda x: F.rlike(x["text"], F.lit(_WORD)))
    lines = docs.select(*_DOC, F.posexplode(lines).alias("pos", "at")) \
        .select(*_DOC, "pos", "at.line", F.xxhash64("at.text").alias("line_id"),
                F.xxhash64(F.lit(1), "at.text").alias("line_check"),
                F.regexp_count("at.text", F.lit(_WORD)).alias("words")).checkpoint()
    ids = lines.groupBy("line_id", "line_check").agg(F.count("*").alias("n")).where("n > 1") \
        .withColumn("all", F.lit(0)).withColumn("order", F.struct("line_id", "line_check"))
    ranks = _smaller(ids, ["all"], "order", F.shiftright("line_id", 52)) \
        .select("line_id", "line_check", F.col("smaller").alias("rank"))
    return lines.join(ranks, ["line_id", "line_check"]).select(*_DOC, "line", "pos", "words", "rank")


def _passages(lines: DataFrame, min_words: int) -> DataFrame:
    """The shortest passages of ``min_words`` words or more from every line on and back from every line.

    Only lines that follow each other in a document and are all repeated make a passage. Returns
    id, key, pos, length. Any longer passage is a union of these.
    """
    document = Window.partitionBy(*_DOC).orderBy("pos")
    run = Window.partitionBy(*_DOC, "run")
    runs = lines.withColumn("run", F.col("pos") - F.row_number().over(document)) \
        .withColumn("end", F.sum("words").over(run.orderBy("pos").rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("start", F.col("end") - F.col("words")) \
        .withColumn("total", F.sum("words").over(run)).where(F.col("total") >= min_words)
    ahead = F.count("*").over(run.orderBy("start").rangeBetween(0, min_words - 1))
    back = F.count("*").over(run.orderBy("end").rangeBetween(-(min_words - 1), 0))
    sized = runs.withColumn("ahead", ahead).withColumn("back", back)
    return sized.where(F.col("total") - F.col("start") >= min_words).select(*_DOC, "pos", F.col("ahead").alias("length")) \
        .union(sized.where(F.col("end") >= min_words).select(*_DOC, F.col("pos") - F.col("back") + 1, "back")) \
        .distinct()


def later_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """Lines that belong to a later copy of a repeated passage.

    A passage is a run of lines, in one document, of ``min_words`` words or more; lines without
    words don't count and don't part it. Copies are ordered by id (null first), a hash of the text,
    and position. Returns one row per document with such lines: id, key (hash of the text),
    lines (their numbers, from 0, ascending). Rows with equal id and text are one document.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.xxhash64(text).alias("key"), text.alias("text")) \
        .withColumn("id", F.struct(F.isnotnull("id").alias("given"), F.coalesce("id", F.lit(0)).alias("id")))
    lines = _repeated_lines(docs).distinct().checkpoint()
    passages = _passages(lines, min_words).checkpoint()
    ranks, size, later = lines.select(*_DOC, "pos", "rank"), 1, None
    while True:
        # A passage of size to 2 * size - 1 lines is known by the ranks of its first and last size lines.
        now = passages.where((F.col("length") >= size) & (F.col("length") < 2 * size))
        last = ranks.select(*_DOC, F.col("pos").alias("last"), F.col("rank").alias("last_rank"))
        named = now.join(ranks, [*_DOC, "pos"]).withColumn("last", F.col("pos") + F.col("length") - size) \
            .join(last, [*_DOC, "last"]).withColumn("place", F.struct("id", "key", "pos"))
        interval = ["length", "rank", "last_rank"]
        first = named.groupBy(*interval).agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
        copies = named.join(first, interval).where("place > first").select(*_DOC, "pos", "length").checkpoint()
        later = copies if later is None else later.union(copies)
        if passages.where(F.col("length") >= 2 * size).isEmpty():
            break
        ahead = ranks.select(*_DOC, (F.col("pos") - size).alias("pos"), F.col("rank").alias("next"))
        pairs = ranks.join(ahead, [*_DOC, "pos"])
        groups = pairs.groupBy("rank", "next").agg(F.count("*").alias("n")).where("n > 1")
        order = _smaller(groups, ["rank"], "next", F.shiftright("next", 16))
        ranks = pairs.join(order, ["rank", "next"]) \
            .select(*_DOC, "pos", (F.col("rank") + F.col("smaller")).alias("rank")).checkpoint()
        size *= 2
    gone = later.select(*_DOC, F.explode(F.expr("sequence(pos, pos + cast(length as int) - 1)")).alias("pos")).distinct()
    return gone.join(lines, [*_DOC, "pos"]).groupBy(*_DOC).agg(F.sort_array(F.collect_set("line")).alias("lines")) \
        .select(F.when(F.col("id.given"), F.col("id.id")).alias("id"), "key", "lines")


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           min_words: int = 50) -> DataFrame:
    """``docs`` without the lines of later copies of repeated passages; see :func:`later_copies`.

    All rows and columns stay; ``removed_lines``, the numbers of the lines taken out, comes last,
    empty where there are none. A document left without words has an empty text. Text without
    removed lines stays as it is, null included. An input column ``removed_lines`` is replaced.
    """
    docs = docs.drop("removed_lines")
    found = later_copies(docs, id_col, text_col, min_words).select(F.col("id").alias("copy_id"), F.col("key").alias("copy_key"), "lines")
    text = F.col(f"row.`{text_col}`")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("bigint").alias("row_id"),
                       F.xxhash64(F.coalesce(F.col(text_col).cast("string"), F.lit(""))).alias("row_key"))
    joined = rows.join(found, F.col("row_id").eqNullSafe(F.col("copy_id")) & (F.col("row_key") == F.col("copy_key")), "left")
    parts = F.split(text, "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), "lines")
    kept = F.array_join(F.transform(stay, lambda i: F.get(parts, i)), "\n")
    kept = F.when(F.rlike(kept, F.lit(_WORD)), kept).otherwise("")
    return joined.withColumn("kept", F.when(F.isnull("lines"), text).otherwise(kept)) \
        .select(*[F.col("kept" if c == text_col else f"row.`{c}`").alias(c) for c in docs.columns],
                F.coalesce("lines", F.expr("array()").cast("array<int>")).alias("removed_lines"))
