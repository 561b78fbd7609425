"""Exact records of CSV files of any size: quoted text as written, records that span lines, and their places.

Files are read as lines by as many tasks as they have splits, and stored once. A line is inside
quotes if the lines before it in its file hold an odd number of quote characters. Both this and
line numbers come from counts per split, added up over the splits, and from the order within one.
So the way in which files are split changes nothing, and no task reads a whole file.
"""

from __future__ import annotations

import codecs

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrogrid.session import scratch_path

_ENCODINGS = {"utf-8": "UTF-8", "iso8859-1": "ISO-8859-1", "ascii": "US-ASCII"}


class OpenQuote(ValueError):
    """A file ends inside a quoted field."""


def charset(encoding: str) -> str:
    """Spark's name of an encoding in which a byte 10 is always a line feed; fails for others."""
    known = _ENCODINGS.get(codecs.lookup(encoding).name)
    if known is None:
        raise ValueError(f"encoding {encoding!r} isn't supported; use one of {sorted(_ENCODINGS.values())}")
    return known


def _stored(df: DataFrame, label: str) -> DataFrame:
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def csv_records(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Records of a CSV file, or of all files of a folder in the order of their names, without their headers.

    Returns ``src_pos`` (orders the records), ``file``, ``line`` (the file's line on which the record
    starts, the header being line 1) and ``record``, the text without its line end. Blank lines between records are
    skipped. Fields with separators, quotes or line feeds must be quoted, and quotes in them doubled.
    """
    known = charset(encoding)
    text = F.col("value") if known == "UTF-8" else F.decode(F.col("value").cast("binary"), known)
    lines = _stored(spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"), text.alias("record"),
        F.pmod(F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit(""))), F.lit(2)).alias("odd")), "csv-lines")

    before = lambda *keys: Window.partitionBy(*keys).orderBy("file", "split").rowsBetween(Window.unboundedPreceding, -1)
    start = lambda name, *keys: F.coalesce(F.sum(name).over(before(*keys)), F.lit(0))
    splits = lines.groupBy("file", "split").agg(F.min("row").alias("first"), F.count("*").alias("lines"), F.sum("odd").alias("quotes"))
    splits = _stored(splits.select("file", "split", "first", "quotes", start("lines").alias("all_before"), start("lines", "file").alias("lines_before"),
                                   start("quotes", "file").alias("quotes_before")), "csv-splits")
    quotes = splits.groupBy("file").agg(F.sum("quotes").alias("quotes")).groupBy(F.col("quotes") % 2 == 1).agg(F.min("file"), F.max("quotes")).collect()
    for is_open, file, _ in quotes:
        if is_open:
            raise OpenQuote(f"{file} ends inside a quoted field")

    place = F.col("row") - F.col("first")
    numbered = lines.join(splits.drop("quotes"), ["file", "split"]) \
        .withColumns({"src_pos": place + F.col("all_before"), "line": place + F.col("lines_before") + 1})
    if any(most for _, _, most in quotes):
        earlier = Window.partitionBy("file", "split").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
        numbered = numbered.withColumn("opened", F.col("quotes_before") + F.coalesce(F.sum("odd").over(earlier), F.lit(0))) \
            .withColumn("quote", F.when(F.col("opened") % 2 == 1, F.col("opened")).when(F.col("odd") == 1, F.col("opened") + 1))
        parts = F.sort_array(F.collect_list(F.struct("src_pos", "line", "record")))
        spanning = numbered.where("quote is not null").groupBy("file", "quote").agg(parts.alias("parts")) \
            .select(F.col("parts")[0]["src_pos"].alias("src_pos"), "file", F.col("parts")[0]["line"].alias("line"), F.array_join("parts.record", "\n").alias("record"))
        numbered = numbered.where("quote is null").select("src_pos", "file", "line", "record").union(spanning)
    return numbered.select("src_pos", "file", "line", F.regexp_replace("record", r"\r\z", "").alias("record")).where("line > 1 and record <> ''")


def with_fields(records: DataFrame, names: list[str], sep: str = ",") -> DataFrame:
    """Replace ``record`` by its fields as text, an empty one as null, and ``misfit``: the record if it has another number of fields."""
    schema = ", ".join([f"c{k} string" for k in range(len(names))] + ["misfit string"])
    options = {"sep": sep, "quote": '"', "escape": '"', "multiLine": "true", "columnNameOfCorruptRecord": "misfit", "maxCharsPerColumn": "-1",
               "maxColumns": str(len(names) + 10_000)}
    fields = records.withColumn("fields", F.from_csv("record", schema, options))
    return fields.select(*[c for c in records.columns if c != "record"], *[F.nullif(f"fields.c{k}", F.lit("")).alias(name) for k, name in enumerate(names)],
                         F.col("fields.misfit").alias("misfit"))
