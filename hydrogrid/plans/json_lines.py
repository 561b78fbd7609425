"""Series as JSON Lines folders partitioned by scenario and entity id.

``<root>/bus``, ``<root>/central`` and ``<root>/line`` each hold one file
``scenario=<n>/id=<id>/part-00000.json`` a series, with one record per line in
ascending block. Partition columns are not repeated inside the records, and
null fields are written as ``null``. The job refuses to run when any target
folder already exists, and checks all three before writing anything. An empty
file ``_SUCCESS`` in each marks that all of them are complete.

There are as many files as series, so they are written and read as named
documents: Spark's partitioned writer moves each folder in turn at the end, in
the driver, and its reader lists them all there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrogrid.case import Case
from hydrogrid.operators import series as ser
from hydrogrid.paths import path_exists
from hydrogrid.sinks import documents

KINDS = ("bus", "central", "line")


class TargetExists(FileExistsError):
    """A JSON Lines target folder is already there."""


def _files(series: DataFrame, kind: str) -> DataFrame:
    """(path, body) of each series' file; a group is one series of at most T rows."""
    fields = [c for c in series.columns if c not in ("scenario", "id")]
    line = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    lines = F.sort_array(F.collect_list(F.struct("time", line.alias("record"))))["record"]
    return series.groupBy("scenario", "id").agg(F.concat(F.array_join(lines, "\n"), F.lit("\n")).alias("body")) \
        .select(F.format_string(f"{kind}/scenario=%d/id=%d/part-00000.json", "scenario", "id").alias("path"), "body")


def write_series_json_lines(case: Case, root: str) -> None:
    spark = case.spark
    base = root.rstrip("/")
    taken = [f"{base}/{k}" for k in KINDS if path_exists(spark, f"{base}/{k}")]
    if taken:
        raise TargetExists(f"targets already exist: {taken}")
    series = (ser.bus_series(case), ser.generator_series(case), ser.line_series(case))
    documents.write_documents(reduce(DataFrame.union, map(_files, series, KINDS)), base)
    documents.write_documents(spark.createDataFrame([(f"{k}/_SUCCESS", "") for k in KINDS], "path string, body string"), base)


def read_series_json_lines(spark: SparkSession, root: str) -> DataFrame:
    """kind, scenario, id, time, record (the stored JSON object) for every written record."""
    place = lambda k: F.regexp_extract("path", r"^(\w+)/scenario=(\d+)/id=(-?\d+)/", k)
    lines = documents.read_documents(spark, root, KINDS) \
        .select(place(1).alias("kind"), place(2).cast("int").alias("scenario"), place(3).cast("long").alias("id"),
                F.explode(F.split("body", "\n")).alias("record")).where("record <> ''")
    return lines.select("kind", "scenario", "id", F.get_json_object("record", "$.time").cast("int").alias("time"), "record")
