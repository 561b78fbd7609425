"""Keep a stored results table current as deliveries of rows arrive.

The stored table is Parquet partitioned by ``hydro`` (the cleaned hydrology
label). Merging a delivery touches only the hydrologies it carries: their old
rows are read (partition pruning), combined with the delivery, reduced to the
latest written row per key (greatest ``src_pos``; a null measure replaces an
earlier value), checkpointed to cut the read of the target, and written back
with dynamic partition overwrite. Other hydrologies are not rewritten.

Replaying a delivery, or splitting the same rows into other batches, gives
the same table, since the winning row of each key depends only on the set of
rows seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrogrid import schemas
from hydrogrid.paths import path_exists
from hydrogrid.session import ensure_checkpoint_dir
from hydrogrid.sources import load_bus_results, load_generator_results

KEYS = ["hydro", "id", "time"]
BUS_COLUMNS = ["TipoEtapa", "BarName", "CMgBar", "DemBarP", "DemBarE", "PerBarP", "PerBarE",
               "BarRetP", "BarRetE"]
GENERATOR_COLUMNS = ["CenName", "tipo", "bus_id", "BarName", "CenQgen", "CenPgen", "CenCVar"]


def bus_delivery(raw: DataFrame) -> DataFrame:
    """Typed plpbar rows -> rows of the stored bus table."""
    return load_bus_results(raw).select(F.col("Hidro").alias("hydro"), "id", "time",
                                        *BUS_COLUMNS, "src_pos")


def generator_delivery(raw: DataFrame) -> DataFrame:
    """Typed plpcen rows -> rows of the stored generator table."""
    return load_generator_results(raw).select(F.col("Hidro").alias("hydro"), "id", "time",
                                              *GENERATOR_COLUMNS, "src_pos")


def merge_delivery(spark: SparkSession, table: str, delivery: DataFrame,
                   columns: list[str]) -> None:
    """Merge ``delivery`` (rows of the stored layout) into the table at ``table``."""
    ensure_checkpoint_dir(spark)
    rows = delivery.select(*KEYS, *columns, "src_pos")
    if path_exists(spark, table):
        touched = rows.select("hydro").distinct()
        old = spark.read.schema(rows.schema).parquet(table).join(touched, "hydro", "left_semi") \
            .select(*KEYS, *columns, "src_pos")
        rows = old.unionByName(rows)
    latest = (rows.groupBy(*KEYS)
              .agg(*[F.max_by(c, "src_pos").alias(c) for c in columns],
                   F.max("src_pos").alias("src_pos")))
    # Cut the lineage back to the target so that it can be overwritten.
    merged = latest.checkpoint(eager=True)
    # One file a hydrology, but large ones are split into tasks of the advisory size.
    (merged.hint("rebalance", "hydro").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("hydro").parquet(table))


def read_table(spark: SparkSession, table: str, columns: list[str]) -> DataFrame:
    """The stored table; ``columns`` names those of its layout. Labels stay text, also when they look like numbers."""
    types = {f.name: f.dataType.simpleString() for name in ("plpbar", "plpcen") for f in schemas.INPUTS[name].fields}
    layout = ["hydro string", *[f"{c} {types[c]}" for c in ("id", "time", *columns, "src_pos")]]
    return spark.read.schema(", ".join(layout)).parquet(table).select(*KEYS, *columns, "src_pos")
