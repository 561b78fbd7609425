"""Compare two runs of a study: every result that was added, removed or changed.

Usage::

    python -m hydrogrid.plans.run_diff store <case_dir> <run_dir>
    python -m hydrogrid.plans.run_diff compare <earlier_run_dir> <later_run_dir>

A run is stored once, in buckets of its keys and sorted by them. A run is compared many times, with
the runs before and after it, and no comparison shuffles either of the two.
"""

from __future__ import annotations

import argparse
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrogrid.case import Case

#: The value compared of each result table.
MEASURES = {"plpbar": "CMgBar", "plpcen": "CenPgen", "plplin": "LinFluP"}
KEYS = ["hydro", "id", "time"]


def store_run(case: Case, root: str, buckets: int | None = None) -> None:
    """Store the compared value of every result key under ``root``, which must not exist yet; the latest written row counts.

    Runs with equal numbers of buckets are compared without a shuffle. By default it is the number of
    shuffle partitions; a bucket should fit a task.
    """
    spark, root = case.spark, root.rstrip("/")
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    results = {"plpbar": case.bus_results, "plpcen": case.generator_results, "plplin": case.line_results}
    for table, measure in MEASURES.items():
        latest = results[table].groupBy(F.col("Hidro").alias("hydro"), "id", "time").agg(F.max_by(measure, "src_pos").alias("value"))
        name = f"run_{uuid.uuid4().hex}"
        latest.repartition(buckets, *KEYS).write.bucketBy(buckets, *KEYS).sortBy(*KEYS).option("path", f"{root}/{table}").saveAsTable(name)
        spark.sql(f"DROP TABLE {name}")  # the files stay
    spark.createDataFrame([(buckets,)], "buckets int").write.parquet(f"{root}/buckets")


def _stored(spark: SparkSession, root: str, table: str, buckets: int) -> DataFrame:
    """A stored table with its buckets declared, which a plain read of the files wouldn't know."""
    keys, name = ", ".join(KEYS), f"run_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {name} (hydro string, id bigint, time int, value double) USING parquet "
              f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {buckets} BUCKETS LOCATION '{root}/{table}'")
    found = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return found


def compare_runs(spark: SparkSession, earlier: str, later: str) -> DataFrame:
    """table_name, hydro, id, time, change ('added', 'removed' or 'changed'), old_value and new_value of all keys that differ.

    Null differs from any number; two nulls are equal, and so are two NaN.
    """
    runs = [(side, root.rstrip("/")) for side, root in (("old", earlier), ("new", later))]
    buckets = {root: spark.read.parquet(f"{root}/buckets").first()[0] for _, root in runs}
    found = []
    for table in MEASURES:
        old, new = (_stored(spark, root, table, buckets[root]).select(*KEYS, F.col("value").alias(f"{side}_value"), F.lit(True).alias(f"in_{side}"))
                    for side, root in runs)
        change = F.when(F.isnull("in_old"), "added").when(F.isnull("in_new"), "removed") \
            .when(~F.col("old_value").eqNullSafe(F.col("new_value")), "changed")
        found.append(old.join(new, KEYS, "full").withColumn("change", change).where("change is not null")
                     .select(F.lit(table).alias("table_name"), *KEYS, "change", "old_value", "new_value"))
    return reduce(DataFrame.union, found)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("step", choices=["store", "compare"])
    parser.add_argument("source", help="a case folder to store, or the earlier run")
    parser.add_argument("run", help="the new run's folder, or the later run")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--out", help="write the differences here instead of showing some")
    args = parser.parse_args(argv)
    from hydrogrid.session import build_session
    spark = build_session()
    if args.step == "store":
        store_run(Case.from_folder(spark, args.source, args.format), args.run)
    elif args.out:
        compare_runs(spark, args.source, args.run).write.parquet(args.out)
    else:
        compare_runs(spark, args.source, args.run).show(truncate=False)


if __name__ == "__main__":
    main()
