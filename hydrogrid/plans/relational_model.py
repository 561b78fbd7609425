"""The relational job: load results and key catalogs, write the three dynamic tables.

Usage::

    python -m hydrogrid.plans.relational_model <case_dir> <out_dir> [--format csv]

Each table is written as Parquet under ``<out_dir>/<table>``, replacing an
earlier copy, sorted by (hydro, catalog id, time); the inputs and the written
tables are then registered as SQL views.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrogrid.case import Case
from hydrogrid.operators import relational
from hydrogrid.plans.views import register_views

DYNAMIC_TABLES = ("bar_dynamic", "cen_dynamic", "lin_dynamic")


def write_relational_model(case: Case, out_dir: str) -> DataFrame:
    """Write bar_dynamic, cen_dynamic and lin_dynamic; return (table_name, row_count)."""
    spark = case.spark
    builders = {"bar_dynamic": relational.bar_dynamic, "cen_dynamic": relational.cen_dynamic,
                "lin_dynamic": relational.lin_dynamic}
    out = out_dir.rstrip("/")
    for name in DYNAMIC_TABLES:
        builders[name](case).write.mode("overwrite").parquet(f"{out}/{name}")
    register_views(case)
    counts = []
    for name in DYNAMIC_TABLES:
        saved = spark.read.parquet(f"{out}/{name}")
        saved.createOrReplaceTempView(name)
        counts.append(saved.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("case_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    args = parser.parse_args(argv)
    from hydrogrid.session import build_session
    spark = build_session()
    case = Case.from_folder(spark, args.case_dir, args.format)
    write_relational_model(case, args.out_dir).show()


if __name__ == "__main__":
    main()
