"""Expose a case's cleaned results and catalogs to SQL.

View names follow the relational queries: ``plpbar``, ``plpcen``, ``plplin``
(cleaned results, every row), ``barras`` (bus locations), ``centrales`` and
``lineas`` (key catalogs as stored). For example::

    SELECT barras.id AS bar_id, plpbar.Hidro AS hydro, plpbar.time, plpbar.CMgBar
    FROM barras JOIN plpbar ON barras.BarName = plpbar.BarName
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrogrid.case import Case


def case_views(case: Case) -> dict[str, DataFrame]:
    return {"plpbar": case.bus_results, "plpcen": case.generator_results,
            "plplin": case.line_results, "barras": case.bus_locations,
            "centrales": case.generator_catalog, "lineas": case.line_catalog}


def register_views(case: Case) -> list[str]:
    views = case_views(case)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def sql_views(case: Case) -> DataFrame:
    """Register the six views; return (view_name, row_count) counted through SQL."""
    names = register_views(case)
    spark = case.spark
    counts = [spark.sql(f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}") for n in names]
    return reduce(lambda a, b: a.unionByName(b), counts).select(
        "view_name", F.col("row_count").cast("long"))
