"""The relational model: result rows keyed by the catalogs' own ids.

Each dynamic table is an inner equi-join of a result table with its catalog
on the cleaned entity name. Catalogs are small files, so the planner
broadcasts them when their statistics are under the broadcast threshold and
falls back to a shuffle join otherwise. Every matching pair yields a row:
repeated catalog names multiply rows, unmatched rows on either side vanish,
and null names never match. The final sort is a range-partitioned global
sort; callers that only store the table may drop it with ``ordered=False``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrogrid.case import Case
from hydrogrid.functions import strip_spaces

BAR_DYNAMIC_COLUMNS = ["bar_id", "hydro", "time", "marginal_cost", "DemBarE", "DemBarP", "BarRetP"]
CEN_DYNAMIC_COLUMNS = ["cen_id", "hydro", "time", "CenPgen", "CenCVar", "CenQgen"]
LIN_DYNAMIC_COLUMNS = ["lin_id", "hydro", "time", "LinFluP", "capacity"]


def bar_dynamic_rows(results: DataFrame, locations: DataFrame) -> DataFrame:
    """Cleaned bus results x cleaned bus locations on ``BarName``, unsorted."""
    r = results.select("Hidro", "time", "BarName", "CMgBar", "DemBarE", "DemBarP", "BarRetP")
    loc = locations.select(F.col("id").alias("bar_id"), F.col("BarName").alias("loc_name"))
    return (r.join(loc, r["BarName"] == loc["loc_name"], "inner")
            .select("bar_id", F.col("Hidro").alias("hydro"), "time",
                    F.col("CMgBar").alias("marginal_cost"), "DemBarE", "DemBarP", "BarRetP"))


def cen_dynamic_rows(results: DataFrame, catalog: DataFrame,
                     clean_catalog_names: bool = False) -> DataFrame:
    """Cleaned generator results x generator key catalog, unsorted.

    Catalog names are compared as stored unless ``clean_catalog_names``
    removes their U+0020 spaces too.
    """
    r = results.select("Hidro", "time", "CenName", "CenPgen", "CenCVar", "CenQgen")
    name = strip_spaces("cen_name") if clean_catalog_names else F.col("cen_name")
    cat = catalog.select("cen_id", name.alias("cen_name"))
    return (r.join(cat, r["CenName"] == cat["cen_name"], "inner")
            .select("cen_id", F.col("Hidro").alias("hydro"), "time", "CenPgen", "CenCVar",
                    "CenQgen"))


def lin_dynamic_rows(results: DataFrame, catalog: DataFrame,
                     clean_catalog_names: bool = False) -> DataFrame:
    """Cleaned line results x line key catalog, unsorted (names as stored unless cleaned)."""
    r = results.select("Hidro", "time", F.col("LinName").alias("res_name"), "LinFluP", "capacity")
    name = strip_spaces("LinName") if clean_catalog_names else F.col("LinName")
    cat = catalog.select("lin_id", name.alias("cat_name"))
    return (r.join(cat, r["res_name"] == cat["cat_name"], "inner")
            .select("lin_id", F.col("Hidro").alias("hydro"), "time", "LinFluP", "capacity"))


def bar_dynamic(case: Case, ordered: bool = True) -> DataFrame:
    df = bar_dynamic_rows(case.bus_results, case.bus_locations)
    return df.orderBy("hydro", "bar_id", "time") if ordered else df


def cen_dynamic(case: Case, ordered: bool = True, clean_catalog_names: bool = False) -> DataFrame:
    df = cen_dynamic_rows(case.generator_results, case.generator_catalog, clean_catalog_names)
    return df.orderBy("hydro", "cen_id", "time") if ordered else df


def lin_dynamic(case: Case, ordered: bool = True, clean_catalog_names: bool = False) -> DataFrame:
    df = lin_dynamic_rows(case.line_results, case.line_catalog, clean_catalog_names)
    return df.orderBy("hydro", "lin_id", "time") if ordered else df
