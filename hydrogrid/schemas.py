"""Declared column names and types of the study's inputs.

Result tables (one row per hydrology, entity and block) carry ``src_pos``, the
row's position in the model's output file: unique, larger means written later.
Catalog columns marked as decimal text hold numbers typed with a decimal comma
(``"-33,45"``) and are parsed by :func:`hydrogrid.functions.parse_decimal`.
"""

from __future__ import annotations

from pyspark.sql.types import (DataType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType)

S, I, L, D = StringType(), IntegerType(), LongType(), DoubleType()


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


BUS_MEASURES = ["CMgBar", "DemBarP", "DemBarE", "PerBarP", "PerBarE", "BarRetP", "BarRetE"]
GENERATOR_MEASURES = ["CenQgen", "CenPgen", "CenEgen", "CenInyP", "CenInyE", "CenRen",
                      "CenCVar", "CenCostOp", "CenPMax"]
LINE_MEASURES = ["LinFluP", "LinFluE", "capacity", "LinUso", "LinPerP", "LinPerE",
                 "LinPer2P", "LinPer2E", "LinITP", "LinITE"]

PLPBAR = _schema(("Hidro", S), ("time", I), ("TipoEtapa", S), ("id", L), ("BarName", S),
                 *[(m, D) for m in BUS_MEASURES], ("src_pos", L))
PLPCEN = _schema(("Hidro", S), ("time", I), ("TipoEtapa", S), ("id", L), ("CenName", S),
                 ("tipo", S), ("bus_id", L), ("BarName", S),
                 *[(m, D) for m in GENERATOR_MEASURES], ("src_pos", L))
PLPLIN = _schema(("Hidro", S), ("time", I), ("TipoEtapa", S), ("id", L), ("LinName", S),
                 ("bus_a", L), ("bus_b", L), *[(m, D) for m in LINE_MEASURES], ("src_pos", L))

# Decimal-comma text columns of the attribute catalogs.
UBIBAR_DECIMALS = ["LATITUD", "LONGITUD"]
CENTRALESINFO_DECIMALS = ["CVar", "efficiency", "min_power", "max_power", "VembIn", "VembFin",
                          "VembMin", "VembMax", "cotaMinima"]
LINESINFO_DECIMALS = ["max_flow_a_b", "max_flow_b_a", "r", "x"]

UBIBAR = _schema(("ID", L), ("BARRA", S), ("LATITUD", S), ("LONGITUD", S))
CENTRALESINFO = _schema(("id", L), ("CenName", S), ("type", S), ("CVar", S), ("efficiency", S),
                        ("bus_id", L), ("serie_hidro_gen", L), ("serie_hidro_ver", L),
                        ("min_power", S), ("max_power", S), ("VembIn", S), ("VembFin", S),
                        ("VembMin", S), ("VembMax", S), ("cotaMinima", S))
LINESINFO = _schema(("id", L), ("LinName", S), ("bus_a", L), ("bus_b", L), ("max_flow_a_b", S),
                    ("max_flow_b_a", S), ("voltage", D), ("r", S), ("x", S), ("segments", I))
# Key catalogs bind by column name; other columns they may hold are ignored.
CENTRALES = _schema(("cen_id", L), ("cen_name", S))
LINEAS = _schema(("lin_id", L), ("LinName", S))

INPUTS: dict[str, StructType] = {
    "plpbar": PLPBAR, "plpcen": PLPCEN, "plplin": PLPLIN, "ubibar": UBIBAR,
    "centralesinfo": CENTRALESINFO, "linesinfo": LINESINFO,
    "centrales": CENTRALES, "lineas": LINEAS,
}

# Tables whose column set must match exactly; the key catalogs are selected by name.
# Result tables, written by the model: a malformed number there is an error.
RESULTS = {"plpbar", "plpcen", "plplin"}
EXACT_COLUMNS = {"plpbar", "plpcen", "plplin", "ubibar", "centralesinfo", "linesinfo"}

# Separator of each table when stored as CSV by the model or by hand.
CSV_SEPARATORS = {"plpbar": ",", "plpcen": ",", "plplin": ",", "ubibar": ";",
                  "centralesinfo": ";", "linesinfo": ";", "centrales": ",", "lineas": ","}
