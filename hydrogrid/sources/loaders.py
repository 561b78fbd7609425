"""Cleaning halves of the loaders: typed raw table in, cleaned table out.

Each function takes a DataFrame already conformed to the declared schema (see
:mod:`hydrogrid.sources.readers`), so a case can come from files or from any
DataFrame the caller builds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrogrid import schemas
from hydrogrid.functions import parse_decimal, strip_spaces

BUS_RESULT_COLUMNS = ["Hidro", "time", "TipoEtapa", "id", "BarName", *schemas.BUS_MEASURES, "src_pos"]
GENERATOR_RESULT_COLUMNS = ["Hidro", "time", "TipoEtapa", "id", "CenName", "tipo", "bus_id",
                            "BarName", "CenQgen", "CenPgen", "CenCVar", "src_pos"]
LINE_RESULT_COLUMNS = ["Hidro", "time", "TipoEtapa", "id", "LinName", "bus_a", "bus_b",
                       *schemas.LINE_MEASURES, "src_pos"]


def load_bus_results(raw: DataFrame) -> DataFrame:
    """Bus results with ``Hidro`` and ``BarName`` cleaned of every U+0020 space."""
    return raw.select(*[strip_spaces(c).alias(c) if c in ("Hidro", "BarName") else F.col(c)
                        for c in BUS_RESULT_COLUMNS])


def load_generator_results(raw: DataFrame) -> DataFrame:
    """Generator results, label and name cleaned, the six unused measures dropped.

    ``BarName`` is kept as stored; ``bus_id`` 0 (not connected) and null
    (unknown) stay distinct.
    """
    return raw.select(*[strip_spaces(c).alias(c) if c in ("Hidro", "CenName") else F.col(c)
                        for c in GENERATOR_RESULT_COLUMNS])


def load_line_results(raw: DataFrame) -> DataFrame:
    """Line results with ``Hidro`` and ``LinName`` cleaned."""
    return raw.select(*[strip_spaces(c).alias(c) if c in ("Hidro", "LinName") else F.col(c)
                        for c in LINE_RESULT_COLUMNS])


def load_bus_locations(raw: DataFrame) -> DataFrame:
    """Bus locations: ``id``, cleaned ``BarName`` and parsed coordinates."""
    return raw.select(F.col("ID").alias("id"), strip_spaces("BARRA").alias("BarName"),
                      parse_decimal("LATITUD").alias("latitud"),
                      parse_decimal("LONGITUD").alias("longitud"))


def load_generator_info(raw: DataFrame) -> DataFrame:
    """Generator attributes with the name cleaned and nine decimal columns parsed."""
    out = []
    for c in schemas.CENTRALESINFO.fieldNames():
        if c == "CenName":
            out.append(strip_spaces(c).alias(c))
        elif c in schemas.CENTRALESINFO_DECIMALS:
            out.append(parse_decimal(c).alias(c))
        else:
            out.append(F.col(c))
    return raw.select(*out)


def load_line_info(raw: DataFrame) -> DataFrame:
    """Line attributes with the name cleaned and flow limits, r and x parsed."""
    out = []
    for c in schemas.LINESINFO.fieldNames():
        if c == "LinName":
            out.append(strip_spaces(c).alias(c))
        elif c in schemas.LINESINFO_DECIMALS:
            out.append(parse_decimal(c).alias(c))
        else:
            out.append(F.col(c))
    return raw.select(*out)


def load_generator_catalog(raw: DataFrame) -> DataFrame:
    """Generator key catalog by column name; names exactly as stored."""
    return raw.select(F.col("cen_id").cast("long"), F.col("cen_name").cast("string"))


def load_line_catalog(raw: DataFrame) -> DataFrame:
    """Line key catalog by column name; names exactly as stored."""
    return raw.select(F.col("lin_id").cast("long"), F.col("LinName").cast("string"))
