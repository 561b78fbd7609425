"""Dimensions derived from the result tables: scenarios, horizon, entity indexes.

All of them are small (one row per hydrology, bus, generator or line), and
are built with hash aggregates whose partial step runs before the shuffle,
so only distinct keys cross the network however large the result tables are.
Ordinals that number a whole dimension use one global window over the
dimension's rows (hydrologies or entities, never result rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrogrid.case import Case
from hydrogrid.functions import line_label


def _first_positions(df: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct ``keys`` with the least ``src_pos`` of each (a distinct that remembers order)."""
    return df.groupBy(*keys).agg(F.min("src_pos").alias("first_pos"))


def _with_ordinal(df: DataFrame, name: str = "ordinal", base: int = 0) -> DataFrame:
    """Number rows by ``first_pos``; the window spans one dimension's rows."""
    w = Window.orderBy("first_pos")
    return df.withColumn(name, (F.row_number().over(w) - 1 + base))


def scenario_numbers(case: Case) -> DataFrame:
    """hydro, scenario (1..H by first appearance in the bus results), first_pos."""
    def build():
        firsts = _first_positions(case.bus_results.select("Hidro", "src_pos"), ["Hidro"])
        return (_with_ordinal(firsts, "scenario", 1)
                .select(F.col("Hidro").alias("hydro"), F.col("scenario").cast("int"), "first_pos"))
    return case.memo("scenario_numbers", build)


def time_horizon(case: Case) -> DataFrame:
    """One row: T, the greatest block of the line results."""
    return case.memo("time_horizon",
                     lambda: case.line_results.agg(F.max("time").cast("int").alias("T")))


def horizon(case: Case) -> Column:
    """T as a scalar subquery, for filters such as ``time <= T``."""
    return time_horizon(case).scalar()


def bus_index(case: Case) -> DataFrame:
    """Each distinct (id, cleaned BarName) with its first position and 0-based ordinal."""
    def build():
        firsts = _first_positions(case.bus_results.select("id", "BarName", "src_pos"),
                                  ["id", "BarName"])
        return (_with_ordinal(firsts)
                .select("id", F.col("BarName").alias("name"), "first_pos",
                        F.col("ordinal").cast("long")))
    return case.memo("bus_index", build)


def generator_index(case: Case) -> DataFrame:
    """Each distinct (id, cleaned CenName, bus_id), type 'otros', first position, ordinal."""
    def build():
        firsts = _first_positions(case.generator_results.select("id", "CenName", "bus_id", "src_pos"),
                                  ["id", "CenName", "bus_id"])
        return (_with_ordinal(firsts)
                .select("id", F.col("CenName").alias("name"), F.lit("otros").alias("tipo"),
                        "bus_id", "first_pos", F.col("ordinal").cast("long")))
    return case.memo("generator_index", build)


def line_index(case: Case) -> DataFrame:
    """Each distinct (id, cleaned LinName, bus_a, bus_b) with first position and ordinal."""
    def build():
        firsts = _first_positions(
            case.line_results.select("id", "LinName", "bus_a", "bus_b", "src_pos"),
            ["id", "LinName", "bus_a", "bus_b"])
        return (_with_ordinal(firsts)
                .select("id", F.col("LinName").alias("name"), "bus_a", "bus_b", "first_pos",
                        F.col("ordinal").cast("long")))
    return case.memo("line_index", build)


def entity_counts(case: Case) -> DataFrame:
    """Rows of the bus, generator and line indexes (distinct tuples)."""
    def count(df: DataFrame, entity: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(entity).alias("entity"), "n")
    bus = _first_positions(case.bus_results.select("id", "BarName", "src_pos"), ["id", "BarName"])
    gen = _first_positions(case.generator_results.select("id", "CenName", "bus_id", "src_pos"),
                           ["id", "CenName", "bus_id"])
    lin = _first_positions(case.line_results.select("id", "LinName", "bus_a", "bus_b", "src_pos"),
                           ["id", "LinName", "bus_a", "bus_b"])
    return count(bus, "bus").unionByName(count(gen, "generator")).unionByName(count(lin, "line"))


def first_by_id(index: DataFrame, attrs: list[str]) -> DataFrame:
    """Per id, the attributes of its earliest tuple and how many names it carries.

    Runs on an index (distinct tuples), never on result rows.
    """
    first = F.min_by(F.struct(*[F.col(a) for a in attrs]), F.col("first_pos"))
    return (index.groupBy("id")
            .agg(first.alias("f"), F.count_distinct("name").alias("names"))
            .select("id", *[F.col(f"f.{a}").alias(a) for a in attrs], "names"))


def bus_names(case: Case) -> DataFrame:
    """id, name: each bus's cleaned name from its first written row."""
    return case.memo("bus_names",
                     lambda: first_by_id(bus_index(case), ["name"]).select("id", "name"))


def generator_first(case: Case) -> DataFrame:
    """id, name, bus_id: each generator's attributes from its first written row."""
    return case.memo("generator_first",
                     lambda: first_by_id(generator_index(case), ["name", "bus_id"])
                     .select("id", "name", "bus_id"))


def first_seen_names(case: Case) -> DataFrame:
    """entity, id, name (first written row), names (distinct cleaned names of the id)."""
    parts = [("bus", bus_index(case)), ("generator", generator_index(case)),
             ("line", line_index(case))]
    frames = [first_by_id(idx.select("id", "name", "first_pos"), ["name"])
              .select(F.lit(entity).alias("entity"), "id", "name", "names")
              for entity, idx in parts]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def connected_generators(case: Case) -> DataFrame:
    """Generators whose first row names a real bus (bus_id neither 0 nor null)."""
    return case.memo("connected_generators",
                     lambda: generator_first(case)
                     .where(F.col("bus_id").isNotNull() & (F.col("bus_id") != 0)))


def resolve_lines(case: Case) -> DataFrame:
    """Lines named in the results matched to the line catalog by cleaned name.

    id and endpoints come from the catalog, not from the results.
    """
    def build():
        names = case.line_results.select(F.col("LinName").alias("name")).distinct()
        info = case.line_info
        return (names.join(info, names["name"] == info["LinName"], "inner")
                .select("name", "id", "bus_a", "bus_b", "max_flow_a_b", "max_flow_b_a",
                        "voltage", "r", "x", "segments"))
    return case.memo("resolve_lines", build)


def line_endpoint_names(case: Case) -> DataFrame:
    """Resolved lines named '<bus a>-><bus b>' by their endpoints' first-seen names."""
    def build():
        names = bus_names(case)
        a = names.select(F.col("id").alias("bus_a"), F.col("name").alias("name_a"))
        b = names.select(F.col("id").alias("bus_b"), F.col("name").alias("name_b"))
        return (resolve_lines(case).select("id", "bus_a", "bus_b")
                .join(a, "bus_a", "left").join(b, "bus_b", "left")
                .select("id", "bus_a", "bus_b", "name_a", "name_b",
                        line_label("name_a", "name_b").alias("label")))
    return case.memo("line_endpoint_names", build)
