"""Per-scenario time series of buses, generators and lines, as the export carries them.

Rules shared by the three series:

* scenarios are the bus results' hydrologies, numbered by first appearance;
* only blocks 1..T are kept, T being the line results' last block;
* when a (scenario, id, block) is written more than once, the latest row
  (greatest ``src_pos``) wins -- a hash aggregate with ``max_by`` per measure;
* names and attributes come from dimensions of a row per entity, joined by id.

Result rows get their scenario number from a broadcast of the H-row dimension and
are then dealt out once, by series, to tasks of a bounded number of rows. All that
follows on a series (de-duplication, its document) happens in that task, as the
entities' dimensions are broadcast too: a shuffle join would deal the rows anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrogrid.case import Case
from hydrogrid.functions import line_label, strip_spaces
from hydrogrid.operators import dimensions as dims

BUS_SERIES_COLUMNS = ["scenario", "id", "time", "name", "marginal_cost", "value", "DemBarE",
                      "DemBarP", "BarRetP"]
GENERATOR_SERIES_COLUMNS = ["scenario", "id", "time", "bus_id", "name", "CenPgen", "value",
                            "CenCVar", "CenQgen"]
LINE_SERIES_COLUMNS = ["scenario", "id", "time", "name", "bus_a", "bus_b", "flow", "value",
                       "capacity"]


# Result rows that a task handles at once, so that its memory doesn't grow with the study.
SERIES_ROWS = 100_000


def by_series(df: DataFrame, rows: int) -> DataFrame:
    """Deal ``df`` out by series, for a table of ``rows`` rows.

    The number of tasks follows from the rows: result rows compress so well that
    tasks sized by their shuffled bytes hold many times that in memory.
    """
    return df.repartition(1 + rows // SERIES_ROWS, "scenario", "id")


def latest_rows(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """One row per ``keys``: the ``values`` of the row with the greatest ``src_pos``.

    Null values of the winning row are kept (a later null revises an earlier
    value). Repeated rows share their values, so any of them may win.
    """
    aggs = [F.max_by(v, "src_pos").alias(v) for v in values]
    return df.groupBy(*keys).agg(*aggs, F.max("src_pos").alias("src_pos"))


def within_horizon(case: Case, df: DataFrame) -> DataFrame:
    return df.where((F.col("time") >= 1) & (F.col("time") <= dims.horizon(case)))


def with_scenario(case: Case, df: DataFrame) -> DataFrame:
    """Add the scenario number of the ``Hidro`` label; labels absent from the bus results drop."""
    scen = dims.scenario_numbers(case).select(F.col("hydro").alias("Hidro"), "scenario")
    return df.join(F.broadcast(scen), "Hidro", "inner")


def _latest(case: Case, results: DataFrame, rows: int, values: list[str]) -> DataFrame:
    """scenario, id, time and ``values`` of the latest row of each block 1..T."""
    facts = with_scenario(case, within_horizon(case, results.select("Hidro", "id", "time", "src_pos", *values)))
    return latest_rows(by_series(facts, rows), ["scenario", "id", "time"], values)


def bus_series(case: Case, label: str | None = None) -> DataFrame:
    """Per scenario, bus and block 1..T: name, marginal cost (twice), demand, withdrawals.

    With ``label``, only of the hydrology with that label (spaces ignored), whose
    rows are picked before anything is shuffled.
    """
    def build():
        results, rows = case.bus_results, case.row_count("bus_results")
        if label is not None:
            results = results.where(F.col("Hidro") == strip_spaces(F.lit(label)))
            rows = results.count()
        latest = _latest(case, results, rows, ["CMgBar", "DemBarE", "DemBarP", "BarRetP"])
        return (latest.join(F.broadcast(dims.bus_names(case)), "id", "inner")
                .select("scenario", "id", "time", "name",
                        F.col("CMgBar").alias("marginal_cost"), F.col("CMgBar").alias("value"),
                        "DemBarE", "DemBarP", "BarRetP"))
    return case.memo("bus_series", build) if label is None else build()


def absent_generator_series(case: Case) -> DataFrame:
    """(scenario, hydro, id) of connected generators with no result row in that scenario."""
    def build():
        scen = dims.scenario_numbers(case)
        present = (case.generator_results.select("Hidro", "id").distinct()
                   .join(scen.select(F.col("hydro").alias("Hidro"), "scenario"), "Hidro")
                   .groupBy("id").agg(F.collect_set("scenario").alias("present")))
        # All scenario numbers as one array: a scalar over the H-row dimension.
        all_scenarios = scen.agg(F.sort_array(F.collect_list("scenario"))).scalar()
        missing = (dims.connected_generators(case).select("id")
                   .join(present, "id", "left")
                   .select("id", F.explode(F.array_except(
                       all_scenarios, F.coalesce("present", F.array().cast("array<int>"))))
                       .alias("scenario")))
        return (missing.join(scen, "scenario")
                .select("scenario", "hydro", "id"))
    return case.memo("absent_generator_series", build)


def generator_series(case: Case) -> DataFrame:
    """Per scenario, connected generator and block: generation, cost, unidentified measure.

    A connected generator with no row at all in a scenario gets blocks 1..T of
    zeros; a generator with some rows keeps only the blocks it has.
    """
    return case.memo("generator_series", lambda: present_generator_series(case).unionByName(zero_generator_series(case)))


def present_generator_series(case: Case) -> DataFrame:
    """The part of :func:`generator_series` that comes from result rows."""
    gens = dims.connected_generators(case).select("id", "bus_id", "name")
    latest = _latest(case, case.generator_results, case.row_count("generator_results"), ["CenPgen", "CenCVar", "CenQgen"])
    return (latest.join(F.broadcast(gens), "id", "inner")
            .select("scenario", "id", "time", "bus_id", "name", "CenPgen",
                    F.col("CenPgen").alias("value"), "CenCVar", "CenQgen"))


def zero_generator_series(case: Case) -> DataFrame:
    """The part of :func:`generator_series` of generators without any row in a scenario."""
    return _zero_series(case, dims.connected_generators(case).select("id", "bus_id", "name"))


def _zero_series(case: Case, gens: DataFrame) -> DataFrame:
    """Blocks 1..T of zeros for each of ``gens`` in the scenarios where it has no result row."""
    zero = F.lit(0.0)
    return (absent_generator_series(case).join(gens, "id", "inner")
            .select("scenario", "id",
                    F.explode(F.sequence(F.lit(1), dims.horizon(case))).alias("time"),
                    "bus_id", "name")
            # With T = 0 the sequence counts down from 1.
            .where((F.col("time") >= 1) & (F.col("time") <= dims.horizon(case)))
            .select("scenario", "id", "time", "bus_id", "name", zero.alias("CenPgen"),
                    zero.alias("value"), zero.alias("CenCVar"), zero.alias("CenQgen")))


def _line_series(case: Case, name: Column) -> DataFrame:
    lines = (dims.resolve_lines(case).select("id", "bus_a", "bus_b", F.col("name").alias("catalog_name"))
             .join(dims.line_endpoint_names(case).select("id", "label"), "id", "left"))
    latest = _latest(case, case.line_results, case.row_count("line_results"), ["LinFluP", "capacity"])
    return (latest.join(F.broadcast(lines), "id", "inner")
            .select("scenario", "id", "time", name.alias("name"), "bus_a", "bus_b",
                    F.col("LinFluP").alias("flow"), F.col("LinFluP").alias("value"), "capacity"))


def line_series(case: Case) -> DataFrame:
    """Per scenario, resolved line and block: flow (twice) and capacity, named by endpoints."""
    return case.memo("line_series", lambda: _line_series(case, F.col("label")))


def line_series_catalog_names(case: Case) -> DataFrame:
    """As :func:`line_series`, named by the line's cleaned catalog name."""
    return _line_series(case, F.col("catalog_name"))


# Width, in file positions, of the slices that number a series' rows in parallel.
POSITION_SLICE = 1 << 20


def _by_position(case: Case, results: DataFrame, measures: list[str]) -> DataFrame:
    """(scenario, id, time, measures): the y-th row of an entity in a scenario, in file order, is block y.

    The rows' own ``time`` is ignored and repeated rows count. Rows are
    numbered within slices of ``POSITION_SLICE`` file positions, and each
    slice's offset is the row count of the same series' earlier slices (a
    window over per-slice counts), so no series, however many copies it
    holds, is ordered in a single task.
    """
    rows = (results.select("Hidro", "id", "src_pos", *measures)
            .withColumn("slice", F.floor(F.col("src_pos") / F.lit(POSITION_SLICE))))
    group = ["Hidro", "id", "slice"]
    counts = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("k"))
    earlier = (Window.partitionBy("Hidro", "id").orderBy("slice")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*group, F.coalesce(F.sum("k").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy(*group).orderBy("src_pos")
    ranked = (rows.withColumn("rn", F.row_number().over(within))
              .join(offsets, group, "inner")
              .withColumn("time", (F.col("offset") + F.col("rn")).cast("int")))
    return (with_scenario(case, ranked.where(F.col("time") <= dims.horizon(case)))
            .select("scenario", "id", "time", *measures))


def bus_series_by_position(case: Case) -> DataFrame:
    """Bus series aligned by file position instead of by the rows' own block."""
    rows = _by_position(case, case.bus_results, ["CMgBar", "DemBarE", "DemBarP", "BarRetP"])
    return (rows.join(dims.bus_names(case), "id", "inner")
            .select("scenario", "id", "time", "name", F.col("CMgBar").alias("marginal_cost"),
                    F.col("CMgBar").alias("value"), "DemBarE", "DemBarP", "BarRetP"))


def generator_series_by_position(case: Case) -> DataFrame:
    """Series of connected generators aligned by file position; absent ones are T blocks of zeros."""
    gens = dims.connected_generators(case).select("id", "bus_id", "name")
    rows = _by_position(case, case.generator_results, ["CenPgen", "CenCVar", "CenQgen"])
    return (rows.join(gens, "id", "inner")
            .select("scenario", "id", "time", "bus_id", "name", "CenPgen",
                    F.col("CenPgen").alias("value"), "CenCVar", "CenQgen")
            .unionByName(_zero_series(case, gens)))


def line_series_by_position(case: Case) -> DataFrame:
    """Series of resolved lines aligned by file position.

    Endpoints are looked up by position too: bus number b is the b-th entry of
    the bus index, whatever that entry's id.
    """
    names = dims.bus_index(case).select((F.col("ordinal") + 1).alias("number"), "name")
    ends = [names.select(F.col("number").alias(f"bus_{e}"), F.col("name").alias(f"name_{e}")) for e in "ab"]
    lines = (dims.resolve_lines(case).select("id", "bus_a", "bus_b")
             .join(ends[0], "bus_a", "left").join(ends[1], "bus_b", "left")
             .select("id", line_label("name_a", "name_b").alias("name"), "bus_a", "bus_b"))
    rows = _by_position(case, case.line_results, ["LinFluP", "capacity"])
    return (rows.join(lines, "id", "inner")
            .select("scenario", "id", "time", "name", "bus_a", "bus_b", F.col("LinFluP").alias("flow"),
                    F.col("LinFluP").alias("value"), "capacity"))


def bus_series_wide(case: Case) -> DataFrame:
    """Every bus result row with scenario, first-seen name and the cost copied twice."""
    rows = case.bus_results
    return (with_scenario(case, rows).join(dims.bus_names(case), "id", "inner")
            .select("scenario", "Hidro", "time", "TipoEtapa", "id", "BarName", "CMgBar",
                    "DemBarP", "DemBarE", "PerBarP", "PerBarE", "BarRetP", "BarRetE", "name",
                    F.col("CMgBar").alias("marginal_cost"), F.col("CMgBar").alias("value")))


def _arrays(series: DataFrame, attributes: list[str], measures: list[str]) -> DataFrame:
    """One row per (scenario, id): the series as time-ordered parallel arrays.

    Rows are collected as structs and sorted by time before the fields are
    split out, so null measures keep their positions. A group is one series
    (at most T rows).
    """
    grouped = (series.groupBy("scenario", "id", *attributes)
               .agg(F.sort_array(F.collect_list(F.struct("time", *measures))).alias("rows")))
    return grouped.select("scenario", "id", *attributes, F.col("rows")["time"].alias("times"),
                          *[F.col("rows")[m].alias(m) for m in measures])


def bus_series_arrays(case: Case) -> DataFrame:
    """One row per (scenario, bus): cost, demand and withdrawals as arrays."""
    return _arrays(bus_series(case), ["name"], ["marginal_cost", "DemBarE", "DemBarP", "BarRetP"])


def generator_series_arrays(case: Case) -> DataFrame:
    """One row per (scenario, connected generator): generation, cost and the unidentified measure as arrays."""
    return _arrays(generator_series(case), ["bus_id", "name"], ["CenPgen", "CenCVar", "CenQgen"])


def line_series_arrays(case: Case) -> DataFrame:
    """One row per (scenario, resolved line): flow and capacity as arrays."""
    return _arrays(line_series(case), ["name", "bus_a", "bus_b"], ["flow", "capacity"])
