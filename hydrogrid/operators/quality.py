"""Data-quality reports over the results and catalogs.

These make visible what the export and the relational joins would otherwise
hide: gaps and repeats in series, ids with several spellings, lines that do
not resolve, malformed decimals, names that match nothing, and labels the
export ignores. Each report is one or a few aggregates whose partial step runs
before the shuffle; none gathers a group of result rows in one place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrogrid import schemas
from hydrogrid.case import Case
from hydrogrid.functions import is_malformed_decimal, strip_spaces
from hydrogrid.operators import dimensions as dims
from hydrogrid.operators import series as ser

FINDING_COLUMNS = ["finding", "entity", "scenario", "id", "time", "n"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _finding(df: DataFrame, finding: str, entity: str, scenario: Column | None = None,
             time: Column | None = None, n: Column | None = None) -> DataFrame:
    null_int, null_long = F.lit(None).cast("int"), F.lit(None).cast("long")
    return df.select(F.lit(finding).alias("finding"), F.lit(entity).alias("entity"),
                     (scenario if scenario is not None else null_int).cast("int").alias("scenario"),
                     F.col("id").cast("long").alias("id"),
                     (time if time is not None else null_int).cast("int").alias("time"),
                     (n if n is not None else null_long).cast("long").alias("n"))


# Blocks counted side by side in one row. A row per block takes several times the memory of a counter.
BLOCKS_TOGETHER = 16


def _block_findings(case: Case, rows: DataFrame, entity: str, size: int) -> list[DataFrame]:
    """Missing and repeated blocks of one result table's series, from one key count.

    ``rows`` are the table's rows of the entities that have series, ``size`` is its
    number of rows. Rows are dealt out by series and
    counted per (scenario, id, slice of ``BLOCKS_TOGETHER`` blocks) in one hash
    aggregate with a counter for each block of the slice, so tasks hold a row a
    slice rather than one a block. A series exists when its entity has any row in
    the scenario, and lacks the blocks 1..T it does not count. A group of the
    second aggregate is one series (at most T / ``BLOCKS_TOGETHER`` slices).
    """
    t = dims.horizon(case)
    block = F.when((F.col("time") >= 1) & (F.col("time") <= t), F.col("time") - 1)
    place = F.col("block") % BLOCKS_TOGETHER
    counters = [F.count(F.when(place == k, 1)).alias(f"n{k}") for k in range(BLOCKS_TOGETHER)]
    blocks = ser.with_scenario(case, rows.select("Hidro", "id", block.alias("block"))).drop("Hidro")
    counts = (ser.by_series(blocks, size)
              .groupBy("scenario", "id", F.floor(F.col("block") / BLOCKS_TOGETHER).cast("int").alias("slice")).agg(*counters)
              .select("scenario", "id", "slice", F.array(*[f"n{k}" for k in range(BLOCKS_TOGETHER)]).alias("counts")))
    repeated = (counts.where(F.exists("counts", lambda n: n > 1))
                .select("scenario", "id", "slice", F.posexplode("counts").alias("place", "n")).where(F.col("n") > 1)
                .withColumn("time", F.col("slice") * BLOCKS_TOGETHER + F.col("place") + 1))
    seen = F.filter(F.transform("counts", lambda n, k: F.when(n > 0, F.col("slice") * BLOCKS_TOGETHER + k + 1)), F.isnotnull)
    present = counts.groupBy("scenario", "id").agg(F.flatten(F.collect_list(seen)).alias("times"))
    gaps = present.select("scenario", "id", F.explode(F.array_except(
        F.sequence(F.lit(1), t), F.col("times"))).alias("time")) \
        .where((F.col("time") >= 1) & (F.col("time") <= t))
    return [_finding(gaps, "missing_block", entity, F.col("scenario"), F.col("time")),
            _finding(repeated, "repeated_block", entity, F.col("scenario"), F.col("time"),
                     F.col("n"))]


def _ambiguous(index: DataFrame, entity: str) -> DataFrame:
    counts = index.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return _finding(counts, "ambiguous_id", entity, n=F.col("n"))


def series_violations(case: Case) -> DataFrame:
    """Everything that breaks a full time series, one row per finding.

    Series are those of the export: every bus, connected generators, and
    result rows of resolved lines (by the catalog's id).
    """
    gens = dims.connected_generators(case).select("id")
    line_ids = dims.resolve_lines(case).select("id").distinct()
    bus_rows = case.bus_results
    gen_rows = case.generator_results.join(gens, "id", "left_semi")
    lin_rows = case.line_results.join(line_ids, "id", "left_semi")

    results = case.line_results.select("id", F.col("LinName").alias("name")).distinct()
    info_names = case.line_info.select(F.col("LinName").alias("name"))
    unresolved = results.join(info_names, "name", "left_anti").select("id").distinct()

    buses = case.bus_results.select(F.col("id").alias("bus")).distinct()
    ends = dims.resolve_lines(case).select(F.explode(F.array("bus_a", "bus_b")).alias("bus"))
    orphan_ends = (ends.where(F.col("bus").isNotNull()).distinct()
                   .join(buses, "bus", "left_anti").select(F.col("bus").alias("id")))

    return _union([
        *_block_findings(case, bus_rows, "bus", case.row_count("bus_results")),
        *_block_findings(case, gen_rows, "generator", case.row_count("generator_results")),
        *_block_findings(case, lin_rows, "line", case.row_count("line_results")),
        _ambiguous(dims.bus_index(case), "bus"),
        _ambiguous(dims.generator_index(case), "generator"),
        _ambiguous(dims.line_index(case), "line"),
        _finding(unresolved, "unresolved_line", "line"),
        _finding(orphan_ends, "unresolved_endpoint", "line"),
    ])


def result_duplicates(case: Case) -> DataFrame:
    """Result keys written more than once: how often, how many distinct versions, last position.

    Keys are counted on the narrow key columns first; only the few repeated
    keys then have their full rows compared, so the wide rows are never
    shuffled as a whole.
    """
    frames = []
    keys = ["hydro", "id", "time"]
    for table in ("plpbar", "plpcen", "plplin"):
        raw = case.raw(table).withColumn("hydro", strip_spaces("Hidro"))
        others = [c for c in case.raw(table).columns if c != "src_pos"]
        repeated = (raw.groupBy(*keys)
                    .agg(F.count(F.lit(1)).alias("n"), F.max("src_pos").alias("last_pos"))
                    .where(F.col("n") > 1))
        versions = (raw.join(repeated.select(*keys), keys, "left_semi")
                    .groupBy(*keys)
                    .agg(F.count_distinct(F.struct(*others)).alias("variants")))
        frames.append(repeated.join(versions, keys, "inner")
                      .select(F.lit(table).alias("table_name"), *keys, "n", "variants", "last_pos"))
    return _union(frames)


# Decimal-comma columns checked by the quarantine, with each table's row id column.
QUARANTINE_COLUMNS = {
    "ubibar": ("ID", schemas.UBIBAR_DECIMALS),
    "centralesinfo": ("id", schemas.CENTRALESINFO_DECIMALS),
    "linesinfo": ("id", schemas.LINESINFO_DECIMALS),
}


def decimal_quarantine(case: Case, tables: tuple[str, ...] | None = None) -> DataFrame:
    """Every malformed decimal-comma value, where it sits and how many rows hold it."""
    frames = []
    for table, (id_col, columns) in QUARANTINE_COLUMNS.items():
        if tables is not None and table not in tables:
            continue
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw"))
                                    for c in columns])).alias("cell")
        frames.append(
            case.raw(table).select(F.col(id_col).alias("row_id"), cells)
            .select("row_id", "cell.column_name", "cell.raw")
            .where(is_malformed_decimal("raw"))
            .groupBy("row_id", "column_name", "raw").agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(table).alias("table_name"), "row_id", "column_name", "raw", "n"))
    return _union(frames)


def _name_counts(df: DataFrame, name: Column) -> DataFrame:
    return (df.select(name.alias("name")).where(F.col("name").isNotNull())
            .groupBy("name").agg(F.count(F.lit(1)).alias("rows")))


def unmatched_catalog_names(case: Case) -> DataFrame:
    """Names on one side of a relational join with no equal name on the other side."""
    pairs = [
        ("bus", case.bus_results, F.col("BarName"), case.bus_locations, F.col("BarName")),
        ("generator", case.generator_results, F.col("CenName"), case.generator_catalog,
         F.col("cen_name")),
        ("line", case.line_results, F.col("LinName"), case.line_catalog, F.col("LinName")),
    ]
    frames = []
    for entity, res, res_name, cat, cat_name in pairs:
        r, c = _name_counts(res, res_name), _name_counts(cat, cat_name)
        for side, mine, theirs in (("results", r, c), ("catalog", c, r)):
            frames.append(mine.join(theirs.select("name"), "name", "left_anti")
                          .select(F.lit(entity).alias("entity"), F.lit(side).alias("side"),
                                  "name", "rows"))
    return _union(frames)


def _alike(names: DataFrame, name: str) -> DataFrame:
    """``names`` with ``alike``: the name without white space, accents composed, in lower case; rows where nothing is left go."""
    def composed(batches):
        import pyarrow as pa
        import pyarrow.compute as pc
        for batch in batches:
            alike = pc.utf8_lower(pc.utf8_normalize(batch.column("alike"), form="NFC"))
            yield pa.RecordBatch.from_arrays([batch.column("name"), alike], ["name", "alike"])
    distinct = names.select(F.col(name).alias("name")).distinct().withColumn("alike", F.regexp_replace("name", r"(?U)\s", "")).where("alike <> ''")
    return names.join(distinct.mapInArrow(composed, "name string, alike string").withColumnRenamed("name", name), name)


def catalog_name_repairs(case: Case) -> DataFrame:
    """Catalog entries that a result name without one probably means: equal but for case, white space or the encoding of accents.

    result_rows are those that a repaired name would win back for the relational tables.
    """
    entries = [("bus", case.raw("ubibar"), "ID", "BARRA"), ("generator", case.generator_catalog, "cen_id", "cen_name"),
               ("line", case.line_catalog, "lin_id", "LinName")]
    catalog = _union([df.select(F.lit(entity).alias("entity"), F.col(key).alias("catalog_id"), F.col(name).alias("catalog_name")).distinct()
                      for entity, df, key, name in entries])
    lost = unmatched_catalog_names(case).where("side = 'results'").select("entity", "name", F.col("rows").alias("result_rows"))
    return _alike(lost, "name").join(_alike(catalog, "catalog_name"), ["entity", "alike"]) \
        .select("entity", "name", "catalog_id", "catalog_name", "result_rows")


def duplicate_catalog_names(case: Case) -> DataFrame:
    """Catalog names held by two or more rows, with how many distinct ids hold them."""
    catalogs = [
        ("ubibar", case.raw("ubibar").select(strip_spaces("BARRA").alias("name"),
                                             F.col("ID").alias("key"))),
        ("centrales", case.generator_catalog.select(F.col("cen_name").alias("name"),
                                                    F.col("cen_id").alias("key"))),
        ("lineas", case.line_catalog.select(F.col("LinName").alias("name"),
                                            F.col("lin_id").alias("key"))),
    ]
    return _union([
        df.where(F.col("name").isNotNull()).groupBy("name")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("key").alias("ids"))
        .where(F.col("rows") >= 2)
        .select(F.lit(catalog).alias("catalog"), "name", "rows", "ids")
        for catalog, df in catalogs])


def scenario_summary(case: Case) -> DataFrame:
    """Per hydrology label of any result table: its scenario number and per-table counts."""
    def per_table(df: DataFrame, rows: str, ids: str) -> DataFrame:
        return (df.groupBy(F.col("Hidro").alias("hydro"))
                .agg(F.count(F.lit(1)).alias(rows), F.count_distinct("id").alias(ids)))
    bus = per_table(case.bus_results, "bus_rows", "buses")
    gen = per_table(case.generator_results, "generator_rows", "generators")
    lin = per_table(case.line_results, "line_rows", "lines")
    joined = bus.join(gen, "hydro", "full").join(lin, "hydro", "full")
    counts = ["bus_rows", "generator_rows", "line_rows", "buses", "generators", "lines"]
    return (joined.join(dims.scenario_numbers(case).select("hydro", "scenario"), "hydro", "left")
            .select("hydro", "scenario",
                    *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in counts]))


MEASURES = {"plpbar": schemas.BUS_MEASURES, "plpcen": schemas.GENERATOR_MEASURES,
            "plplin": schemas.LINE_MEASURES}


def null_measure_report(case: Case) -> DataFrame:
    """Missing measure values per result table, hydrology and measure column."""
    frames = []
    for table, measures in MEASURES.items():
        counts = (case.raw(table).groupBy(strip_spaces("Hidro").alias("hydro"))
                  .agg(F.count(F.lit(1)).alias("rows"),
                       *[F.count(F.when(F.col(m).isNull(), 1)).alias(m) for m in measures]))
        long = counts.unpivot(["hydro", "rows"], measures, "column_name", "nulls")
        frames.append(long.where(F.col("nulls") > 0)
                      .select(F.lit(table).alias("table_name"), "hydro", "column_name",
                              F.col("nulls").cast("long"), "rows"))
    return _union(frames)


def catalog_consistency(case: Case) -> DataFrame:
    """Generators whose bus, and lines whose endpoints, differ between results and catalog."""
    gen_first = dims.generator_first(case).select("id", F.col("bus_id").alias("result_value"))
    gen_cat = case.generator_info.select("id", F.col("bus_id").alias("catalog_value"))
    gens = (gen_first.join(gen_cat, "id", "inner")
            .where(~F.col("result_value").eqNullSafe(F.col("catalog_value")))
            .select(F.lit("generator").alias("entity"), "id", F.lit("bus_id").alias("field"),
                    "result_value", "catalog_value"))

    line_first = dims.first_by_id(dims.line_index(case), ["bus_a", "bus_b"]) \
        .select("id", F.col("bus_a").alias("ra"), F.col("bus_b").alias("rb"))
    line_cat = case.line_info.select("id", F.col("bus_a").alias("ca"), F.col("bus_b").alias("cb"))
    same = F.col("ra").eqNullSafe(F.col("ca")) & F.col("rb").eqNullSafe(F.col("cb"))
    swapped = F.col("ra").eqNullSafe(F.col("cb")) & F.col("rb").eqNullSafe(F.col("ca"))
    lines = (line_first.join(line_cat, "id", "inner").where(~same)
             .select(F.lit("line").alias("entity"), "id",
                     F.when(swapped, F.lit("reversed")).otherwise(F.lit("endpoints")).alias("field"),
                     F.col("ra").alias("result_value"), F.col("ca").alias("catalog_value")))
    return gens.unionByName(lines)
