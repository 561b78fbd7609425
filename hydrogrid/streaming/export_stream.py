"""Keep the scenario documents current while result rows stream in.

The three result tables arrive as file streams; they are tagged and unioned
into one stream so that one micro-batch sees every table's new rows. For each
micro-batch (``foreachBatch``):

1. the batch's rows are stored under ``<state>/<table>/batch=<id>``, replacing
   that folder, so a replayed batch stores the same rows once;
2. the dimensions every document depends on -- scenario numbers, the
   horizon, first-seen names, connected generators, resolved lines and their
   labels -- are worked out once from all stored rows (narrow aggregates) and
   compared with the previous batch's;
3. when they have only gained rows, as with new hydrologies, only the series
   that the batch touched and those of the new hydrologies, generators and
   lines are built; when an earlier row changed (a late row moved a scenario
   number, a name or the horizon), every document is rebuilt;
4. documents whose body hash differs from the stored listing are written;
   in a full rebuild, documents this job wrote before and no longer produces
   leave the listing and become empty arrays (the job removes no files);
5. the new (path, hash) listing is stored under ``<state>/_listing`` and then,
   marking the batch as done, the dimensions under ``<state>/_dims``.

Every step is idempotent, so a restart that replays the last batch converges
to the same documents: a batch stopped before its dimensions are stored finds
the same changes again. :func:`current_documents` reads the documents of the
latest listing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hydrogrid import schemas
from hydrogrid.case import Case
from hydrogrid.functions import strip_spaces
from hydrogrid.operators import dimensions as dims
from hydrogrid.operators import series as ser
from hydrogrid.paths import path_exists
from hydrogrid.plans.export import scenario_documents
from hydrogrid.session import ensure_checkpoint_dir
from hydrogrid.sinks import documents as sink
from hydrogrid.streaming.ingest import result_stream

RESULT_TABLES = ("plpbar", "plpcen", "plplin")


def _fix_dimensions(full: Case) -> dict[str, DataFrame]:
    """Work out the dimensions of all rows once; by their memo keys, which ``full`` gets as well."""
    builders = {"scenario_numbers": dims.scenario_numbers, "time_horizon": dims.time_horizon,
                "bus_names": dims.bus_names, "generator_first": dims.generator_first,
                "resolve_lines": dims.resolve_lines, "line_endpoint_names": dims.line_endpoint_names}
    fixed = {}
    for key, build in builders.items():
        fixed[key] = build(full).checkpoint()
        full.seed(key, fixed[key])
    return fixed


def _stored(spark: SparkSession, state: str, table: str) -> DataFrame:
    path = f"{state}/{table}"
    if path_exists(spark, path):
        return spark.read.parquet(path).drop("batch")
    return spark.createDataFrame([], schemas.INPUTS[table])


def _latest(spark: SparkSession, path: str) -> DataFrame | None:
    """Rows of the greatest ``batch=`` folder under ``path``, or None."""
    if not path_exists(spark, path):
        return None
    versions = spark.read.parquet(path)
    last = versions.agg(F.max("batch")).scalar()
    return versions.where(F.col("batch") == last).drop("batch")


def _dimension_frames(case: Case) -> dict[str, DataFrame]:
    return {
        "scenarios": dims.scenario_numbers(case).select("hydro", "scenario"),
        "horizon": dims.time_horizon(case),
        "bus_names": dims.bus_names(case),
        "generators": dims.generator_first(case),
        "lines": dims.line_endpoint_names(case).select("id", "bus_a", "bus_b", "label"),
    }


def _of_series(rows: DataFrame, touched: DataFrame, hydros: DataFrame, ids: DataFrame) -> DataFrame:
    """All ``rows`` of the series in ``touched`` (hydro, id), of the hydrologies in ``hydros`` and of the entities in ``ids``."""
    marked = rows.withColumn("hydro", strip_spaces(F.col("Hidro")))
    for k, (keys, on) in enumerate([(touched, ["hydro", "id"]), (hydros, ["hydro"]), (ids, ["id"])]):
        marked = marked.join(keys.select(*on).distinct().withColumn(f"mark{k}", F.lit(True)), on, "left")
    return marked.where(F.coalesce("mark0", "mark1", "mark2")).select(*rows.columns)


def _affected(full: Case, frames: dict[str, DataFrame], arrived: dict[str, DataFrame], fixed: dict[str, DataFrame],
              new: dict[str, DataFrame], line_info: DataFrame) -> Case:
    """A case with the rows of those series only that ``arrived`` rows or ``new`` rows of the dimensions can change."""
    hydros = new["scenarios"].select("hydro")
    ids = {"plpbar": new["bus_names"], "plpcen": new["generators"], "plplin": new["lines"]}
    part = Case.from_frames(full.spark, linesinfo=line_info, **{
        t: _of_series(frames[t], arrived[t].select(strip_spaces(F.col("Hidro")).alias("hydro"), "id")
                      .join(hydros, "hydro", "left_anti"), hydros, ids[t]) for t in RESULT_TABLES})
    for key, frame in fixed.items():
        part.seed(key, frame)
    # Whether a generator has rows in a scenario shows in all rows only.
    absent = ser.absent_generator_series(full)
    scenarios, generators = new["scenarios"].select("scenario"), new["generators"].select("id")
    part.seed("absent_generator_series", absent.join(scenarios, "scenario", "left_semi").unionByName(
        absent.join(scenarios, "scenario", "left_anti").join(generators, "id", "left_semi")))
    return part


def refresh_documents(spark: SparkSession, batch: DataFrame, batch_id: int, state: str,
                      line_info: DataFrame, root: str) -> None:
    """Apply one micro-batch: store its rows, rewrite changed documents, retire stale ones."""
    ensure_checkpoint_dir(spark)
    for table in RESULT_TABLES:
        cols = schemas.INPUTS[table].fieldNames()
        (batch.where(F.col("_table") == table).select(*cols)
         .write.mode("overwrite").parquet(f"{state}/{table}/batch={batch_id}"))
    frames = {t: _stored(spark, state, t) for t in RESULT_TABLES}
    full = Case.from_frames(spark, linesinfo=line_info, **frames)

    fixed = _fix_dimensions(full)
    current = _dimension_frames(full)
    previous = {k: _latest(spark, f"{state}/_dims/{k}") for k in current}
    only_more = all(p is not None and p.exceptAll(current[k]).isEmpty() for k, p in previous.items())
    listing = _latest(spark, f"{state}/_listing")
    if listing is None:
        listing = spark.createDataFrame([], "path string, hash string")

    if only_more:
        arrived = {t: spark.read.parquet(f"{state}/{t}/batch={batch_id}") for t in RESULT_TABLES}
        new = {k: current[k].exceptAll(previous[k]).checkpoint() for k in current}
        part = _affected(full, frames, arrived, fixed, new, line_info)
        docs = scenario_documents(part).withColumn("hash", F.sha2("body", 256))
        changed = (docs.join(listing, ["path", "hash"], "left_anti")
                   .select("path", "body", "hash").checkpoint(eager=True))
        sink.write_documents(changed.select("path", "body"), root)
        new_listing = (listing.join(changed.select("path"), "path", "left_anti")
                       .unionByName(changed.select("path", "hash")))
    else:
        docs = scenario_documents(full).withColumn("hash", F.sha2("body", 256)) \
            .checkpoint(eager=True)
        changed = docs.join(listing, ["path", "hash"], "left_anti").select("path", "body")
        retired = (listing.join(docs.select("path"), "path", "left_anti")
                   .select("path", F.lit("[]").alias("body")))
        sink.write_documents(changed.unionByName(retired), root)
        new_listing = docs.select("path", "hash")

    # The listing read above may be this batch's own (a replay): materialise first.
    new_listing.checkpoint(eager=True).write.mode("overwrite") \
        .parquet(f"{state}/_listing/batch={batch_id}")
    for k, df in current.items():
        df.write.mode("overwrite").parquet(f"{state}/_dims/{k}/batch={batch_id}")


def current_documents(spark: SparkSession, state: str, root: str) -> DataFrame:
    """(path, body) of the documents that the rows so far give, without retired ones."""
    listing = _latest(spark, f"{state.rstrip('/')}/_listing")
    if listing is None:
        return spark.createDataFrame([], "path string, body string")
    return sink.read_documents(spark, root).join(listing.select("path"), "path", "left_semi").select("path", "body")


def start_export_stream(spark: SparkSession, sources: dict[str, str], line_info_raw: DataFrame,
                        root: str, state: str, checkpoint_dir: str,
                        available_now: bool = False) -> StreamingQuery:
    """Start the stream; ``sources`` maps plpbar, plpcen and plplin to their landing folders."""
    streams = [result_stream(spark, t, sources[t]).withColumn("_table", F.lit(t))
               for t in RESULT_TABLES]
    tagged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)
    line_info = line_info_raw.cache()

    def apply(batch: DataFrame, batch_id: int) -> None:
        refresh_documents(spark, batch, batch_id, state.rstrip("/"), line_info, root)

    writer = (tagged.writeStream.foreachBatch(apply)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="30 seconds")
    return writer.start()
