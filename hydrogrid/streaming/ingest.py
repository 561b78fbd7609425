"""Structured Streaming versions of the load and relational jobs.

Result files (Parquet, in the results' declared layout) land in a source
folder as the model writes them. Each job reads them as a file stream with the
declared schema, applies the same cleaning and joins as the batch jobs, and
appends to a Parquet file sink. The sink's commit log and the query's
checkpoint make the output exactly once across stops and restarts: a file is
processed by one committed micro-batch, and readers of the sink folder see
committed files only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hydrogrid import schemas
from hydrogrid.operators.relational import bar_dynamic_rows, cen_dynamic_rows
from hydrogrid.sources import load_bus_results, load_generator_results
from hydrogrid.sources.readers import conform


def result_stream(spark: SparkSession, table: str, source_dir: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed streaming DataFrame of one result table's files arriving in ``source_dir``."""
    reader = spark.readStream.schema(schemas.INPUTS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform(reader.parquet(source_dir), table)


def _append(df: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool,
            name: str | None) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", sink_dir).option("checkpointLocation", checkpoint_dir))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_bus_results_ingest(spark: SparkSession, source_dir: str, sink_dir: str,
                             checkpoint_dir: str, available_now: bool = False) -> StreamingQuery:
    """Clean and type bus results as they arrive; append them to ``sink_dir``."""
    stream = load_bus_results(result_stream(spark, "plpbar", source_dir))
    return _append(stream, sink_dir, checkpoint_dir, available_now, None)


def start_bar_dynamic_stream(spark: SparkSession, source_dir: str, locations: DataFrame,
                             sink_dir: str, checkpoint_dir: str,
                             available_now: bool = False) -> StreamingQuery:
    """bar_dynamic rows for arriving bus results, joined to fixed cleaned bus locations."""
    rows = bar_dynamic_rows(load_bus_results(result_stream(spark, "plpbar", source_dir)), locations)
    return _append(rows, sink_dir, checkpoint_dir, available_now, None)


def start_cen_dynamic_stream(spark: SparkSession, source_dir: str, catalog: DataFrame,
                             sink_dir: str, checkpoint_dir: str,
                             available_now: bool = False) -> StreamingQuery:
    """cen_dynamic rows for arriving generator results, joined to the fixed key catalog."""
    rows = cen_dynamic_rows(load_generator_results(result_stream(spark, "plpcen", source_dir)),
                            catalog)
    return _append(rows, sink_dir, checkpoint_dir, available_now, None)
