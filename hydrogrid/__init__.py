"""hydrogrid: PySpark analytics for hydro-thermal dispatch study results.

A dispatch study runs one power-system model under many hydrologies and writes
one result row per hydrology, entity (bus, generator, line) and time block.
This package loads those results and their catalogs as typed DataFrames,
cleans them, builds the relational tables and per-scenario time series that
charting front ends read, validates them, and exports them as JSON documents.
Every job is a declarative Spark plan: nothing row-level passes through the
Spark driver.

Layout:

* ``sources``   -- readers and loaders for the result tables and catalogs
* ``functions`` -- column expressions (name cleaning, decimal commas, JSON)
* ``operators`` -- DataFrame -> DataFrame building blocks (dimensions, series,
                   relational joins, analytics, network, validation)
* ``plans``     -- end-to-end jobs (relational model, scenario export, upserts)
* ``sinks``     -- the named-document writer
* ``streaming`` -- Structured Streaming versions of the ingest and build jobs
* ``jobs``      -- one ``(spark, case_dir)`` entry point per published query
"""

from hydrogrid.case import Case

__all__ = ["Case"]
