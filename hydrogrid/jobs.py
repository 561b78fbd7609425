"""One entry point per published query: ``fn(spark, case_dir, ...) -> DataFrame``.

``case_dir`` is a folder holding the study's tables as ``<table>.parquet``, or
a :class:`hydrogrid.Case` already opened, e.g. one read from CSV files.
Parameters that a user picks at run time (a hydrology label, a block, a bus)
are keyword arguments with a default, so every job can also run unattended.
Jobs that write files take an output location; when none is given they write
under a fresh folder in the session's checkpoint location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydrogrid.case import Case
from hydrogrid.operators import (analytics, clustering, dimensions, network, quality,
                                 relational, series)
from hydrogrid.plans import export, json_lines, views
from hydrogrid.plans.relational_model import write_relational_model
from hydrogrid.session import scratch_path
from hydrogrid.sinks import documents


def _case(spark: SparkSession, case_dir: str | Case) -> Case:
    return case_dir if isinstance(case_dir, Case) else Case.from_folder(spark, case_dir)


# -- loaders -------------------------------------------------------------------
def load_bus_results(spark: SparkSession, case_dir: str | Case, out: str | None = None) -> DataFrame:
    """Save the cleaned, typed table and return it as stored."""
    return _saved(spark, _case(spark, case_dir).bus_results, "load_bus_results", out)


def load_generator_results(spark: SparkSession, case_dir: str | Case, out: str | None = None) -> DataFrame:
    """Save the cleaned, typed table and return it as stored."""
    return _saved(spark, _case(spark, case_dir).generator_results, "load_generator_results", out)


def load_line_results(spark: SparkSession, case_dir: str | Case, out: str | None = None) -> DataFrame:
    """Save the cleaned, typed table and return it as stored."""
    return _saved(spark, _case(spark, case_dir).line_results, "load_line_results", out)


def load_bus_locations(spark: SparkSession, case_dir: str | Case, out: str | None = None) -> DataFrame:
    """Save the cleaned table and, beside it, its malformed decimals; return the table."""
    return _saved_with_quarantine(spark, _case(spark, case_dir), "bus_locations", "ubibar", "load_bus_locations", out)


def load_generator_info(spark: SparkSession, case_dir: str | Case, out: str | None = None) -> DataFrame:
    """Save the cleaned table and, beside it, its malformed decimals; return the table."""
    return _saved_with_quarantine(spark, _case(spark, case_dir), "generator_info", "centralesinfo", "load_generator_info", out)


def load_line_info(spark: SparkSession, case_dir: str | Case, out: str | None = None) -> DataFrame:
    """Save the cleaned table and, beside it, its malformed decimals; return the table."""
    return _saved_with_quarantine(spark, _case(spark, case_dir), "line_info", "linesinfo", "load_line_info", out)


def load_generator_catalog(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return _case(spark, case_dir).generator_catalog


def load_line_catalog(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return _case(spark, case_dir).line_catalog


# -- dimensions ----------------------------------------------------------------
def scenario_numbers(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return dimensions.scenario_numbers(_case(spark, case_dir))


def time_horizon(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return dimensions.time_horizon(_case(spark, case_dir))


def bus_index(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return dimensions.bus_index(_case(spark, case_dir))


def generator_index(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return dimensions.generator_index(_case(spark, case_dir))


def line_index(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return dimensions.line_index(_case(spark, case_dir))


def entity_counts(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return dimensions.entity_counts(_case(spark, case_dir))


def first_seen_names(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return dimensions.first_seen_names(_case(spark, case_dir))


def connected_generators(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return dimensions.connected_generators(_case(spark, case_dir))


def resolve_lines(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return dimensions.resolve_lines(_case(spark, case_dir))


def line_endpoint_names(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return dimensions.line_endpoint_names(_case(spark, case_dir))


# -- relational model ----------------------------------------------------------
def bar_dynamic(spark: SparkSession, case_dir: str | Case, out: str | None = None) -> DataFrame:
    """Write the table; return it as stored, sorted by (hydro, bar_id, time)."""
    df = _saved(spark, relational.bar_dynamic(_case(spark, case_dir), ordered=False), "bar_dynamic", out)
    return df.orderBy("hydro", "bar_id", "time")


def cen_dynamic(spark: SparkSession, case_dir: str | Case, out: str | None = None) -> DataFrame:
    """Write the table; return it as stored, sorted by (hydro, cen_id, time)."""
    df = _saved(spark, relational.cen_dynamic(_case(spark, case_dir), ordered=False), "cen_dynamic", out)
    return df.orderBy("hydro", "cen_id", "time")


def lin_dynamic(spark: SparkSession, case_dir: str | Case, out: str | None = None) -> DataFrame:
    """Write the table; return it as stored, sorted by (hydro, lin_id, time)."""
    df = _saved(spark, relational.lin_dynamic(_case(spark, case_dir), ordered=False), "lin_dynamic", out)
    return df.orderBy("hydro", "lin_id", "time")


# -- series --------------------------------------------------------------------
def bus_series(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return series.bus_series(_case(spark, case_dir))


def generator_series(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return series.generator_series(_case(spark, case_dir))


def line_series(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return series.line_series(_case(spark, case_dir))


def line_series_catalog_names(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return series.line_series_catalog_names(_case(spark, case_dir))


def bus_series_by_position(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return series.bus_series_by_position(_case(spark, case_dir))


def generator_series_by_position(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return series.generator_series_by_position(_case(spark, case_dir))


def line_series_by_position(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return series.line_series_by_position(_case(spark, case_dir))


def bus_series_wide(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return series.bus_series_wide(_case(spark, case_dir))


def bus_series_arrays(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return series.bus_series_arrays(_case(spark, case_dir))


def generator_series_arrays(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return series.generator_series_arrays(_case(spark, case_dir))


def line_series_arrays(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return series.line_series_arrays(_case(spark, case_dir))


def absent_generator_series(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return series.absent_generator_series(_case(spark, case_dir))


# -- analytics -----------------------------------------------------------------
def bus_cost_profile(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return analytics.bus_cost_profile(_case(spark, case_dir))


def bus_cost_quantiles_approx(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return analytics.bus_cost_quantiles_approx(_case(spark, case_dir))


def generation_quantiles_approx(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return analytics.generation_quantiles_approx(_case(spark, case_dir))


def system_demand(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return analytics.system_demand(_case(spark, case_dir))


def generation_by_bus(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return analytics.generation_by_bus(_case(spark, case_dir))


def generation_by_type(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return analytics.generation_by_type(_case(spark, case_dir))


def bus_energy_balance(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return analytics.bus_energy_balance(_case(spark, case_dir))


def generator_price_at_bus(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return analytics.generator_price_at_bus(_case(spark, case_dir))


def line_loading(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return analytics.line_loading(_case(spark, case_dir))


def congested_lines(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return analytics.congested_lines(_case(spark, case_dir))


def line_limit_violations(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return analytics.line_limit_violations(_case(spark, case_dir))


def scenario_cost_ranking(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return analytics.scenario_cost_ranking(_case(spark, case_dir))


def top_cost_buses(spark: SparkSession, case_dir: str | Case, k: int = 10) -> DataFrame:
    return analytics.top_cost_buses(_case(spark, case_dir), k)


def bus_price_spread(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return analytics.bus_price_spread(_case(spark, case_dir))


def scenario_diff(spark: SparkSession, case_dir: str | Case, label_a: str = "Sim 1",
                  label_b: str = "Sim 2") -> DataFrame:
    return analytics.scenario_diff(_case(spark, case_dir), label_a, label_b)


def generator_capacity_factor(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return analytics.generator_capacity_factor(_case(spark, case_dir))


def bus_cost_map(spark: SparkSession, case_dir: str | Case, label: str = "Sim 1",
                 block: int = 1) -> DataFrame:
    return analytics.bus_cost_map(_case(spark, case_dir), label, block)


def load_duration_curve(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return analytics.load_duration_curve(_case(spark, case_dir))


def merit_order(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return analytics.merit_order(_case(spark, case_dir))


def bus_cost_moving_average(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return analytics.bus_cost_moving_average(_case(spark, case_dir))


def representative_scenario(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return analytics.representative_scenario(_case(spark, case_dir))


def scenario_distances(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return analytics.scenario_distances(_case(spark, case_dir))


def cost_demand_regression(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return analytics.cost_demand_regression(_case(spark, case_dir))


def bus_history(spark: SparkSession, case_dir: str | Case, bus_id: int = 1) -> DataFrame:
    return analytics.bus_history(_case(spark, case_dir), bus_id)


def scenario_slice(spark: SparkSession, case_dir: str | Case, label: str = "Sim 1") -> DataFrame:
    return analytics.scenario_slice(_case(spark, case_dir), label)


def bus_cost_duration_curve(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return analytics.bus_cost_duration_curve(_case(spark, case_dir))


def line_flow_profile(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return analytics.line_flow_profile(_case(spark, case_dir))


def congestion_rent(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return analytics.congestion_rent(_case(spark, case_dir))


def energy_settlement(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return analytics.energy_settlement(_case(spark, case_dir))


def generator_dispatch_changes(spark: SparkSession, case_dir: str | Case, share: float = 0.5) -> DataFrame:
    return analytics.generator_dispatch_changes(_case(spark, case_dir), share)


# -- network -------------------------------------------------------------------
def network_islands(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return network.network_islands(_case(spark, case_dir))


def bus_degree(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return network.bus_degree(_case(spark, case_dir))


def hop_distance(spark: SparkSession, case_dir: str | Case, source: int = 1) -> DataFrame:
    return network.hop_distance(_case(spark, case_dir), source)


def parallel_lines(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return network.parallel_lines(_case(spark, case_dir))


def hydro_cascades(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return network.hydro_cascades(_case(spark, case_dir))


def cascade_generation(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return network.cascade_generation(_case(spark, case_dir))


def reservoir_energy(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return network.reservoir_energy(_case(spark, case_dir))


# -- data quality --------------------------------------------------------------
def result_duplicates(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return quality.result_duplicates(_case(spark, case_dir))


def unmatched_catalog_names(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return quality.unmatched_catalog_names(_case(spark, case_dir))


def catalog_name_repairs(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return quality.catalog_name_repairs(_case(spark, case_dir))


def duplicate_catalog_names(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return quality.duplicate_catalog_names(_case(spark, case_dir))


def scenario_summary(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return quality.scenario_summary(_case(spark, case_dir))


def null_measure_report(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return quality.null_measure_report(_case(spark, case_dir))


def catalog_consistency(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return quality.catalog_consistency(_case(spark, case_dir))


def series_violations(spark: SparkSession, case_dir: str | Case, out: str | None = None) -> DataFrame:
    """Write the findings as a report table and return it as stored."""
    df = quality.series_violations(_case(spark, case_dir))
    return _saved(spark, df, "series_violations", out)


def decimal_quarantine(spark: SparkSession, case_dir: str | Case, out: str | None = None) -> DataFrame:
    """Write the quarantine table and return it as stored."""
    df = quality.decimal_quarantine(_case(spark, case_dir))
    return _saved(spark, df, "decimal_quarantine", out)


# -- end-to-end jobs -----------------------------------------------------------
def relational_model(spark: SparkSession, case_dir: str | Case, out_dir: str | None = None) -> DataFrame:
    """Write the three dynamic tables; return (table_name, row_count) of what was saved."""
    out = out_dir or scratch_path(spark, "relational-model")
    return write_relational_model(_case(spark, case_dir), out)


def sql_views(spark: SparkSession, case_dir: str | Case) -> DataFrame:
    return views.sql_views(_case(spark, case_dir))


def scenario_export(spark: SparkSession, case_dir: str | Case, out_root: str | None = None) -> DataFrame:
    """Run the export; return (path, body) of every document written under the root."""
    root = out_root or scratch_path(spark, "scenario-export")
    export.export_scenarios(_case(spark, case_dir), root)
    return documents.read_documents(spark, root)


def scenario_manifest(spark: SparkSession, case_dir: str | Case, out_root: str | None = None) -> DataFrame:
    """Write ``Scenarios/hydrologies.json``; return (path, body) as written."""
    root = out_root or scratch_path(spark, "scenario-manifest")
    documents.write_documents(export.scenario_manifest(_case(spark, case_dir)), root)
    return documents.read_documents(spark, root)


def series_json_lines(spark: SparkSession, case_dir: str | Case, root: str | None = None) -> DataFrame:
    """Write the three series as JSON Lines folders; return the records read back."""
    base = root or scratch_path(spark, "series-json-lines")
    json_lines.write_series_json_lines(_case(spark, case_dir), base)
    return json_lines.read_series_json_lines(spark, base)


def _saved_with_quarantine(spark: SparkSession, case: Case, attr: str, table: str, name: str,
                           out: str | None) -> DataFrame:
    path = out or scratch_path(spark, name)
    quality.decimal_quarantine(case, (table,)).write.mode("overwrite") \
        .parquet(f"{path.rstrip('/')}_quarantine")
    return _saved(spark, getattr(case, attr), name, path)


def _saved(spark: SparkSession, df: DataFrame, name: str, out: str | None) -> DataFrame:
    path = out or scratch_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def scenario_clusters(spark: SparkSession, case_dir: str | Case, k: int = 3) -> DataFrame:
    return clustering.scenario_clusters(_case(spark, case_dir), k)
