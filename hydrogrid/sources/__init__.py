"""Readers (Parquet, CSV) and the cleaning loaders of the study's tables."""

from hydrogrid.sources.readers import (SchemaMismatch, check_columns, conform, read_csv,
                                       read_csv_table, read_parquet_table, read_semicolon_csv)
from hydrogrid.sources.loaders import (load_bus_locations, load_bus_results,
                                       load_generator_catalog, load_generator_info,
                                       load_generator_results, load_line_catalog,
                                       load_line_info, load_line_results)

__all__ = ["SchemaMismatch", "check_columns", "conform", "read_csv", "read_csv_table",
           "read_parquet_table", "read_semicolon_csv", "load_bus_results",
           "load_generator_results", "load_line_results", "load_bus_locations",
           "load_generator_info", "load_line_info", "load_generator_catalog",
           "load_line_catalog"]
