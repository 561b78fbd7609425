"""A study case: the eight input tables as lazy, typed DataFrames.

A case is read from a folder holding ``plpbar``, ``plpcen``, ``plplin``,
``ubibar``, ``centralesinfo``, ``linesinfo``, ``centrales`` and ``lineas``
(Parquet by default, or the model's CSV files, which are typed and staged
once as Parquet in the checkpoint folder), or built from DataFrames.
Derived frames (dimensions, series) are memoised per case so that a job that
needs one several times plans it once, letting Spark reuse its exchanges.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hydrogrid import sources
from hydrogrid.session import scratch_path
from hydrogrid.sources import readers

TABLES = ("plpbar", "plpcen", "plplin", "ubibar", "centralesinfo", "linesinfo",
          "centrales", "lineas")


def _staged(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """Write a typed CSV load once as Parquet under the checkpoint folder and read it back.

    The file-order position of CSV rows is computed while scanning; staging
    fixes it as a plain column, and later plans get Parquet's column pruning
    and filter pushdown.
    """
    path = scratch_path(spark, f"staged-{table}")
    df.write.parquet(path)
    return spark.read.parquet(path)


class Case:
    def __init__(self, spark: SparkSession, loader: Callable[[str], DataFrame]):
        self.spark = spark
        self._loader = loader
        self._raw: dict[str, DataFrame] = {}
        self._memo: dict[str, object] = {}

    # -- construction -------------------------------------------------------
    @classmethod
    def from_folder(cls, spark: SparkSession, root: str, fmt: str = "parquet",
                    encoding: str = "UTF-8") -> "Case":
        root = root.rstrip("/")
        if fmt == "parquet":
            return cls(spark, lambda t: readers.read_parquet_table(spark, f"{root}/{t}.parquet", t))
        if fmt == "csv":
            return cls(spark, lambda t: _staged(spark, readers.read_csv_table(
                spark, f"{root}/{t}.csv", t, encoding), t))
        raise ValueError(f"unknown format {fmt!r}")

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Case":
        """Build a case from DataFrames named after the tables; each is conformed."""
        conformed = {name: readers.conform(df, name) for name, df in frames.items()}

        def load(table: str) -> DataFrame:
            if table not in conformed:
                raise KeyError(f"case has no table {table!r}")
            return conformed[table]
        return cls(spark, load)

    # -- raw, typed inputs --------------------------------------------------
    def raw(self, table: str) -> DataFrame:
        if table not in TABLES:
            raise KeyError(table)
        if table not in self._raw:
            self._raw[table] = self._loader(table)
        return self._raw[table]

    # -- cleaned inputs ------------------------------------------------------
    @property
    def bus_results(self) -> DataFrame:
        return self.memo("bus_results", lambda: sources.load_bus_results(self.raw("plpbar")))

    @property
    def generator_results(self) -> DataFrame:
        return self.memo("generator_results",
                         lambda: sources.load_generator_results(self.raw("plpcen")))

    @property
    def line_results(self) -> DataFrame:
        return self.memo("line_results", lambda: sources.load_line_results(self.raw("plplin")))

    @property
    def bus_locations(self) -> DataFrame:
        return self.memo("bus_locations", lambda: sources.load_bus_locations(self.raw("ubibar")))

    @property
    def generator_info(self) -> DataFrame:
        return self.memo("generator_info",
                         lambda: sources.load_generator_info(self.raw("centralesinfo")))

    @property
    def line_info(self) -> DataFrame:
        return self.memo("line_info", lambda: sources.load_line_info(self.raw("linesinfo")))

    @property
    def generator_catalog(self) -> DataFrame:
        return self.memo("generator_catalog",
                         lambda: sources.load_generator_catalog(self.raw("centrales")))

    @property
    def line_catalog(self) -> DataFrame:
        return self.memo("line_catalog", lambda: sources.load_line_catalog(self.raw("lineas")))

    def row_count(self, name: str) -> int:
        """Rows of a cleaned input such as ``bus_results``, counted once."""
        return self.memo(f"{name} rows", lambda: getattr(self, name).count())

    # -- memo ----------------------------------------------------------------
    def memo(self, key: str, build: Callable[[], object]):
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def seed(self, key: str, value: object) -> None:
        """Fix a derived frame, e.g. a dimension computed on a larger case."""
        self._memo[key] = value
