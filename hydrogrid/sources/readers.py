"""Readers for the study's tables stored as Parquet or as the model's CSV files.

Parquet tables carry their own column names and ``src_pos``; they are checked
against the declared column set and cast to the declared types. CSV result
files are bound by position (the model's headers are not reliable), their
width is checked against the header, and ``src_pos`` is each record's place in
its files.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from hydrogrid import schemas
from hydrogrid.functions.numbers import KINDS, kind_place
from hydrogrid.sources.csv_records import charset, csv_records, with_fields


class SchemaMismatch(ValueError):
    """An input does not hold the declared set of columns."""


def check_columns(df: DataFrame, table: str, exact: bool | None = None) -> None:
    """Fail when ``df`` lacks a declared column of ``table`` (or, when exact, holds more)."""
    expected = schemas.INPUTS[table].fieldNames()
    exact = table in schemas.EXACT_COLUMNS if exact is None else exact
    present = df.columns
    missing = [c for c in expected if c not in present]
    extra = [c for c in present if c not in expected]
    if missing or (exact and extra):
        raise SchemaMismatch(
            f"{table}: expected columns {expected}; missing {missing}; unexpected {extra if exact else []}")


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` in declared order and types."""
    check_columns(df, table)
    declared = schemas.INPUTS[table]
    schema = df.schema
    if [(f.name, f.dataType) for f in schema.fields] == \
            [(f.name, f.dataType) for f in declared.fields]:
        return df
    source = {f.name: f.dataType for f in schema.fields}
    typed = _strictly_typed if table in schemas.RESULTS else _typed
    return df.select(*[typed(F.col(f.name), source[f.name], f.dataType).alias(f.name)
                       for f in schemas.INPUTS[table].fields])


def _strictly_typed(c: Column, source, target) -> Column:
    """As :func:`_typed`, but text that is no number fails the job; only blank text is null."""
    typed = _typed(c, source, target)
    if not isinstance(source, StringType) or isinstance(target, StringType):
        return typed
    message = F.concat(F.lit("result value is not a number: "), c)
    return F.when(typed.isNull() & (F.trim(c) != ""), F.raise_error(message).cast(target)).otherwise(typed)


def _typed(c: Column, source, target) -> Column:
    if source == target:
        return c
    if isinstance(target, (IntegerType, LongType)) and isinstance(source, StringType):
        # Integers written as "7" or "7.0" truncate; other text is null.
        return c.try_cast("double").cast(target)
    return c.try_cast(target)


# Footer schemas of local Parquet inputs, keyed by path and the files' sizes and
# modification times, so that reading the same unchanged case again skips
# schema inference (a Spark job per read).
_FOOTER_SCHEMAS: dict[tuple, StructType] = {}


def _local_fingerprint(path: str) -> tuple | None:
    if "://" in path and not path.startswith("file:"):
        return None
    local = re.sub(r"^file:/*", "/", path) if path.startswith("file:") else path
    if os.path.isfile(local):
        st = os.stat(local)
        return ((local, st.st_size, st.st_mtime_ns),)
    if not os.path.isdir(local):
        return None
    entries = []
    for folder, _, names in os.walk(local):
        for name in names:
            full = os.path.join(folder, name)
            st = os.stat(full)
            entries.append((full, st.st_size, st.st_mtime_ns))
    return tuple(sorted(entries))


def read_parquet_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one study table stored as Parquet, checked and typed."""
    key = (path, _local_fingerprint(path))
    if key[1] is not None and key in _FOOTER_SCHEMAS:
        df = spark.read.schema(_FOOTER_SCHEMAS[key]).parquet(path)
    else:
        df = spark.read.parquet(path)
        if key[1] is not None:
            _FOOTER_SCHEMAS[key] = df.schema
    return conform(df, table)


def csv_header(spark: SparkSession, path: str, table: str | None = None, encoding: str = "UTF-8", sep: str = ",") -> list[str]:
    """Column names of a CSV file, from its header; for a study's table, the declared ones where they bind by position.

    Fails if the header doesn't suit the table.
    """
    header = spark.read.option("header", True).option("sep", schemas.CSV_SEPARATORS.get(table, sep)).option("escape", '"') \
        .option("encoding", charset(encoding)).csv(path).columns
    if table is None:
        return header
    declared = [c for c in schemas.INPUTS[table].fieldNames() if c != "src_pos"]
    if table not in schemas.EXACT_COLUMNS:
        if set(declared) - set(header):
            raise SchemaMismatch(f"{path}: header {header} lacks some of {declared}")
        return header
    if len(header) != len(declared):
        raise SchemaMismatch(f"{path}: header has {len(header)} columns, expected {len(declared)}")
    return declared


def column_types(text: DataFrame) -> StructType:
    """The narrowest type that fits every value of each text column: int, bigint, double, else string; one pass over all rows."""
    places = text.agg(*[F.max(kind_place(F.col(f"`{c}`"))) for c in text.columns]).first()
    return StructType([StructField(c, StringType() if place is None else KINDS[place]) for c, place in zip(text.columns, places)])


def read_csv(spark: SparkSession, path: str, names: list[str] | None = None, sep: str = ",",
             encoding: str = "UTF-8", schema: StructType | None = None) -> DataFrame:
    """Read a CSV file (or folder) with a header row.

    With ``schema`` the columns are named by position and typed; text that
    doesn't fit its type is null. With only ``names`` they are named by
    position and stay text. With neither, names come from the header and types
    from the values. Padded numbers count as numbers; text is kept as written.
    """
    if schema is None and names is not None:
        return read_csv_text(spark, path, names, sep, encoding)
    if schema is not None and names is not None and len(names) != len(schema):
        raise SchemaMismatch(f"{path}: {len(names)} names for {len(schema)} typed columns")
    text = read_csv_text(spark, path, schema and schema.fieldNames(), sep, encoding)
    schema = column_types(text) if schema is None else schema
    return text.select(*[_typed(F.col(f"`{f.name}`"), StringType(), f.dataType).alias(name)
                         for name, f in zip(names or text.columns, schema.fields)])


def read_csv_text(spark: SparkSession, path: str, names: list[str] | None = None, sep: str = ",",
                  encoding: str = "UTF-8", position: bool = False) -> DataFrame:
    """Read a CSV file (or folder) with a header row, every column as text, an empty field as null.

    With ``names`` the columns are renamed by position and the header's width
    must equal ``len(names)``. Values are kept exactly as written, also quotes
    and line breaks in quoted fields; padded numbers such as ``"  7"`` still
    parse because casting text to a number ignores surrounding white space.
    With ``position``, ``src_pos`` orders the rows as in their files.
    """
    header = csv_header(spark, path, None, encoding, sep)
    if names is not None and len(header) != len(names):
        raise SchemaMismatch(f"{path}: header has {len(header)} columns, expected {len(names)}")
    fields = with_fields(csv_records(spark, path, encoding), [f"c{k}" for k in range(len(header))], sep)
    return fields.select(*[F.col(f"c{k}").alias(c) for k, c in enumerate(names or header)], *(["src_pos"] if position else []))


def read_semicolon_csv(spark: SparkSession, path: str, names: list[str] | None = None,
                       encoding: str = "UTF-8") -> DataFrame:
    """Read a hand-kept catalog: semicolon separated, decimal commas left as text."""
    return read_csv_text(spark, path, names, ";", encoding)


def read_csv_table(spark: SparkSession, path: str, table: str, encoding: str = "UTF-8") -> DataFrame:
    """Read one study table from the model's CSV layout, checked and typed.

    Result tables and attribute catalogs bind by position; the key catalogs
    (``centrales``, ``lineas``) bind by header name.
    """
    names = csv_header(spark, path, table, encoding)
    declared = schemas.INPUTS[table].fieldNames()
    text = read_csv_text(spark, path, names, schemas.CSV_SEPARATORS[table], encoding, position="src_pos" in declared)
    return conform(text.select(*declared), table)
