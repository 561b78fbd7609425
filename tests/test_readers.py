"""Inputs with a wrong column set fail before anything is computed."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from hydrogrid import schemas
from hydrogrid.sources import SchemaMismatch, conform, readers


def test_extra_or_missing_columns_fail(spark, data_dir):
    raw = spark.read.parquet(str(data_dir / "sf0.001" / "plpbar.parquet"))
    assert conform(raw, "plpbar").columns == raw.columns
    with pytest.raises(SchemaMismatch):
        conform(raw.withColumn("extra", F.lit(1)), "plpbar")
    with pytest.raises(SchemaMismatch):
        conform(raw.drop("BarRetE"), "plpbar")


def test_key_catalogs_bind_by_name(spark):
    # Made-up catalog rows with an unrelated extra column.
    df = spark.createDataFrame([(" x ", 7, "A B")], "note string, cen_id long, cen_name string")
    out = conform(df, "centrales")
    assert out.columns == ["cen_id", "cen_name"]
    assert out.first()["cen_name"] == "A B"


def test_text_integers_truncate(spark):
    # Made-up text values as a CSV load would give them.
    df = spark.createDataFrame([("7",), ("7.0",), ("  8 ",), ("x",)], "cen_id string") \
        .withColumn("cen_name", F.lit("n"))
    assert [r[0] for r in conform(df, "centrales").collect()] == [7, 7, 8, None]


def test_malformed_result_values_fail(spark):
    # Made-up result rows as text: a decimal comma must not turn into null unnoticed.
    names = schemas.INPUTS["plpbar"].fieldNames()
    row = {**dict.fromkeys(names, "1"), "CMgBar": "12.5", "DemBarP": " "}
    text = ", ".join(f"{n} string" for n in names)
    read = lambda **change: conform(spark.createDataFrame([tuple({**row, **change}.values())], text), "plpbar").first()
    assert (read()["CMgBar"], read()["DemBarP"]) == (12.5, None)
    for change in ({"CMgBar": "12;5"}, {"time": "x2"}):
        with pytest.raises(Exception, match="result value is not a number"):
            read(**change)


def test_csv_types_are_inferred_or_given(spark, scratch):
    path = f"{scratch}/t.csv"
    with open(path, "w") as out:
        out.write("id,cost.mean,name\n  7,1.5, a \n8,,b\n")
    found = readers.read_csv(spark, path)
    assert found.dtypes == [("id", "int"), ("cost.mean", "double"), ("name", "string")]
    assert [tuple(r) for r in found.collect()] == [(7, 1.5, " a "), (8, None, "b")]
    given = StructType([StructField("n", LongType()), StructField("cost", StringType()), StructField("x", DoubleType())])
    assert [tuple(r) for r in readers.read_csv(spark, path, schema=given).collect()] == [(7, "1.5", None), (8, None, None)]
    assert {t for _, t in readers.read_csv(spark, path, ["a", "b", "c"]).dtypes} == {"string"}
