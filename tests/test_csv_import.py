"""CSV text is read exactly, and the import job loses no value. All rows here are made up for the test."""

import csv
import random

import pytest
from hydrogrid.sources import readers
from hydrogrid.sources.csv_records import OpenQuote, csv_records, with_fields


def _write(path, text, encoding="utf-8"):
    with open(path, "w", newline="", encoding=encoding) as out:
        out.write(text)


def test_records_are_exact_however_files_are_split(spark, scratch):
    draw, wanted = random.Random(1), []
    word = lambda: "".join(draw.choice('ab ,"\n;é\r') for _ in range(draw.choice([0, 0, 3, 9])))
    for number in range(3):
        with open(f"{scratch}/part-{number}.csv", "w", newline="", encoding="utf-8") as out:
            writer, line = csv.writer(out, lineterminator="\n"), 2
            writer.writerow("abc")
            for k in range(2000):
                row = [f"{number}-{k}", word(), word()]
                writer.writerow(row)
                wanted.append((line, *[x or None for x in row]))
                line += 1 + sum(x.count("\n") for x in row)
    old = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for size in ("3000", "1000000"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            spark.conf.set("spark.sql.files.openCostInBytes", "0")
            found = with_fields(csv_records(spark, scratch), ["a", "b", "c"]).orderBy("src_pos").collect()
            assert [(r.line, r.a, r.b, r.c) for r in found] == wanted and not any(r.misfit for r in found)
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)


def test_encodings_line_ends_and_open_quotes(spark, scratch):
    _write(f"{scratch}/latin.csv", 'ñ;b\r\n"say ""hé"", x";1\r\n\r\n;2\r\n', "latin1")
    found = readers.read_csv_text(spark, f"{scratch}/latin.csv", sep=";", encoding="latin1", position=True).orderBy("src_pos")
    assert found.columns == ["ñ", "b", "src_pos"] and [tuple(r)[:2] for r in found.collect()] == [('say "hé", x', "1"), (None, "2")]
    _write(f"{scratch}/open.csv", 'a,b\n1,"2\n3,4\n')
    with pytest.raises(OpenQuote, match="open.csv"):
        csv_records(spark, f"{scratch}/open.csv")


def test_types_come_from_all_values(spark):
    rows = [("1", " 7", "1.5", "1", None, "3000000000", "1,5", "1"), ("-2", "8 ", "1e3", "x", " ", "1", "2", "99999999999999999999")]
    text = spark.createDataFrame(rows, ", ".join(f"c{k} string" for k in range(8)))
    assert [f.dataType.simpleString() for f in readers.column_types(text)] == ["int", "int", "double", "string", "string", "bigint", "string", "double"]
