"""Streaming jobs over rows landing in waves equal their batch versions."""

import json
import os
from collections import Counter
from functools import reduce

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from hydrogrid import Case, schemas
from hydrogrid.streaming import export_stream, ingest


def _case(spark, data_dir):
    return Case.from_folder(spark, str(data_dir / "sf0.001"))


def _waves(df, n):
    ordered = df.withColumn("_w", (df["src_pos"] % n).cast("int"))
    return [ordered.where(ordered["_w"] == i).drop("_w") for i in range(n)]


def test_ingest_survives_restart(spark, data_dir, scratch):
    case = _case(spark, data_dir)
    source, sink, ckpt = f"{scratch}/src", f"{scratch}/sink", f"{scratch}/ckpt"
    waves = _waves(case.raw("plpbar"), 3)
    for i, wave in enumerate(waves):
        wave.write.mode("append").parquet(source)
        if i != 1:
            ingest.start_bus_results_ingest(spark, source, sink, ckpt, available_now=True) \
                .awaitTermination()
    got = Counter(tuple(r) for r in spark.read.parquet(sink).collect())
    assert got == Counter(tuple(r) for r in case.bus_results.collect())


def test_a_batch_stopped_between_its_state_writes_is_made_up_for(spark, scratch, monkeypatch):
    def batch(*generators):
        """One block of made-up results: a bus, a line and (id, bus, position) of generators."""
        frames = {
            "plpbar": [{"Hidro": "Sim 1", "time": 1, "id": 1, "BarName": "A", "src_pos": 1}],
            "plplin": [{"Hidro": "Sim 1", "time": 1, "id": 1, "LinName": "L", "bus_a": 1, "bus_b": 1, "src_pos": 1}],
            "plpcen": [{"Hidro": "Sim 1", "time": 1, "id": i, "CenName": f"G{i}", "bus_id": b, "src_pos": p}
                       for i, b, p in generators]}
        parts = [spark.createDataFrame([tuple(r.get(c) for c in schemas.INPUTS[t].fieldNames()) for r in rows],
                                       schemas.INPUTS[t]).withColumn("_table", F.lit(t)) for t, rows in frames.items()]
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)

    lines = spark.createDataFrame([], schemas.INPUTS["linesinfo"])
    root, state = f"{scratch}/root", f"{scratch}/state"

    def apply(rows, number):
        export_stream.refresh_documents(spark, rows, number, state, lines, root)

    apply(batch((1, 1, 10)), 0)
    second = batch((1, 1, 10), (2, 1, 11))
    write = DataFrameWriter.parquet

    def stop_at_dimensions(self, path, *args, **options):
        if "_dims" in path:
            raise InterruptedError
        return write(self, path, *args, **options)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DataFrameWriter, "parquet", stop_at_dimensions)
        apply(second, 1)
    apply(second, 1)
    # An earlier row now says that generator 2 has no bus, so its document must go.
    apply(batch((2, 0, 5)), 2)
    paths = {r["path"] for r in export_stream.current_documents(spark, state, root).collect()}
    assert paths == {"Scenarios/hydrologies.json", "Scenarios/1/Bus/bus_1.json", "Scenarios/1/Centrals/central_1.json"}


def test_new_hydrologies_leave_other_documents_alone(spark, scratch, monkeypatch):
    """Made-up results: a second hydrology arrives with a late row of the first and without generator 2."""
    def rows(table, name, *found, **more):
        made = [{"Hidro": h, "time": t, "id": i, name: f"N{i}", "src_pos": p, **more} for h, t, i, p in found]
        return spark.createDataFrame([tuple(r.get(c) for c in schemas.INPUTS[table].fieldNames()) for r in made], schemas.INPUTS[table])

    waves = [{"plpbar": rows("plpbar", "BarName", ("Sim 1", 1, 1, 1), ("Sim 1", 1, 2, 2)),
              "plpcen": rows("plpcen", "CenName", ("Sim 1", 1, 1, 1), ("Sim 1", 1, 2, 2), ("Sim  2", 1, 1, 3), bus_id=1),
              "plplin": rows("plplin", "LinName", ("Sim 1", 1, 1, 1), ("Sim 1", 2, 1, 2), bus_a=1, bus_b=2)},
             {"plpbar": rows("plpbar", "BarName", ("Sim  2", 1, 1, 3), ("Sim 1", 2, 2, 4)),
              "plpcen": rows("plpcen", "CenName", ("Sim  2", 2, 1, 4), ("Sim  2", 2, 3, 5), bus_id=1),
              "plplin": rows("plplin", "LinName", ("Sim  2", 1, 1, 3), bus_a=1, bus_b=2)}]
    catalog = {"id": 1, "LinName": "N1", "bus_a": 1, "bus_b": 2}
    lines = spark.createDataFrame([tuple(catalog.get(c) for c in schemas.INPUTS["linesinfo"].fieldNames())], schemas.INPUTS["linesinfo"])
    root, state, built = f"{scratch}/root", f"{scratch}/state", []
    build = export_stream.scenario_documents

    def watched(case):
        docs = build(case)
        built.append({r["path"] for r in docs.collect()})
        return docs

    monkeypatch.setattr(export_stream, "scenario_documents", watched)
    for number, wave in enumerate(waves):
        tagged = [df.withColumn("_table", F.lit(t)) for t, df in wave.items()]
        export_stream.refresh_documents(spark, reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged),
                                        number, state, lines, root)
    whole = Case.from_frames(spark, linesinfo=lines, **{t: waves[0][t].union(waves[1][t]) for t in waves[0]})
    expected = {r["path"]: r["body"] for r in build(whole).collect()}
    assert {r["path"]: r["body"] for r in export_stream.current_documents(spark, state, root).collect()} == expected
    assert built[1] == {p for p in expected if "/1/" not in p} | {"Scenarios/1/Bus/bus_2.json", "Scenarios/1/Centrals/central_3.json"}
