"""Missing and repeated blocks of long series. All rows here are made up for the test."""

import re

from hydrogrid import Case, schemas
from hydrogrid.operators import quality


def _rows(spark, table, blocks, **values):
    """Rows of one entity of hydrology Sim 1 in ``blocks``, null where nothing is given."""
    schema = schemas.INPUTS[table]
    known = {"Hidro": "Sim 1", "TipoEtapa": "B1", "id": 1} | values
    return spark.createDataFrame([tuple((known | {"time": t, "src_pos": k}).get(c) for c in schema.fieldNames()) for k, t in enumerate(blocks)], schema)


def test_blocks_are_counted_whatever_slice_they_lie_in(spark):
    info = spark.createDataFrame([], schemas.INPUTS["linesinfo"])
    buses = _rows(spark, "plpbar", [0, 1, 16, 16, 17, 17, 17, *range(33, 51), 50, 99, 99], BarName="Norte") \
        .unionByName(_rows(spark, "plpbar", [60], BarName="Sur", id=2))
    case = Case.from_frames(spark, plpbar=buses, plpcen=_rows(spark, "plpcen", [], CenName="Sol"),
                            plplin=_rows(spark, "plplin", [50], LinName="Troncal", bus_a=1, bus_b=2), linesinfo=info)
    found = quality.series_violations(case)
    blocks = {(r.finding, r.id, r.time, r.n) for r in found.where("entity = 'bus'").collect()}
    assert blocks == {("missing_block", 1, t, None) for t in [*range(2, 16), *range(18, 33)]} \
        | {("missing_block", 2, t, None) for t in range(1, 51)} \
        | {("repeated_block", 1, 16, 2), ("repeated_block", 1, 17, 3), ("repeated_block", 1, 50, 2)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"Aggregate \[Hidro#\d+, id#\d+L, time#\d+\]", plan)  # tasks would hold a row for each block
