"""Series as JSON Lines: one file a series, every record in it, and targets that are never overwritten."""

import json
import os

import pytest

from hydrogrid import Case
from hydrogrid.operators import series
from hydrogrid.plans.json_lines import TargetExists, read_series_json_lines, write_series_json_lines

from test_micro_case import FILES


def test_each_series_is_one_file_of_its_records(spark, scratch):
    for name, text in FILES.items():
        with open(f"{scratch}/{name}", "w") as out:
            out.write(text)
    case, root = Case.from_folder(spark, scratch, fmt="csv"), f"{scratch}/out"
    write_series_json_lines(case, root)
    frames = {"bus": series.bus_series(case), "central": series.generator_series(case), "line": series.line_series(case)}
    wanted = {(kind, r.scenario, r.id, r.time): {k: v for k, v in r.asDict().items() if k not in ("scenario", "id")}
              for kind, df in frames.items() for r in df.collect()}
    stored = read_series_json_lines(spark, root).collect()
    assert len(stored) == len(wanted) == 20
    assert {tuple(r)[:4]: json.loads(r.record) for r in stored} == wanted
    found = {os.path.relpath(os.path.join(d, f), root) for d, _, fs in os.walk(root) for f in fs if f != "_SUCCESS"}
    assert found == {f"{kind}/scenario={n}/id={i}/part-00000.json" for kind, n, i, _ in wanted}
    with open(f"{root}/bus/scenario=1/id=2/part-00000.json") as file:
        assert [json.loads(line)["time"] for line in file] == [1, 2]
    assert spark.read.json(f"{root}/bus").where("scenario = 1 and id = 2").count() == 2

    with pytest.raises(TargetExists):
        write_series_json_lines(case, root)
    os.makedirs(f"{scratch}/other/line")
    with pytest.raises(TargetExists):
        write_series_json_lines(case, f"{scratch}/other")
    assert os.listdir(f"{scratch}/other") == ["line"]
