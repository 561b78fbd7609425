"""Differences of two stored runs. All rows here are made up for the test."""

import math

from hydrogrid import Case, schemas
from hydrogrid.plans.run_diff import compare_runs, store_run


def _run(spark, root, costs, buckets=4):
    """Store a run whose bus results have the given costs: {(id, time): cost or a list of costs, later written last}."""
    rows = [(f"Sim  {k % 2}", t, "B1", k, "Bus", v, *[0.0] * 6, n) for (k, t), values in costs.items()
            for n, v in enumerate(values if isinstance(values, list) else [values])]
    frames = {name: spark.createDataFrame(rows if name == "plpbar" else [], schemas.INPUTS[name]) for name in ("plpbar", "plpcen", "plplin")}
    store_run(Case.from_frames(spark, **frames), root, buckets)


def test_added_removed_and_changed_results(spark, scratch):
    old = {(1, 1): 1.0, (1, 2): None, (1, 3): math.nan, (2, 1): 5.0, (2, 2): [7.0, 8.0], (3, 1): None, (4, 1): 2.0} | {(k, 9): 1.0 for k in range(10, 60)}
    new = {(1, 1): 1.0, (1, 2): None, (1, 3): math.nan, (2, 1): 6.0, (2, 2): 8.0, (3, 1): 3.0, (5, 1): None} | {(k, 9): 1.0 for k in range(10, 60)}
    _run(spark, f"{scratch}/old", old)
    _run(spark, f"{scratch}/new", new)
    compared = compare_runs(spark, f"{scratch}/old", f"{scratch}/new")
    found = {tuple(r) for r in compared.collect()}
    assert found == {("plpbar", "Sim0", 2, 1, "changed", 5.0, 6.0), ("plpbar", "Sim1", 3, 1, "changed", None, 3.0),
                     ("plpbar", "Sim0", 4, 1, "removed", 2.0, None), ("plpbar", "Sim1", 5, 1, "added", None, None)}
    plan = compared._jdf.queryExecution().executedPlan().toString()
    assert "Join" in plan and "Exchange hashpartitioning" not in plan
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    back = {tuple(r) for r in compare_runs(spark, f"{scratch}/new", f"{scratch}/old").collect()}
    assert back == {(*r[:4], swap[r[4]], r[6], r[5]) for r in found}
    assert compare_runs(spark, f"{scratch}/old", f"{scratch}/old").count() == 0


def test_runs_of_other_bucket_numbers_compare_too(spark, scratch):
    _run(spark, f"{scratch}/old", {(k, 1): 1.0 for k in range(30)}, 3)
    _run(spark, f"{scratch}/new", {(k, 1): float(k == 7) for k in range(30)}, 4)
    assert compare_runs(spark, f"{scratch}/old", f"{scratch}/new").count() == 29
