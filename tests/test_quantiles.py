"""Approximate percentiles stay within the allowed rank band of the exact ones."""

import math
from collections import defaultdict

import pytest

from hydrogrid import Case
from hydrogrid.operators import analytics, series


def _check(values_by_id, rows, qs, cols):
    for r in rows:
        vals = sorted(values_by_id[r["id"]])
        n = len(vals)
        assert r["n"] == n
        for q, c in zip(qs, cols):
            target, slack = math.ceil(q * n), math.ceil(0.01 * n)
            got = r[c]
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, f"{c} of id {r['id']} is not a value of the group"
            assert any(abs(k - target) <= slack for k in ranks), (r["id"], c, got)


@pytest.mark.parametrize("case_name", ["sf0.01", "odd"])
def test_bus_cost_quantiles(spark, data_dir, case_name):
    case = Case.from_folder(spark, str(data_dir / case_name))
    vals = defaultdict(list)
    for r in series.bus_series(case).where("marginal_cost IS NOT NULL").collect():
        vals[r["id"]].append(r["marginal_cost"])
    rows = analytics.bus_cost_quantiles_approx(case).collect()
    assert {r["id"] for r in rows} == set(vals)
    _check(vals, rows, [0.1, 0.5, 0.9], ["p10", "p50", "p90"])


@pytest.mark.parametrize("case_name", ["sf0.01", "odd"])
def test_generation_quantiles(spark, data_dir, case_name):
    case = Case.from_folder(spark, str(data_dir / case_name))
    vals = defaultdict(list)
    for r in series.generator_series(case).where("CenPgen IS NOT NULL").collect():
        vals[r["id"]].append(r["CenPgen"])
    rows = analytics.generation_quantiles_approx(case).collect()
    assert {r["id"] for r in rows} == set(vals)
    _check(vals, rows, [0.5, 0.9], ["p50", "p90"])
