"""Comparison of Spark rows with DuckDB rows: same multiset, doubles within 1e-9."""

import math


def _key(v):
    if isinstance(v, float):
        return (1, "nan") if math.isnan(v) else (1, round(v, 3))
    if v is None:
        return (0, "")
    if isinstance(v, (list, tuple)):
        return (2, tuple(_key(x) for x in v))
    return (3, str(v))


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, duck_rows):
    assert len(spark_rows) == len(duck_rows), f"{len(spark_rows)} rows, expected {len(duck_rows)}"
    got = sorted(spark_rows, key=lambda r: tuple(_key(v) for v in r))
    exp = sorted(duck_rows, key=lambda r: tuple(_key(v) for v in r))
    bad = [(g, e) for g, e in zip(got, exp) if not _close(tuple(g), tuple(e))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
