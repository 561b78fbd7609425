"""Name cleaning and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove every U+0020 space, interior ones included.

    Tabs, no-break spaces, case and accent forms are left as they are, so
    names compare by exact code points after cleaning. This is not ``trim``.
    """
    return F.replace(_col(c), F.lit(" "), F.lit(""))


def line_label(name_a: Column | str, name_b: Column | str) -> Column:
    """``'<bus a>-><bus b>'``; null when either name is null."""
    return F.concat(_col(name_a), F.lit("->"), _col(name_b))
