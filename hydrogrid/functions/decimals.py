"""Decimal-comma numbers as typed in the hand-kept catalogs.

Rule: null or blank text is null. Otherwise, ignoring surrounding white space
and reading every comma as a point, the text must be an optional minus sign,
digits, and optionally one point followed by digits (``"-33,45"`` and
``"-33.45"`` both give -33.45). Anything else (``"1.234,5"``, ``"12,3,4"``)
is malformed: it parses to null and is reported by the quarantine job.
Thousands separators are not accepted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_text(c: Column | str) -> Column:
    """Trimmed text with commas turned into points (still a string)."""
    trimmed = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    return F.translate(trimmed, ",", ".")


def is_blank(c: Column | str) -> Column:
    return F.regexp_replace(_col(c), r"\s", "") == F.lit("")


def is_malformed_decimal(c: Column | str) -> Column:
    """True for non-null, non-blank text that breaks the decimal rule."""
    text = _col(c)
    return (text.isNotNull() & ~is_blank(text)
            & ~decimal_text(text).rlike(DECIMAL_PATTERN))


def parse_decimal(c: Column | str) -> Column:
    """Parse decimal-comma text as a double; null when blank or malformed."""
    normalized = decimal_text(c)
    return F.when(normalized.rlike(DECIMAL_PATTERN), normalized.cast("double"))
