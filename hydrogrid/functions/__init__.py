"""Column expressions used throughout the package (all JVM built-ins, no UDFs)."""

from hydrogrid.functions.text import line_label, strip_spaces
from hydrogrid.functions.decimals import (decimal_text, is_blank, is_malformed_decimal,
                                          parse_decimal)

__all__ = ["strip_spaces", "line_label", "decimal_text", "is_blank", "is_malformed_decimal",
           "parse_decimal"]
