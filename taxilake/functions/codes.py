"""Code-to-label mappings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from taxilake.functions.util import as_col

# Meter vendor names by vendor code; other codes have no name.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies",
    2: "VeriFone Inc.",
    4: "Unknown/Other",
}


def map_codes(col, mapping: dict) -> Column:
    """``CASE`` over a dictionary; codes outside it give NULL."""
    c = as_col(col)
    expr = None
    for code, label in mapping.items():
        expr = F.when(c == F.lit(code), F.lit(label)) if expr is None else expr.when(c == F.lit(code), F.lit(label))
    return expr if expr is not None else F.lit(None).cast("string")


def vendor_name(col) -> Column:
    """The vendor name of a meter vendor code, NULL when it has none."""
    return map_codes(col, VENDOR_NAMES)
