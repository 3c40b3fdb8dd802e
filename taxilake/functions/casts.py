"""Typed casts of raw trip columns.

Raw feeds store codes (vendor, rate code, payment type, passenger count) as
doubles and money as doubles. Staging turns codes into integers, rounding a
fractional value half to even, and money into exact ``decimal(18,3)``.
A strict cast fails the job on a value it cannot represent; a lenient one
gives NULL instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from taxilake.functions.util import as_col

MONEY = "decimal(18,3)"


def _integral(c: Column, target: str, strict: bool, source: str) -> Column:
    if source == "integer":
        return c.cast(target) if strict else c.try_cast(target)
    if source == "float":
        # rint rounds a double half to even without leaving floating point.
        return F.rint(c).cast(target) if strict else F.rint(c).try_cast(target)
    # Text goes through an exact decimal and rounds half away from zero.
    if strict:
        return F.round(c.cast("decimal(38,9)"), 0).cast(target)
    return F.round(c.try_cast("decimal(38,9)"), 0).try_cast(target)


def to_int(col, strict: bool = True, source: str = "float") -> Column:
    """Integer code from a ``float`` (double), ``integer`` or ``text`` column.

    A fractional double is rounded half to even (2.5 gives 2, 2.7 gives 3);
    text such as ``'1.0'`` is read as an exact number and rounded half away
    from zero (``'2.5'`` gives 3). A strict cast fails the job on a value it
    cannot represent; a lenient one gives NULL.
    """
    return _integral(as_col(col), "int", strict, source)


def to_long(col, strict: bool = True, source: str = "float") -> Column:
    """Like :func:`to_int`, to a 64-bit integer."""
    return _integral(as_col(col), "bigint", strict, source)


def source_kind(data_type) -> str:
    """``integer``, ``float`` or ``text``: how :func:`to_int` should read a column of ``data_type``."""
    name = data_type.typeName()
    if name in ("byte", "short", "integer", "long"):
        return "integer"
    if name in ("float", "double", "decimal"):
        return "float" if name != "decimal" else "text"
    return "text"


def to_money(col, strict: bool = True) -> Column:
    """Exact ``decimal(18,3)`` amount; ``-0.0`` becomes ``0.000``.

    A strict cast fails the job on NaN, infinity and text that is no number; a
    lenient one gives NULL.
    """
    c = as_col(col)
    if not strict:
        return c.try_cast(MONEY)
    # A plain cast of these doubles to a decimal gives NULL, even in ANSI mode.
    number = c.cast("double")
    unfit = F.isnan(number) | (F.abs(number) == float("inf"))
    return F.when(unfit, F.raise_error(F.concat(F.lit("no amount: "), c.cast("string")))).otherwise(c.cast(MONEY))
