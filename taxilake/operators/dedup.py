"""Keep one row per key.

``row_number() = 1`` over a key window is planned by Spark as a window group
limit: each task keeps only its best row per key before the shuffle, so the
exchange carries at most one row per key and task. Ties that the ordering
leaves open are broken on every remaining column, ascending with NULLs last,
so the survivor never depends on input order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _tiebreak(df: DataFrame, keys: Sequence[str], used: Sequence[str],
              columns: Sequence[str] | None) -> list[Column]:
    skip = {c.lower() for c in list(keys) + list(used)}
    names = columns if columns is not None else df.columns
    return [F.col(c).asc_nulls_last() for c in names if c.lower() not in skip]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
               order_names: Sequence[str] = (), tiebreak_columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys`` (NULLs group together): the first by ``order``.

    ``order_names`` lists the columns ``order`` already sorts on; every other
    column (in ``tiebreak_columns`` order, default the frame's) breaks ties.
    """
    window = Window.partitionBy(*keys).orderBy(*order, *_tiebreak(df, keys, order_names, tiebreak_columns))
    rn = "__keep_rank"
    return df.withColumn(rn, F.row_number().over(window)).where(F.col(rn) == 1).drop(rn)


def keep_earliest(df: DataFrame, keys: Sequence[str], by: str,
                  tiebreak_columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the smallest ``by``, NULL last."""
    return keep_first(df, keys, [F.col(by).asc_nulls_last()], [by], tiebreak_columns)


def keep_latest(df: DataFrame, keys: Sequence[str], version: str,
                tiebreak_columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the largest ``version``, NULL last."""
    return keep_first(df, keys, [F.col(version).desc_nulls_last()], [version], tiebreak_columns)
