"""Declared data checks and the suite runner.

Each check yields a report row ``(table_name, check_name, column_name,
failures, status)``. Row-level checks of one table are fused into a single
aggregation, and into the grouped pass of a ``unique`` check when the suite
has one, so a suite costs one pass over the table plus one grouped pass per
further key check (unique combination, relationship). NULL passes every
check except ``not_null``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

REPORT_COLUMNS = ["table_name", "check_name", "column_name", "failures", "status"]


class DataCheckError(AssertionError):
    """Raised by :func:`run_checks` when asked to fail on a failing check."""


@dataclass(frozen=True)
class Check:
    """One declared check.

    A row check gives ``measure``, an aggregate expression counting failures.
    A key check gives ``evaluate``, a function of the table returning a
    one-row, one-column frame of failures.
    """

    check_name: str
    column_name: str | None
    measure: Column | None = None
    evaluate: Callable[[DataFrame], DataFrame] | None = field(default=None, compare=False)
    violation: Column | None = None


def _count_if(pred: Column) -> Column:
    return F.count_if(F.coalesce(pred, F.lit(False)))


def _row_check(name: str, column: str | None, violation: Column) -> Check:
    return Check(name, column, _count_if(violation), violation=violation)


def not_null(col: str) -> Check:
    """Counts NULLs; a NaN is not NULL."""
    return _row_check("not_null", col, F.col(col).isNull())


def positive(col: str) -> Check:
    """Counts values ``<= 0`` (``-0.0`` included)."""
    return _row_check("positive", col, F.col(col) <= 0)


def non_negative(col: str) -> Check:
    """Counts values ``< 0``."""
    return _row_check("non_negative", col, F.col(col) < 0)


def accepted_values(col: str, values: Sequence) -> Check:
    """Counts distinct non-NULL values outside ``values``."""
    c = F.col(col)
    return Check("accepted_values", col, F.count_distinct(F.when(~c.isin(list(values)), c)))


def row_rule(name: str, violation: Column, column: str | None = None) -> Check:
    """Counts rows matching ``violation``; a NULL outcome passes."""
    return _row_check(name, column, violation)


def not_empty() -> Check:
    """1 when the table has no rows, else 0."""
    return Check("not_empty", None, F.when(F.count(F.lit(1)) == 0, 1).otherwise(0))


def scalar(name: str, measure: Column, expected, column: str | None = None) -> Check:
    """1 when the aggregate ``measure`` differs from ``expected``, else 0."""
    return Check(name, column, F.when(measure.eqNullSafe(F.lit(expected)), 0).otherwise(1))


def repeated_values(df: DataFrame, cols: Sequence[str], skip_nulls: bool) -> DataFrame:
    """Groups of ``cols`` occurring more than once, with ``occurrences``."""
    src = df
    if skip_nulls:
        for c in cols:
            src = src.where(F.col(c).isNotNull())
    return (src.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def unique(col: str) -> Check:
    """Counts distinct non-NULL values that occur more than once."""
    return Check("unique", col, evaluate=lambda df: repeated_values(df, [col], True)
                 .agg(F.count(F.lit(1)).alias("failures")))


def unique_combination(cols: Sequence[str]) -> Check:
    """Counts tuples of ``cols`` that repeat; NULLs group together."""
    return Check("unique_combination", ",".join(cols), evaluate=lambda df: repeated_values(df, cols, False)
                 .agg(F.count(F.lit(1)).alias("failures")))


def relationship(col: str, parent: DataFrame, parent_key: str) -> Check:
    """Counts rows whose non-NULL ``col`` has no equal ``parent_key`` in ``parent``."""
    def evaluate(df: DataFrame) -> DataFrame:
        keys = parent.select(F.col(parent_key).alias("__parent_key")).distinct()
        orphans = df.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("__parent_key"), "left_anti")
        return orphans.agg(F.count(F.lit(1)).alias("failures"))
    return Check("relationships", col, evaluate=evaluate)


def _status(failures: Column) -> Column:
    return F.when(failures == 0, F.lit("pass")).otherwise(F.lit("fail"))


def _long(wide: DataFrame, labelled: list[tuple[Check, str]]) -> DataFrame:
    """One row per check from a one-row frame holding each check's failures."""
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c.check_name).alias("check_name"), F.lit(c.column_name).cast("string").alias("column_name"),
                 F.col(name).cast("bigint").alias("failures"))
        for c, name in labelled])).alias("r")).select("r.*")


def _short(df: DataFrame, col: str) -> Column:
    """A value to group by instead of ``col``, equal for equal values only.

    Hexadecimal text, the form of hashed ids, is packed into half its bytes.
    """
    c = F.col(col)
    if df.select(c).schema[0].dataType != StringType():
        return c
    packed = F.concat(F.lit(b"\x01"), F.unhex(c))
    return F.when(c.rlike("^([0-9a-f]{2})+$"), packed).otherwise(F.concat(F.lit(b"\x00"), c.cast("binary")))


def _fused_with_unique(df: DataFrame, unique_check: Check, row_checks: list[Check]) -> tuple[DataFrame, list[Check]]:
    """The unique check and the row checks that decompose, in one grouped pass.

    Grouping by the unique column gives each value's row count and its
    violation counts; summing those gives the row checks' failures, and
    counting non-NULL values with more than one row gives the unique check's.
    Returns the report part and the row checks left for a separate pass.
    """
    col = unique_check.column_name
    fusable = [c for c in row_checks if c.violation is not None or c.check_name == "not_empty"]
    rest = [c for c in row_checks if c not in fusable]
    per_value = df.groupBy(_short(df, col).alias("__value")).agg(F.count(F.lit(1)).alias("__n"), *[
        F.count_if(F.coalesce(c.violation, F.lit(False))).alias(f"__v{i}")
        for i, c in enumerate(fusable) if c.violation is not None])
    aggs = [F.count_if(F.col("__value").isNotNull() & (F.col("__n") > 1)).alias("__unique")]
    for i, c in enumerate(fusable):
        if c.violation is not None:
            aggs.append(F.coalesce(F.sum(f"__v{i}"), F.lit(0)).alias(f"__f{i}"))
        else:
            aggs.append(F.when(F.coalesce(F.sum("__n"), F.lit(0)) == 0, 1).otherwise(0).alias(f"__f{i}"))
    wide = per_value.agg(*aggs)
    part = _long(wide, [(unique_check, "__unique")] + [(c, f"__f{i}") for i, c in enumerate(fusable)])
    return part, rest


def _may_repeat(df: DataFrame, col: str) -> bool:
    """Whether two non-NULL values of ``col`` have one short hash; if none have, none are equal."""
    per_hash = df.where(F.col(col).isNotNull()).groupBy(F.xxhash64(col)).agg(F.count(F.lit(1)).alias("n"))
    return (per_hash.agg(F.max("n")).first()[0] or 0) > 1


def run_checks(df: DataFrame, table_name: str, checks: Sequence[Check],
               raise_on_error: bool = False, stored: bool = False) -> DataFrame:
    """Run a table's checks and return the report, one row per check.

    When the suite has a ``unique`` check, it and the row checks are
    evaluated in one grouped pass over the table; otherwise the row checks
    share one aggregation. Each other key check adds one grouped pass. With
    ``raise_on_error`` the report is computed at once and
    :class:`DataCheckError` is raised if any check fails.

    ``stored`` says that ``df`` reads a stored table, which is cheap to read
    again: short hashes of the unique column are then compared at once, and the
    grouped pass, which shuffles the values themselves, runs only if two are equal.
    """
    parts: list[DataFrame] = []
    row_checks = [c for c in checks if c.measure is not None]
    key_checks = [c for c in checks if c.evaluate is not None]
    first_unique = next((c for c in key_checks if c.check_name == "unique"), None)
    if first_unique is not None and stored and not _may_repeat(df, first_unique.column_name):
        row_checks = [Check("unique", first_unique.column_name, F.lit(0)), *row_checks]
        key_checks = [c for c in key_checks if c is not first_unique]
    elif first_unique is not None:
        part, row_checks = _fused_with_unique(df, first_unique, row_checks)
        parts.append(part)
        key_checks = [c for c in key_checks if c is not first_unique]
    if row_checks:
        wide = df.agg(*[c.measure.alias(f"__m{i}") for i, c in enumerate(row_checks)])
        parts.append(_long(wide, [(c, f"__m{i}") for i, c in enumerate(row_checks)]))
    for c in key_checks:
        parts.append(c.evaluate(df).select(
            F.lit(c.check_name).alias("check_name"), F.lit(c.column_name).cast("string").alias("column_name"),
            F.col("failures").cast("bigint")))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    report = report.select(F.lit(table_name).alias("table_name"), "check_name", "column_name",
                           F.col("failures").cast("bigint").alias("failures"),
                           _status(F.col("failures")).alias("status"))
    if raise_on_error:
        failing = report.where(F.col("status") == "fail").collect()
        if failing:
            names = ", ".join(f"{r.check_name}({r.column_name})" for r in failing)
            raise DataCheckError(f"{table_name}: failing checks: {names}")
    return report


def failing_rows(df: DataFrame, checks: Sequence[Check], id_columns: Sequence[str]) -> DataFrame:
    """Rows that fail a row-level check, one output row per (row, failed check).

    Checks with a per-row predicate (:func:`not_null`, :func:`positive`,
    :func:`non_negative`, :func:`row_rule`) apply. Each row is tagged with the
    array of checks it fails and exploded, so the table is read once; passing
    rows produce nothing. Output: ``id_columns`` plus ``check_name`` and
    ``column_name``.
    """
    row_checks = [c for c in checks if c.violation is not None]
    tags = [F.when(F.coalesce(c.violation, F.lit(False)),
                   F.struct(F.lit(c.check_name).alias("check_name"),
                            F.lit(c.column_name).cast("string").alias("column_name")))
            for c in row_checks]
    failed = F.filter(F.array(*tags), lambda t: t.isNotNull())
    return (df.select(*id_columns, F.explode(failed).alias("f"))
            .select(*id_columns, "f.check_name", "f.column_name"))


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count per column, in one pass: ``(column_name, null_count, status)``."""
    counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)])
    long = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"))
        for i, c in enumerate(df.columns)])).alias("r")).select("r.*")
    return long.withColumn("status", _status(F.col("null_count")))
