"""Schema contracts: refuse a write whose columns differ from a declaration.

Nothing is cast, added or dropped to make a frame fit; every difference is
listed instead. Names compare without case and column order does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

DIFF_SCHEMA = "column_name string, expected_type string, actual_type string, problem string"


class SchemaContractError(ValueError):
    """A frame does not match its declared schema."""


def schema_differences(actual: StructType, declared: StructType) -> list[tuple]:
    """``(column_name, expected_type, actual_type, problem)`` per difference.

    ``problem`` is ``missing`` (declared, absent), ``extra`` (present, not
    declared) or ``type`` (same name, other type).
    """
    have = {f.name.lower(): f for f in actual.fields}
    want = {f.name.lower(): f for f in declared.fields}
    out = []
    for key, f in want.items():
        if key not in have:
            out.append((f.name, f.dataType.simpleString(), None, "missing"))
        elif have[key].dataType != f.dataType:
            out.append((f.name, f.dataType.simpleString(), have[key].dataType.simpleString(), "type"))
    for key, f in have.items():
        if key not in want:
            out.append((f.name, None, f.dataType.simpleString(), "extra"))
    return out


def contract_report(spark: SparkSession, df: DataFrame, declared: StructType) -> DataFrame:
    """The differences between ``df`` and ``declared`` as a frame."""
    return spark.createDataFrame(schema_differences(df.schema, declared), DIFF_SCHEMA)


def enforce(df: DataFrame, declared: StructType) -> DataFrame:
    """Return ``df`` unchanged if it matches ``declared``; raise otherwise."""
    diffs = schema_differences(df.schema, declared)
    if diffs:
        listed = "; ".join(f"{n}: {p} (expected {e}, got {a})" for n, e, a, p in diffs)
        raise SchemaContractError(f"schema contract violated: {listed}")
    return df
