"""Lookup joins of trip facts to small dimensions.

No broadcast is forced. Spark broadcasts a join side only when its size,
estimated from the files it reads, is under
``spark.sql.autoBroadcastJoinThreshold`` (set by the session helpers), and
adaptive execution re-checks the real size at run time; a larger side falls
back to a shuffle join. The fixed lookups (265 zones, 7 payment codes) stay
far below the threshold, so they are broadcast and the fact side never
shuffles for them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup(fact: DataFrame, dim: DataFrame, on: Column | str | Sequence[str], how: str = "left") -> DataFrame:
    """Join ``fact`` to the lookup ``dim``; ``how`` is ``left`` or ``inner``."""
    return fact.join(dim, on, how)


def lookup_roles(fact: DataFrame, dim: DataFrame, key: str, roles: dict[str, str],
                 columns: dict[str, str]) -> DataFrame:
    """Join one dimension once per role, e.g. as pickup and as dropoff zone.

    ``roles`` maps a role prefix to the fact column holding its key;
    ``columns`` maps dimension columns to output suffixes. Each role gets
    ``{prefix}_{suffix}`` columns, NULL where no dimension row matches.
    """
    side = dim.select(key, *columns)
    out = fact
    for prefix, fact_key in roles.items():
        renamed = side.select(F.col(key).alias(f"__{prefix}_key"),
                              *[F.col(c).alias(f"{prefix}_{s}") for c, s in columns.items()])
        out = out.join(renamed, out[fact_key] == renamed[f"__{prefix}_key"], "left").drop(f"__{prefix}_key")
    return out
