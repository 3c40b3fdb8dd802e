"""Comparing the rows of groups of any size in bounded tasks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_tiles(members: DataFrame, counts: DataFrame, rows: int) -> DataFrame:
    """Deal out the members of groups (column ``grp``) so that every pair of a group meets in some task.

    ``counts`` has ``grp`` and its number of members ``size``. Groups of up to
    ``rows`` members share bins of about that many rows. A larger group is cut
    into tiles, and each two of its tiles (and each by itself) make a bin, so no
    task holds more than two tiles. Adds ``bin``, ``tile`` (-1 in a group that is
    whole) and ``pair`` (whether the bin holds two tiles).
    """
    total = counts.agg(F.sum("size")).first()[0] or 0
    bins = total // rows + 1
    placed = members.join(counts, "grp").withColumn("tiles", F.ceil(F.col("size") / rows).cast("int"))
    whole = placed.where("tiles = 1").select(
        *members.columns, F.pmod(F.xxhash64("grp"), F.lit(bins)).cast("string").alias("bin"),
        F.lit(-1).alias("tile"), F.lit(False).alias("pair"))
    cut = placed.where("tiles > 1").withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
    cut = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    cut = cut.select(*members.columns, F.concat_ws(":", "grp", F.least("tile", "other"), F.greatest("tile", "other"))
                     .alias("bin"), "tile", (F.col("tile") != F.col("other")).alias("pair"))
    return whole.union(cut)


def by_group(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The table ordered by group, and where each group starts and ends."""
    table = table.sort_by("grp")
    groups = table["grp"].to_numpy()
    return table, np.concatenate([[0], np.flatnonzero(groups[1:] != groups[:-1]) + 1, [len(groups)]])


def spanning_links(size: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what any chain of similar rows connects, at most ``size`` - 1 of them.

    ``similar(i, rest)`` says which of the rows ``rest`` are similar to row i. Rows
    that are reached already are not compared again, so a dense group costs
    little more than its size.
    """
    rest, ends, roots = np.arange(size), [], []
    while len(rest) > 1:
        root, rest = int(rest[0]), rest[1:]
        queue = [root]
        while queue and len(rest):
            found = similar(queue.pop(), rest)
            new = rest[found]
            if len(new):
                rest = rest[~found]
                queue.extend(new.tolist())
                ends.append(new)
                roots.append(np.full(len(new), root))
    if not ends:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(ends), np.concatenate(roots)
