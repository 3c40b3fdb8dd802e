"""Connected components of a link table, kept distributed throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.llm.storage import Workspace


def _to_least(links: DataFrame) -> DataFrame:
    """Each link (a, b) with the least neighbour of a, or a itself if that is less."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least.select("a", F.least("a", "least").alias("least")), "a")


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """Map every id in ``links`` (a, b) to the least id it reaches: columns id, component.

    Alternates two steps until nothing changes: every node's larger neighbours
    move to its least neighbour, then its smaller ones do. The number of passes
    grows with the logarithm of the longest chain. Links may repeat, run either
    way or join an id with itself (which alone gives no row); null ends are ignored.
    """
    now = work.save(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
               .distinct(), "links")
    before = None
    while True:
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        both = now.union(now.select("b", "a"))
        large = (_to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .where("a <> b").distinct())
        small = _to_least(large)
        small = (small.select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(small.select("a", "least")).where("a <> b").distinct())
        now = work.save(small, "links")
    return now.select(F.col("a").alias("id"), F.col("b").alias("component"))
