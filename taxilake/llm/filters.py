"""Sets of 64-bit hashes as bitmaps of one fixed size, to skip in tasks what cannot match."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of every filter: 8 MB, however many hashes it holds. The fuller it is, the more it lets through in vain.
BITS = 1 << 26


def hash_filter(hashes: DataFrame, column: str) -> np.ndarray:
    """A bitmap that admits every value of ``column`` (long) and few others.

    The bits are joined on the cluster; at most BITS / 64 words reach the driver.
    """
    place = F.col(column).bitwiseAND(F.lit(BITS - 1)).alias("place")
    words = hashes.select(place).groupBy(F.shiftright("place", 6).cast("int").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits")).toArrow()
    filled = np.zeros(BITS >> 6, np.uint64)
    filled[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return filled


def admits(filled: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of ``hashes`` may be in the set; none that is in it is missed."""
    place = hashes & np.uint64(BITS - 1)
    return (filled[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
