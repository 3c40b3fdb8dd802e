"""Cutting spans out of text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def without_spans(text: Column, spans: Column, filler: str = "") -> Column:
    """``text`` with each run of ``spans`` (start and end in code points, by start) replaced by ``filler``."""
    state = F.struct(F.lit("").alias("kept"), F.lit(0).cast("long").alias("at"))

    def step(done, span):
        start, end = span["start"].cast("long"), span["end"].cast("long")
        piece = F.concat(done["kept"], F.substring(text, (done["at"] + 1).cast("int"), (start - done["at"]).cast("int")), F.lit(filler))
        return F.struct(F.when(start >= done["at"], piece).otherwise(done["kept"]).alias("kept"), F.greatest(end, done["at"]).alias("at"))
    return F.aggregate(spans, state, step, lambda done: F.concat(
        done["kept"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text))))
