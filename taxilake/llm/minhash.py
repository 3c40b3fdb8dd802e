"""Near-duplicate documents by HyperMinHash registers, confirmed on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm.components import connected_components
from taxilake.llm.groups import by_group, in_tiles, spanning_links
from taxilake.llm.storage import Workspace
from taxilake.llm.text import mix, shingle_sets, slices
from taxilake.sources.tables import read

#: A band is four registers. Documents at a similarity of 0.8 share none of 24 bands three times in a million.
BANDS, BAND_ROWS = 24, 4
BUCKETS = BANDS * BAND_ROWS
MANTISSA_BITS = 10
#: Estimates may fall short of the threshold by this many standard errors before a pair is given up.
SLACK = 4.0
TILE_ROWS = 1024

MULTIPLIERS = mix(np.arange(1, BUCKETS + 1, dtype=np.uint64)) | np.uint64(1)


def registers(members: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Per set and bucket, the leading-zero count of the least hash and the bits after its first one."""
    sizes = np.diff(ends)
    filled = np.flatnonzero(sizes)
    out = np.zeros((len(sizes), BUCKETS), np.uint16)
    for bucket, factor in enumerate(MULTIPLIERS if len(filled) else ()):
        least = np.minimum.reduceat(members * factor, ends[:-1][filled])
        zeros = np.clip(64 - np.frexp(least.astype(np.float64))[1], 0, 63).astype(np.uint64)
        mantissa = (least << zeros << np.uint64(1)) >> np.uint64(64 - MANTISSA_BITS)
        out[filled, bucket] = (zeros << np.uint64(MANTISSA_BITS) | mantissa).astype(np.uint16)
    return out


def octave_odds(sizes: np.ndarray) -> np.ndarray:
    """Odds that a set's least hash has 0, 1, 2 ... 63 leading zeros, by its size."""
    tops = np.exp2(-np.arange(65, dtype=np.float64))
    beyond = np.exp(-sizes[:, None] * tops[None, :])
    return beyond[:, 1:] - beyond[:, :-1]


def _sketches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, ends in slices(batch.column(1)):
                members, bounds = shingle_sets(data, ends, width)
                sizes = np.diff(bounds)
                sums = []
                for salt in (0, 1):
                    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(members + np.uint64(salt << 50)), dtype=np.uint64)])
                    sums.append((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64))
                sketch = registers(members, bounds)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sizes)), pa.array(sizes), pa.array(sums[0]), pa.array(sums[1]),
                     pa.array([row.tobytes() for row in sketch], pa.binary())], names=["id", "n", "s1", "s2", "registers"])
    return run


def _links(ids: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]]) -> pa.Table:
    a, b = (np.concatenate([p[k] for p in pairs]) if pairs else np.zeros(0, np.int64) for k in (0, 1))
    return pa.table({"a": pa.array(ids[a], pa.int64()), "b": pa.array(ids[b], pa.int64())})


def _estimated(threshold: float):
    lowest = threshold - SLACK * np.sqrt(threshold * (1 - threshold) / BUCKETS)

    def run(table: pa.Table) -> pa.Table:
        table, bounds = by_group(table)
        sketch = np.frombuffer(b"".join(table["registers"].to_pylist()), np.uint16).reshape(-1, BUCKETS)
        odds = octave_odds(table["n"].to_numpy())
        pairs = []
        for low, high in zip(bounds[:-1], bounds[1:]):
            own, own_odds = sketch[low:high], odds[low:high]

            def similar(i, rest):
                equal = (own[rest] == own[i]).mean(axis=1)
                chance = own_odds[rest] @ own_odds[i] / (1 << MANTISSA_BITS)
                return (equal - chance) / (1 - chance) >= lowest

            a, b = spanning_links(high - low, similar)
            pairs.append((a + low, b + low))
        return _links(table["id"].to_numpy(), pairs)
    return run


def _confirmed(width: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        table, bounds = by_group(table)
        parts = [shingle_sets(data, ends, width) for _, data, ends in slices(table["text"].combine_chunks())]
        sizes = np.concatenate([np.diff(p[1]) for p in parts])
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        distinct, codes = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        marked = np.zeros(len(distinct) + 1, np.int64)
        pairs = []
        for low, high in zip(bounds[:-1], bounds[1:]):
            own = np.append(codes[offsets[low]:offsets[high]], len(distinct))
            cuts, n = offsets[low:high + 1] - offsets[low], sizes[low:high]

            def similar(i, rest):
                mine = own[cuts[i]:cuts[i + 1]]
                marked[mine] = 1
                shared = (np.add.reduceat(marked[own], cuts[:-1]) * (n > 0))[rest]
                marked[mine] = 0
                return (shared > 0) & (100 * shared >= percent * (n[i] + n[rest] - shared))

            a, b = spanning_links(high - low, similar)
            pairs.append((a + low, b + low))
        return _links(table["id"].to_numpy(), pairs)
    return run


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` % or more.

    ``docs`` has ``doc_id`` (whole number) and ``text``; other columns are ignored.
    Returns a row per input row: doc_id, n_shingles, component_id (the least
    doc_id that links reach) and kept (whether it is the document itself).

    Equal sets collapse to one class first. Each class gets HyperMinHash
    registers; classes that share a band are compared by the collision-corrected
    estimate, and whoever may belong together is then compared on full sets.
    Every stage writes links that span a group, never all its pairs.

    Words are cut at ASCII white space with A-Z in lower case. A null or empty
    text has no shingles and links with nothing. Rows that share a doc_id count
    as one document. A row without doc_id is not compared: its component_id is
    null and it is kept.
    """
    work = Workspace(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    sketches = work.save(docs.mapInArrow(_sketches(width), "id long, n long, s1 long, s2 long, registers binary"), "sketches")
    classes = work.save(sketches.where("n > 0 and id is not null").groupBy("s1", "s2", "n")
                   .agg(F.min("id").alias("id"), F.first("registers").alias("registers")), "classes")

    size = 2 * BAND_ROWS
    banded = classes.select("id", "registers", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band")).select(
        "id", F.expr(f"xxhash64(band, substring(registers, band * {size} + 1, {size}))").alias("grp"))
    # Bands that bring the same documents together are compared once.
    shared = (banded.groupBy("grp").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("id")).alias("who"),
                                        F.min("id").alias("least")).where("size > 1")
              .groupBy("size", "who", "least").agg(F.min("grp").alias("grp")).select("grp", "size"))
    shared = work.save(shared, "buckets")
    tiles = in_tiles(banded, shared, TILE_ROWS).join(classes.select("id", "n", "registers"), "id")
    likely = connected_components(tiles.groupBy("bin").applyInArrow(_estimated(percent / 100), "a long, b long"), work)

    members = likely.union(likely.select("component", "component").distinct()).select("id", F.col("component").alias("grp"))
    sizes = members.groupBy("grp").agg(F.count("*").alias("size"))
    # Written first, the ids have a known size: few enough are broadcast, and texts that nobody compares stay in place.
    compared = docs.join(work.save(members.select("id"), "members"), "id", "left_semi")
    texts = in_tiles(members, sizes, TILE_ROWS).join(compared, "id")
    linked = connected_components(texts.groupBy("bin").applyInArrow(_confirmed(width, percent), "a long, b long"), work)

    classes_of = classes.select("s1", "s2", "n", "id").join(linked, "id", "left").select(
        "s1", "s2", "n", F.coalesce("component", "id").alias("component"))
    result = sketches.select("id", "n", "s1", "s2").join(classes_of, ["s1", "s2", "n"], "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    result = result.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"),
                                F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
    return work.finish(result, "near-duplicates")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies in ``documents`` by four-word shingles."""
    return near_duplicates(read(spark, root, "documents"), width=4)
