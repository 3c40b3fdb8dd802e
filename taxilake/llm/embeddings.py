"""Near-duplicate vectors by sorted random projections."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm.components import connected_components
from taxilake.llm.groups import in_tiles, spanning_links
from taxilake.llm.minhash import by_group
from taxilake.llm.storage import Workspace
from taxilake.sources.tables import read

#: Each pass orders vectors by eight random signs. At a cosine of 0.93 two vectors
#: agree on all eight in 36 % of passes, so 28 passes miss four pairs in a million.
PASSES, SIGNS = 28, 8
TILE_ROWS = 1024


@lru_cache(maxsize=8)
def directions(size: int) -> np.ndarray:
    """Random directions for all passes, the same in every process."""
    return np.random.default_rng(size).standard_normal((size, PASSES * SIGNS))


def _codes(batches):
    """The signs of each vector's projections, one byte for each pass."""
    for batch in batches:
        codes = []
        for vector in batch.column(1):
            values = np.asarray(vector.values, np.float64)
            codes.append(np.packbits(values @ directions(len(values)) > 0).tobytes())
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.binary())],
                                         names=[*batch.schema.names, "codes"])


def _compared(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        table, bounds = by_group(table)
        ids, copies, tile = (table[c].to_numpy() for c in ("id", "copies", "tile"))
        vectors = table["embedding"].combine_chunks()
        flat, ends = np.asarray(vectors.flatten(), np.float64), np.r_[0, np.cumsum(vectors.value_lengths())]
        codes = np.frombuffer(b"".join(table["codes"].to_pylist()), np.uint8).reshape(-1, PASSES)
        number, across = table["pass"].to_numpy(), table["pair"].to_numpy()
        out = []
        for low, high in zip(bounds[:-1], bounds[1:]):
            own = flat[ends[low]:ends[high]].reshape(high - low, -1)
            own = own / np.abs(own).max(axis=1, keepdims=True)
            own = own / np.sqrt((own * own).sum(axis=1, keepdims=True))
            linked = own @ own.T >= threshold
            np.fill_diagonal(linked, False)
            if across[low]:
                linked &= tile[low:high, None] != tile[None, low:high]
            # A pair belongs to the first pass that brings it together.
            for earlier in range(number[low] if linked.any() else 0):
                code = codes[low:high, earlier]
                linked &= code[:, None] != code[None, :]
            if linked.any():
                counts = linked @ copies[low:high]
                a, b = spanning_links(high - low, lambda i, rest: linked[i, rest])
                # A count comes as a link of the vector with itself, which joins nothing.
                own, hit = ids[low:high], np.flatnonzero(counts)
                out += [(own[hit], own[hit], counts[hit]), (own[a], own[b], np.zeros(len(a), np.int64))]
        a, b, n = (np.concatenate(c) for c in zip(*out)) if out else [np.zeros(0, np.int64)] * 3
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "n": pa.array(n, pa.int64())})
    return run


def near_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Link vectors of one label whose cosine is ``threshold`` or more.

    ``vectors`` has ``vec_id`` (whole number), ``embedding`` (array of numbers) and ``label``.
    Returns a row per input row: vec_id, n_links (other vectors linked directly),
    component_id (the least vec_id that links reach) and kept (whether it is the
    vector itself).

    Equal vectors collapse to one with a number of copies. Each pass sorts vectors
    by a code of random signs and compares those with equal codes, in tiles, by the exact cosine
    in double precision. Links are counted where they are found, once each, and only links that
    span a group are written.

    A vector that is null, empty or all zero, or that holds a null or non-finite
    component, links with nothing, and so does one without label or vec_id (whose
    component_id is null and which is kept). Vectors of different lengths never link.
    """
    work = Workspace(vectors.sparkSession, "near-vectors")
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>"), "label")
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    classes = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & sound).groupBy("label", "embedding").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"))
    kinds = dict(rows.dtypes)
    classes = work.save(classes.select("id", "embedding", "label", "copies").mapInArrow(
        _codes, f"id long, embedding array<double>, label {kinds['label']}, copies long, codes binary"), "classes")
    placed = classes.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(PASSES - 1)))).select(
        "id", "pass", F.expr("xxhash64(label, size(embedding), pass, substring(codes, pass + 1, 1))").alias("grp"))
    sizes = work.save(placed.groupBy("grp").agg(F.count("*").alias("size")).where("size > 1"), "sizes")
    tiles = in_tiles(placed, sizes, TILE_ROWS).join(classes.drop("label"), "id")
    found = work.save(tiles.groupBy("bin").applyInArrow(_compared(threshold), "a long, b long, n long"), "found")
    components = connected_components(found.select("a", "b"), work)
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("others"))
    known = classes.select("id", "label", "embedding", "copies").join(counts, "id", "left").join(components, "id", "left").select(
        "label", "embedding", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component"))
    result = rows.join(known, ["label", "embedding"], "left")
    linked = F.col("id").isNotNull()
    component = F.when(linked, F.coalesce("component", "id"))
    result = result.select(F.col("id").alias("vec_id"), F.when(linked, F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
                           component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
    return work.finish(result, "near-vectors")


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies in ``embeddings``."""
    return near_vectors(read(spark, root, "embeddings"))
