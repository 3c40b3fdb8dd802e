"""Ranked search of all documents for a set of queries, term by term.

Documents lie in blocks, and the postings of a term in a block are one row. The
terms have owners, from rare to common. A bundle holds what a query has found in
a block so far: it visits one owner after the other, and each adds what its terms
contribute to the scores. Only the best of each block meet at the end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from taxilake.llm.filters import admits, hash_filter
from taxilake.llm.storage import ROW_KEY, Workspace
from taxilake.llm.text import ALPHANUMERIC, slices, words
from taxilake.sources.tables import read

TOP = 10
#: Owner k has the terms that up to this share of the documents hold; the last has the rest.
OWNERS = (0.01, 0.1, 1.0)
#: Queries that visit a block together.
GROUP_ROWS = 256
#: What a term adds is less than this times its weight, whatever the document.
SCALE = 1_000_000

INDEX = "block long, term long, docs array<int>, times array<int>, sizes array<int>, ids array<long>"
BUNDLE = "block long, grp long, query long, terms array<struct<owner:int,term:long,weight:long>>, docs array<int>, scores array<long>"


def _lists(values: np.ndarray, ends: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, kind))


def block_index(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Index documents (doc_id, text) in blocks: rows of INDEX.

    A row with a term has the places in the block of the documents that hold it,
    how often each does, and how many terms each has; only terms that the filter
    ``terms`` admits are listed. The row without a term has the doc_ids by place
    and all sizes. Places are in the order of doc_id, with null last.
    """
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batches):
        for number, batch in enumerate(batches):
            if not len(batch):
                continue
            batch, sizes, found = batch.sort_by("doc_id"), [], []
            for first, data, ends in slices(batch["text"]):
                starts, _, hashes = words(data, ends, ALPHANUMERIC)
                sizes.append(np.diff(np.searchsorted(starts, ends)))
                known = admits(shared.value, hashes)
                found.append((hashes[known], first + np.searchsorted(ends, starts[known], "right") - 1))
            sizes = np.concatenate(sizes)
            distinct, codes = np.unique(np.concatenate([h for h, _ in found]), return_inverse=True)
            pairs, times = np.unique(codes * len(sizes) + np.concatenate([d for _, d in found]), return_counts=True)
            places, ends = pairs % len(sizes), np.searchsorted(pairs, np.arange(len(distinct) + 1) * len(sizes))
            rows, some = len(distinct), np.flatnonzero(sizes)
            # The last row is the block's own.
            ends = np.append(ends, ends[-1] + len(some))
            ids = pa.ListArray.from_arrays(pa.array([0] * (rows + 1) + [len(batch)], pa.int32()), batch["doc_id"].cast(pa.int64()))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(rows + 1, (TaskContext.get().partitionId() << 32) + number)),
                pa.array(np.append(distinct.view(np.int64), 0), mask=np.arange(rows + 1) == rows),
                _lists(np.concatenate([places, some]), ends, pa.int32()),
                _lists(np.concatenate([times, np.zeros(len(some), np.int64)]), ends, pa.int32()),
                _lists(np.concatenate([sizes[places], sizes[some]]), ends, pa.int32()), ids],
                names=["block", "term", "docs", "times", "sizes", "ids"])
    return docs.select("doc_id", "text").mapInArrow(run, INDEX)


def query_terms(queries: DataFrame) -> DataFrame:
    """The terms of each query: columns query (its ROW_KEY), term, repeats."""
    def run(batches):
        for batch in batches:
            for first, data, ends in slices(batch["text"]):
                starts, _, hashes = words(data, ends, ALPHANUMERIC)
                owner = batch[ROW_KEY].take(pa.array(first + np.searchsorted(ends, starts, "right") - 1))
                yield pa.RecordBatch.from_arrays([owner, pa.array(hashes.view(np.int64))], names=["query", "term"])
    found = queries.select(ROW_KEY, "text").mapInArrow(run, "query long, term long")
    return found.groupBy("query", "term").agg(F.count("*").alias("repeats"))


def _visit(owner: int, count: int, total: int, top: int):
    """The stage of one owner: adds what its terms contribute to the bundles of a block.

    ``count`` documents have ``total`` terms. A document goes if it cannot come
    among the block's ``top`` any more, with all that later owners may add. After
    the last owner only those ``top`` stay.
    """
    def visit(bundles: pa.Table, postings: pa.Table) -> pa.Table:
        row_of = {term: row for row, term in enumerate(postings["term"].to_pylist())}
        places, times, sizes = (pc.list_flatten(postings[name]).to_numpy().astype(np.int64) for name in ("docs", "times", "sizes"))
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(postings["docs"]).to_numpy())])
        added = 1_000_000_000 * times // (1000 * times + 8 * (25 + 75 * sizes * count // total))
        earlier, scored = pc.list_flatten(bundles["docs"]).to_numpy(), pc.list_flatten(bundles["scores"]).to_numpy()
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(bundles["docs"]).to_numpy())])
        width = 1 + max(places.max(initial=-1), earlier.max(initial=-1))
        docs, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for row, terms in enumerate(bundles["terms"].to_pylist()):
            score = np.zeros(width, np.int64)
            score[earlier[bounds[row]:bounds[row + 1]]] = scored[bounds[row]:bounds[row + 1]]
            for term in terms:
                if term["owner"] == owner and term["term"] in row_of:
                    here = slice(*ends[row_of[term["term"]]:][:2])
                    score[places[here]] += term["weight"] * added[here]
            found = np.flatnonzero(score)
            if len(found) > top:
                least = np.partition(score[found], -top)[-top]
                found = found[score[found] + SCALE * sum(t["weight"] for t in terms if t["owner"] > owner) >= least]
            if owner == len(OWNERS) - 1:
                found = found[np.argsort(-score[found], kind="stable")[:top]]
            docs.append(found)
            scores.append(score[found])
        ends = np.cumsum([len(found) for found in docs])
        return bundles.select(["block", "grp", "query", "terms"]).append_column(
            "docs", _lists(np.concatenate(docs), ends, pa.int32())).append_column(
            "scores", _lists(np.concatenate(scores), ends, pa.int64()))
    return visit


def search(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents for each query: columns ROW_KEY (the query's row), rank, doc_id, score.

    ``docs`` has doc_id and text, ``queries`` text and ROW_KEY. Terms are runs of
    ASCII letters and digits and of all characters beyond ASCII, told apart by
    64-bit hashes. A rare term weighs more; its repeats in a document add less
    and less, and less in long documents. Equal scores go by doc_id, null last.
    Only scores above 0 count, so a null or empty text finds nothing and is never found.
    """
    work = Workspace(docs.sparkSession, "search")
    wanted = work.save(query_terms(queries), "terms")
    index = work.save(block_index(docs, hash_filter(wanted, "term")), "index")
    blocks, postings = index.where("term is null"), index.where("term is not null")
    count, total = blocks.select(F.sum(F.size("docs")), F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    count, total = count or 0, total or 1
    held = postings.groupBy("term").agg(F.sum(F.size("docs")).alias("df"))
    weight = F.floor(1000 * F.log((2.0 * count + 2) / (2 * F.col("df") + 1)))
    owner = sum((F.col("df") > share * count).cast("int") for share in OWNERS[:-1])
    terms = work.save(wanted.join(held, "term").select(
        "query", "term", owner.alias("owner"), (F.col("repeats") * weight).alias("weight")), "weights")
    groups = queries.count() // GROUP_ROWS + 1
    each = work.save(terms.groupBy("query").agg(F.collect_list(F.struct("owner", "term", "weight")).alias("terms")).withColumn(
        "grp", F.pmod(F.xxhash64("query"), F.lit(groups))), "queries")
    every_group = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))
    bundles = blocks.select("block", every_group.alias("grp")).join(each, "grp").select(
        "block", "grp", "query", "terms", F.array().cast("array<int>").alias("docs"), F.array().cast("array<long>").alias("scores"))
    owners = postings.join(terms.select("term", "owner").distinct(), "term").withColumn("grp", every_group)
    for number in range(len(OWNERS)):
        ahead = bundles.withColumn("terms", F.filter("terms", lambda term: term["owner"] >= number))
        owned = owners.where(F.col("owner") == number).select(
            F.col("block").alias("in_block"), F.col("grp").alias("for_grp"), "term", "docs", "times", "sizes")
        bundles = ahead.groupBy("block", "grp").cogroup(owned.groupBy("in_block", "for_grp")).applyInArrow(
            _visit(number, count, total, top), BUNDLE)
    found = bundles.join(blocks.select("block", "ids"), "block").select("query", F.explode(F.transform(
        F.arrays_zip("docs", "scores"), lambda hit: F.struct(F.get("ids", hit["docs"]).alias("doc_id"), hit["scores"].alias("score")))).alias("hit"))
    best = W.partitionBy("query").orderBy(F.desc("hit.score"), F.asc_nulls_last("hit.doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return work.finish(ranked.select(F.col("query").alias(ROW_KEY), "rank", "hit.doc_id", "hit.score"), "search")


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten of all ``documents`` that rank highest for each item of ``benchmark``; an item's row counts by itself."""
    items = Workspace(spark, "items").numbered(read(spark, root, "benchmark").select("item_id", "text"))
    return search(read(spark, root, "documents"), items).join(items, ROW_KEY).select("item_id", "rank", "doc_id", "score")
