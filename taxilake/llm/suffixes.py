"""Removal of byte strings that an earlier document already holds.

Documents are packed into blocks of a few megabytes. Each block samples
positions, its anchors, so that two equal strings of the minimum length are
sampled at the same place. Only anchors that occur in more than one document
travel on, with the bytes around them, and are suffix-sorted.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm.storage import Workspace
from taxilake.llm.text import mix, powers, prefix_hashes, slices
from taxilake.sources.tables import read

LENGTH = 50
#: An anchor is the place of a string of this many bytes; every window of LENGTH bytes holds one.
GRAM = 20
BEFORE = LENGTH - GRAM
BLOCK_BYTES = 2 << 20
#: Bytes, or sorted rows, that are looked at in one go.
TILE = 1 << 15
BLOCKS_A_PART = 8
ENTRY = np.dtype([("place", np.uint32), ("left", np.uint8), ("right", np.uint8), ("doc", np.int64),
                  ("bytes", np.uint8, BEFORE + LENGTH)])
SPAN = np.dtype([("start", np.uint32), ("end", np.uint32)])


def packed(values: np.ndarray) -> bytes:
    """Compress an array, byte position by byte position, which suits sorted or similar values."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T
    return len(values).to_bytes(4, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpacked(blob: bytes, kind: np.dtype) -> np.ndarray:
    """The array that :func:`packed` made."""
    count, width = int.from_bytes(blob[:4], "little"), np.dtype(kind).itemsize
    planes = pa.decompress(blob[4:], count * width, "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, count).T).view(kind).ravel()


def sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def anchors(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sampled places in a block, with 48-bit hashes of the GRAM bytes there.

    A place is sampled if its hash is the least in some window of LENGTH bytes
    that lies in one document. Tiles that fit a processor's cache are read one by one,
    each with the bytes that its places share a window with.
    """
    found = []
    for first in range(0, len(data) - GRAM + 1, TILE):
        low, high = max(first - BEFORE, 0), min(first + TILE + LENGTH, len(data))
        inner = ends[np.searchsorted(ends, low, "right"):np.searchsorted(ends, high, "left")] - low
        places, hashes = _tile_anchors(data[low:high], np.unique(inner))
        own = slice(*np.searchsorted(places, [first - low, first - low + TILE]))
        found.append((places[own] + low, hashes[own]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _tile_anchors(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The anchors of a short run of bytes that documents end in at ``cuts``."""
    count, spread = len(data) - LENGTH + 1, LENGTH - GRAM + 1
    if count < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    prefixes = prefix_hashes(data)
    _, down = powers(1 << 20)
    hashes = mix((prefixes[GRAM:] - prefixes[:-GRAM]) * down[:len(data) - GRAM + 1]) >> np.uint64(16) | np.uint64(1)
    least = np.zeros(count + 2 * (spread - 1), np.uint64)
    least[spread - 1:spread - 1 + count] = sliding(hashes, spread, np.minimum)
    crossing = (cuts[:, None] - np.arange(1, LENGTH)).ravel()
    least[crossing[(crossing >= 0) & (crossing < count)] + spread - 1] = 0
    places = np.flatnonzero(sliding(least, spread, np.maximum) == hashes)
    return places, hashes[places]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, ends in slices(batch.column(1), BLOCK_BYTES):
            ids = batch.column(0).slice(first, len(ends) - 1)
            digests = [hashlib.md5(data[a:b]).digest() for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([uuid.uuid4().int >> 65]), pa.array([ids.to_pylist()], pa.list_(pa.int64())),
                 pa.array([digests], pa.list_(pa.binary())), pa.array([packed(ends)], pa.binary()), pa.array([packed(data)], pa.binary())],
                names=["block", "ids", "digests", "ends", "data"])


def _opened(ids: list, ends: bytes, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, offsets, ids and whether each document has an id."""
    there = np.array([x is not None for x in ids], bool)
    return unpacked(data, np.uint8), unpacked(ends, np.int64), np.array([x or 0 for x in ids], np.int64), there


def _anchored(row: dict) -> tuple:
    data, ends, ids, there = _opened(row["ids"], row["ends"], row["data"])
    places, hashes = anchors(data, ends)
    owner = np.searchsorted(ends, places, "right") - 1
    known = there[owner]
    return data, ends, places[known], hashes[known], owner[known], ids[owner[known]]


def _by_part(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings the hashes of each part together, and where each part starts."""
    part = ((hashes >> np.uint64(1)) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    return order, np.searchsorted(part[order], np.arange(parts + 1))


def _rows(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    part, block, blob = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), pa.array(block, pa.int64()), pa.array(blob, pa.binary())],
                                      names=["part", "block", "blob"])


def _offered(parts: int):
    """Each block's distinct anchor hashes, by part."""
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                hashes = np.unique(_anchored(row)[3])
                order, cuts = _by_part(hashes, parts)
                yield _rows([(p, row["block"], packed(hashes[order[cuts[p]:cuts[p + 1]]]))
                             for p in np.flatnonzero(np.diff(cuts)).tolist()])
    return run


def _met(table: pa.Table) -> pa.Table:
    """Of one part's hashes, those that several blocks hold, for each block."""
    blocks = table["block"].to_pylist()
    lists = [unpacked(blob, np.uint64) for blob in table["blob"].to_pylist()]
    values, counts = np.unique(np.concatenate(lists), return_counts=True)
    values = values[counts > 1]
    found = []
    for block, own in zip(blocks, lists):
        common = own[np.isin(own, values, assume_unique=True)] if len(values) else own[:0]
        if len(common):
            found.append((0, block, packed(common)))
    return pa.Table.from_batches([_rows(found)]).select(["block", "blob"])


def _surroundings(data: np.ndarray, ends: np.ndarray, places: np.ndarray, owner: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """The bytes around each place, as far as its document goes."""
    out = np.zeros(len(places), ENTRY)
    out["place"], out["doc"] = places, docs
    out["left"] = np.minimum(places - ends[owner], BEFORE)
    out["right"] = np.minimum(ends[owner + 1] - places, LENGTH)
    steps = np.arange(-BEFORE, LENGTH)
    at = places[:, None] + steps
    inside = (at >= ends[owner][:, None]) & (at < ends[owner + 1][:, None])
    out["bytes"] = np.where(inside, data[np.clip(at, 0, len(data) - 1)], 0)
    return out


def _in_several(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether each hash comes with more than one document."""
    if not len(hashes):
        return np.zeros(0, bool)
    order = np.argsort(hashes)
    starts = np.flatnonzero(np.r_[True, hashes[order][1:] != hashes[order][:-1]])
    several = np.minimum.reduceat(docs[order], starts) != np.maximum.reduceat(docs[order], starts)
    out = np.zeros(len(hashes), bool)
    out[order] = np.repeat(several, np.diff(np.r_[starts, len(order)]))
    return out


def _alike(entries: np.ndarray) -> np.ndarray:
    """Numbers that are equal where the surroundings are."""
    fields = np.ascontiguousarray(np.c_[entries["left"], entries["right"], entries["bytes"]])
    return np.unique(fields.view([("", "V", fields.shape[1])]).ravel(), return_inverse=True)[1]


def _entries(parts: int):
    """Shared anchors with their surroundings, by part.

    Settled here are copies of whole documents and, within a block, equal surroundings in a later document.
    """
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                data, ends, places, hashes, owner, docs = _anchored(row)
                copied = np.zeros(len(ends) - 1, bool)
                copied[row["copies"] or []] = True
                whole = np.flatnonzero(copied & (np.diff(ends) >= LENGTH))
                spans = [np.rec.fromarrays([ends[whole], ends[whole + 1]], dtype=SPAN)]
                shared = _in_several(hashes, docs)
                if row["blobs"]:
                    shared |= np.isin(hashes, np.concatenate([unpacked(b, np.uint64) for b in row["blobs"]]))
                shared &= ~copied[owner]
                places, hashes, owner, docs = places[shared], hashes[shared], owner[shared], docs[shared]
                entries = _surroundings(data, ends, places, owner, docs)
                same = _alike(entries)
                first = np.full(same.max(initial=-1) + 1, np.iinfo(np.int64).max)
                np.minimum.at(first, same, docs)
                later = docs > first[same]
                full = entries[later]
                full = full[full["left"].astype(int) + full["right"] >= LENGTH]
                spans.append(np.rec.fromarrays([full["place"] - full["left"], full["place"] + full["right"]], dtype=SPAN))
                entries, hashes = entries[~later], hashes[~later]
                order, cuts = _by_part(hashes, parts)
                rows = [(p, row["block"], packed(entries[order[cuts[p]:cuts[p + 1]]])) for p in np.flatnonzero(np.diff(cuts)).tolist()]
                spans = merged(np.concatenate(spans))
                if len(spans):
                    rows.append((-1 - row["block"] % parts, row["block"], packed(spans)))
                yield _rows(rows)
    return run


def merged(spans: np.ndarray) -> np.ndarray:
    """The maximal runs that the spans cover."""
    if not len(spans):
        return spans
    spans = spans[np.argsort(spans["start"], kind="stable")]
    reach = np.maximum.accumulate(spans["end"])
    first = np.r_[True, spans["start"][1:] > reach[:-1]]
    out = np.zeros(int(first.sum()), SPAN)
    out["start"] = spans["start"][first]
    out["end"] = reach[np.r_[np.flatnonzero(first)[1:] - 1, len(spans) - 1]]
    return out


def suffix_order(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows of bytes, and tell how many bytes each shares with the one before it."""
    count, width = text.shape
    padded = np.zeros((count, -(-width // 8) * 8), np.uint8)
    padded[:, :width] = text
    order = np.lexsort(padded.view(">u8").astype(np.uint64).T[::-1])
    agree = np.zeros(count, np.int64)
    for first in range(1, count, TILE):
        here = order[first - 1:first + TILE]
        differs = np.ones((len(here) - 1, width + 1), bool)
        np.not_equal(text[here[1:]], text[here[:-1]], out=differs[:, :width])
        agree[first:first + TILE] = differs.argmax(axis=1)
    return order, agree


def _ranks(order: np.ndarray, apart: np.ndarray) -> np.ndarray:
    """Numbers for sorted rows; those that are not ``apart`` from the one before share its number."""
    out = np.empty(len(order), np.uint64)
    out[order] = np.cumsum(apart, dtype=np.uint64)
    return out


def _least(key: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal keys together, and the smallest document of each one's key."""
    sort = np.argsort(key)
    key = key[sort]
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    return sort, np.repeat(np.minimum.reduceat(doc[sort], starts), np.diff(np.r_[starts, len(key)]))


def covered(entries: np.ndarray) -> np.ndarray:
    """How far left and right of each anchor strings of LENGTH bytes reach that a smaller document holds.

    Returns two columns, zero where there is none. What follows the anchors is sorted
    forwards and what precedes them backwards. Strings around two anchors are equal
    if both parts are, and these are neighbours in the two orders.
    """
    reach = np.zeros((len(entries), 2), np.int64)
    if not len(entries):
        return reach
    text, doc = entries["bytes"], entries["doc"]
    left, right = entries["left"].astype(np.int64), entries["right"].astype(np.int64)
    after, after_agree = suffix_order(text[:, BEFORE:])
    ahead, ahead_agree = suffix_order(text[:, BEFORE - 1::-1])
    shift = np.uint64(32)
    # Surroundings that a smaller document has as a whole need no closer look, and no other anchor needs them.
    whole = _ranks(ahead, ahead_agree < BEFORE) << shift | _ranks(after, after_agree < LENGTH)
    same = np.unique(whole, return_inverse=True)[1] * (BEFORE + 1) * (LENGTH + 1) + left * (LENGTH + 1) + right
    sort, least = _least(same, doc)
    copied = np.zeros(len(doc), bool)
    copied[sort] = doc[sort] > least
    full = np.flatnonzero(copied & (left + right >= LENGTH))
    reach[full] = np.c_[left[full], right[full]]
    for before in range(BEFORE + 1):
        valid = np.flatnonzero(~copied & (left >= before) & (right >= LENGTH - before))
        if len(valid) < 2:
            continue
        key = _ranks(ahead, ahead_agree < before)[valid] << shift | _ranks(after, after_agree < LENGTH - before)[valid]
        sort, least = _least(key, doc[valid])
        hit = valid[sort[doc[valid[sort]] > least]]
        reach[hit, 0] = before
        new = hit[reach[hit, 1] == 0]
        reach[new, 1] = LENGTH - before
    return reach


def _resolved(table: pa.Table) -> pa.Table:
    """Spans of each block that a smaller document holds, from one part's anchors."""
    blocks, blobs = table["block"].to_pylist(), table["blob"].to_pylist()
    if table["part"][0].as_py() < 0:
        return table.select(["block", "blob"])
    lists = [unpacked(blob, ENTRY) for blob in blobs]
    reach = covered(np.concatenate(lists))
    found, first = [], 0
    for block, own in zip(blocks, lists):
        mine = reach[first:first + len(own)]
        first += len(own)
        hit = mine[:, 1] > 0
        if hit.any():
            spans = np.zeros(int(hit.sum()), SPAN)
            spans["start"], spans["end"] = own["place"][hit] - mine[hit, 0], own["place"][hit] + mine[hit, 1]
            found.append((0, block, packed(merged(spans))))
    return pa.Table.from_batches([_rows(found)]).select(["block", "blob"])


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            data, ends, _, _ = _opened(row["ids"], row["ends"], row["data"])
            lists = [unpacked(blob, SPAN) for blob in row["blobs"] or ()]
            spans = merged(np.concatenate(lists)) if lists else np.zeros(0, SPAN)
            out = []
            for number, doc in enumerate(row["ids"]):
                low, high = int(ends[number]), int(ends[number + 1])
                first, last = np.searchsorted(spans["end"], low, "right"), np.searchsorted(spans["start"], high, "left")
                # Runs of neighbouring documents may have been joined.
                own = [(max(s, low), min(e, high)) for s, e in spans[first:last].tolist() if low < high]
                kept, at = [], low
                for start, end in own:
                    kept.append(data[at:start].tobytes())
                    at = end
                kept.append(data[at:high].tobytes())
                out.append((doc, high - low, b"".join(kept), [{"start": s - low, "end": e - low} for s, e in own]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([o[0] for o in out], pa.int64()), pa.array([o[1] for o in out], pa.int64()),
                 pa.array([hashlib.sha256(o[2]).hexdigest() for o in out]),
                 pa.array([o[3] for o in out], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                names=["doc_id", "n_bytes", "kept_sha256", "spans"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Find every byte that lies in a 50-byte string which also starts in a document with a smaller doc_id.

    ``docs`` has ``doc_id`` (whole number) and ``text``, taken as UTF-8; other
    columns are ignored. Returns a row per input row: doc_id, n_bytes, spans
    (the maximal runs to remove, as start and end in bytes, end exclusive) and
    kept_sha256 (of the remaining bytes).

    Strings never cross documents and are judged on the input. A null text is
    empty. Rows that share a doc_id remove nothing from each other; a row
    without doc_id is left whole and removes nothing.

    The number of parts that anchors are dealt to follows the number of blocks,
    and is at least four times ``spark.sql.shuffle.partitions``.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "repeated-spans")
    blocks = work.save(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _blocks, "block long, ids array<long>, digests array<binary>, ends binary, data binary"), "blocks")
    parts = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), blocks.count() // BLOCKS_A_PART)
    row, answer = "part long, block long, blob binary", "block long, blob binary"
    gathered = F.collect_list("blob").alias("blobs")
    # A later copy of a whole document goes at once; its strings all start in the first one.
    texts = blocks.select("block", F.posexplode(F.arrays_zip("digests", "ids")).alias("number", "text")).select(
        "block", "number", F.col("text.digests").alias("digest"), F.col("text.ids").alias("id")).where("id is not null")
    firsts = texts.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    copies = texts.join(firsts, "digest").where("id > first").groupBy("block").agg(F.collect_list("number").alias("copies"))
    blocks = blocks.drop("digests")
    met = blocks.mapInArrow(_offered(parts), row).groupBy("part").applyInArrow(_met, answer).groupBy("block").agg(gathered)
    entries = blocks.join(met, "block", "left").join(copies, "block", "left").mapInArrow(_entries(parts), row)
    spans = entries.groupBy("part").applyInArrow(_resolved, answer).groupBy("block").agg(gathered)
    found = blocks.join(spans, "block", "left").mapInArrow(
        _removed, "doc_id long, n_bytes long, kept_sha256 string, spans array<struct<start: long, end: long>>")
    return work.finish(found, "repeated-spans")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What ``documents`` keep when strings of 50 bytes or more stay only where they come first."""
    found = repeated_spans(read(spark, root, "documents"))
    lengths = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return found.select("doc_id", "n_bytes", lengths.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        "kept_sha256", "spans")
