"""Benchmark passages in training documents, found with an FM-index per shard of text."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilake.llm.text import ALPHANUMERIC, slices, words
from taxilake.sources.tables import read

#: Benchmark text that travels to the executors at once; a larger benchmark takes several passes.
BLOCK_BYTES = 4 << 20
SHARD_BYTES = 4 << 20
SAMPLED_EVERY = 8

OVERLAP = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("spans", T.ArrayType(T.StructType([T.StructField(name, T.LongType())
                                                     for name in ("first_word", "end_word", "start", "end")])))])


class FMIndex:
    """Search in a sequence of small whole numbers; 0 separates runs and never matches."""

    def __init__(self, symbols: np.ndarray):
        order = self._suffix_order(symbols)
        last = symbols[order - 1]
        self.less = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self.levels = []
        for shift in reversed(range(max(1, int(symbols.max()).bit_length()))):
            bits = (last >> shift) & 1
            zeros = np.concatenate([[0], np.cumsum(1 - bits)])
            self.levels.append((shift, bits, zeros))
            last = np.concatenate([last[bits == 0], last[bits == 1]])
        self.base = self._down(np.arange(len(self.less) - 1), np.zeros(len(self.less) - 1, np.int64))
        # Run starts are sampled too, so that a walk never crosses a separator.
        self.sampled = (order % SAMPLED_EVERY == 0) | (symbols[order - 1] == 0)
        self.places = order[self.sampled]
        self.number = np.cumsum(self.sampled) - 1

    @staticmethod
    def _suffix_order(symbols: np.ndarray) -> np.ndarray:
        rank, step, count = symbols.astype(np.int64), 1, len(symbols)
        while True:
            later = np.zeros(count, np.int64)
            later[:-step or None] = rank[step:] + 1
            key = rank * (count + int(rank.max()) + 2) + later
            order = np.argsort(key, kind="stable")
            steps = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])
            rank = np.empty(count, np.int64)
            rank[order] = steps
            step *= 2
            if steps[-1] == count - 1 or step >= count:
                return order

    def _down(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, _, zeros in self.levels:
            ahead = zeros[at]
            at = np.where((symbols >> shift) & 1, zeros[-1] + at - ahead, ahead)
        return at

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the last column before row ``at``."""
        return self._down(symbols, at) - self.base[symbols]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of equally long patterns (rows): pattern number and place."""
        number = np.arange(len(patterns))
        inside = (patterns < len(self.less) - 1).all(axis=1)
        number = number[inside]
        low, high = np.zeros(len(number), np.int64), np.full(len(number), self.less[-1])
        for column in reversed(range(patterns.shape[1])):
            symbol = patterns[number, column]
            low, high = (self.less[symbol] + self.rank(symbol, x) for x in (low, high))
            alive = low < high
            number, low, high = number[alive], low[alive], high[alive]
        counts = high - low
        rows = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return np.repeat(number, counts), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The places of sorted suffixes, by walking back to a sampled one."""
        out, open_, steps = np.zeros(len(rows), np.int64), np.arange(len(rows)), 0
        while len(open_):
            done = self.sampled[rows]
            out[open_[done]] = self.places[self.number[rows[done]]] + steps
            open_, rows, steps = open_[~done], rows[~done], steps + 1
            at, symbol = rows, np.zeros(len(rows), np.int64)
            for _, bits, zeros in self.levels:
                bit = bits[at]
                symbol = symbol * 2 + bit
                at = np.where(bit, zeros[-1] + at - zeros[at], zeros[at])
            rows = self.less[symbol] + at - self.base[symbol]
        return out


class Passages:
    """The windows of a block of benchmark items over a vocabulary of word hashes."""

    def __init__(self, ids: list, texts: list, width: int):
        self.ids = ids
        windows: dict[int, list] = {}
        column = pa.array(texts, pa.string())
        found = [(first, *words(data, ends, ALPHANUMERIC), ends) for first, data, ends in slices(column)]
        self.vocabulary = np.unique(np.concatenate([f[3] for f in found])) if found else np.zeros(0, np.uint64)
        for first, starts, _, hashes, ends in found:
            symbols = np.searchsorted(self.vocabulary, hashes) + 1
            cuts = np.searchsorted(starts, ends)
            for item, (low, high) in enumerate(zip(cuts[:-1], cuts[1:]), first):
                if low < high:
                    rows = np.lib.stride_tricks.sliding_window_view(symbols[low:high], min(width, high - low))
                    windows.setdefault(rows.shape[1], []).append((item, rows))
        self.windows = {}
        for length, parts in windows.items():
            owner = np.repeat([p[0] for p in parts], [len(p[1]) for p in parts])
            distinct, back = np.unique(np.concatenate([p[1] for p in parts]), axis=0, return_inverse=True)
            order = np.argsort(back.ravel(), kind="stable")
            self.windows[length] = distinct, owner[order], np.searchsorted(back.ravel()[order], np.arange(len(distinct) + 1))

    def find(self, hashes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, length and item of each occurrence; the same place may come with several items."""
        nothing = np.zeros(0, np.int64)
        if not len(hashes) or not self.windows:
            return nothing, nothing, nothing
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = np.flatnonzero(self.vocabulary[at] == hashes)
        if not len(known):
            return nothing, nothing, nothing
        # Only runs of benchmark words that can hold a window are indexed.
        starts = np.flatnonzero(np.r_[True, (np.diff(known) != 1) | (doc[known][1:] != doc[known][:-1])])
        sizes = np.diff(np.r_[starts, len(known)])
        long = sizes >= min(self.windows)
        if not long.any():
            return nothing, nothing, nothing
        taken = np.repeat(long, sizes)
        known, sizes = known[taken], sizes[long]
        place = np.arange(len(known)) + np.repeat(np.arange(len(sizes)), sizes)
        symbols, origin = np.zeros(len(known) + len(sizes), np.int64), np.zeros(len(known) + len(sizes), np.int64)
        symbols[place], origin[place] = at[known] + 1, known
        index, found = FMIndex(symbols), []
        for length, (patterns, items, cuts) in self.windows.items():
            number, where = index.search(patterns)
            counts = cuts[number + 1] - cuts[number]
            item = np.repeat(cuts[number] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            found.append((np.repeat(origin[where], counts), np.full(counts.sum(), length), items[item]))
        return tuple(np.concatenate(column) for column in zip(*found))


def _overlap(passages, text: int, earlier: int | None, keep: list[int]):
    kind = T.StructType([T.StructField("x", OVERLAP)])
    schema = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                        ("spans", pa.list_(pa.struct([(f.name, pa.int64()) for f in kind["x"].dataType["spans"].dataType.elementType])))])

    def shard(data, ends, before):
        starts, stops, hashes = words(data, ends, ALPHANUMERIC)
        cuts = np.searchsorted(starts, ends)
        doc = np.repeat(np.arange(len(ends) - 1), np.diff(cuts))
        first, length, item = passages.value.find(hashes, doc)
        cover = np.zeros(len(hashes) + 1, np.int64)
        np.add.at(cover, first, 1)
        np.add.at(cover, first + length, -1)
        pairs = np.unique(np.stack([doc[first], item]), axis=1) if len(first) else np.zeros((2, 0), np.int64)
        items = {}
        for owner, number in pairs.T.tolist():
            if passages.value.ids[number] is not None:
                items.setdefault(owner, set()).add(passages.value.ids[number])
        for row, old in enumerate(before):
            for span in old["spans"] if old else ():
                cover[cuts[row] + span["first_word"]] += 1
                cover[cuts[row] + span["end_word"]] -= 1
            if old and old["items"]:
                items.setdefault(row, set()).update(old["items"])
        hit = np.cumsum(cover)[:-1] > 0
        edge = np.r_[True, doc[1:] != doc[:-1]] if len(doc) else np.zeros(0, bool)
        begins = np.flatnonzero(hit & (edge | ~np.r_[False, hit[:-1]]))
        closes = np.flatnonzero(hit & (np.r_[edge[1:], True] | ~np.r_[hit[1:], False])) if len(doc) else begins
        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)]) if len(begins) else None
        spans = {}
        for a, b in zip(begins.tolist(), closes.tolist()):
            owner = int(doc[a])
            spans.setdefault(owner, []).append({
                "first_word": a - int(cuts[owner]), "end_word": b + 1 - int(cuts[owner]),
                "start": int(points[starts[a]] - points[ends[owner]]), "end": int(points[stops[b]] - points[ends[owner]])})
        for row, count in enumerate(np.diff(cuts).tolist()):
            own = spans.get(row, [])
            yield {"n_words": count, "n_hit": sum(s["end_word"] - s["first_word"] for s in own),
                   "items": sorted(items.get(row, ())), "spans": own}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, ends in slices(batch.column(text), SHARD_BYTES):
                part = batch.slice(first, len(ends) - 1)
                before = part.column(earlier).to_pylist() if earlier is not None else []
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(k) for k in keep), pa.array(list(shard(data, ends, before)), schema)],
                    names=[*(batch.schema.names[k] for k in keep), "overlap"])
    return run


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Add what each document shares with the benchmark: a struct column ``overlap``.

    ``docs`` has ``text``; ``benchmark`` has ``item_id`` and ``text``. A window is
    ``width`` consecutive words of an item, or a shorter item as a whole. The
    struct holds n_words, n_hit (words inside any occurrence of a window), items
    (ids of items with an occurring window, as sorted strings) and spans: maximal
    runs of such words, by word number and by code point, ends exclusive.

    Words are runs of ASCII letters and digits and of what lies beyond ASCII,
    with A-Z in lower case. A null text has no words. An item without id marks
    words but is not listed. All columns of ``docs`` stay; one that is called
    ``overlap`` already is replaced. Each shard of text is searched in place,
    so documents are not shuffled. A benchmark above BLOCK_BYTES is taken in
    blocks, one pass over the documents for each.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), "text").where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(total / BLOCK_BYTES) or 1
    names = [c for c in docs.columns if c.lower() != "overlap"]
    docs = docs.select(names)
    out = T.StructType([*docs.schema.fields, T.StructField("overlap", OVERLAP)])
    keep, text = list(range(len(names))), [c.lower() for c in names].index("text")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        passages = spark.sparkContext.broadcast(Passages([r[0] for r in rows], [r[1] for r in rows], width))
        docs = docs.mapInArrow(_overlap(passages, text, len(names) if block else None, keep), out)
    return docs


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which ``documents`` hold ten consecutive words of ``benchmark`` items, and how much of them does."""
    found = benchmark_overlap(read(spark, root, "documents").select("doc_id", "text"), read(spark, root, "benchmark"))
    return found.select("doc_id", "overlap.n_words", "overlap.n_hit", F.size("overlap.items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "overlap.items"), 256).alias("items_sha256"),
                        (F.col("overlap.n_hit") > 0).alias("contaminated"), "overlap.spans")
