"""A text-quality scorer learnt from overlapping heuristics instead of labels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilake.llm.linear import FEATURE_BITS, Logistic
from taxilake.llm.text import SPACED, add_column, mix, words
from taxilake.sources.tables import read

#: The linear scorer is fitted on at most this many documents, those with the least hashes of doc_id and text.
SAMPLE = 20_000
FORMS = 0xFFFF

UPPER = np.zeros(256, bool)
UPPER[65:91] = True
LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
SYMBOL = np.zeros(256, bool)
SYMBOL[[ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~!"]] = True

#: Each heuristic votes on a share of the text: good up to the first value, poor from the second, silent between.
HEURISTICS = {
    "symbols among characters": (0.02, 0.08),
    "capitals among letters": (0.15, 0.5),
    "words that repeat the one before": (0.05, 0.3),
    "words that end in a symbol": (0.03, 0.25),
    "words without a letter": (0.1, 0.3),
    "words that repeat the one before the last": (0.05, 0.3),
    "pairs of words that occurred before": (0.5, 0.7),
}


class Words:
    """What the heuristics and the scorer look at, for a run of texts."""

    def __init__(self, data: np.ndarray, ends: np.ndarray):
        starts, stops, self.hashes = words(data, ends, SPACED)
        self.cuts = np.searchsorted(starts, ends)
        self.count = np.diff(self.cuts)
        self.owner = np.repeat(np.arange(len(self.count)), self.count)
        totals = [np.concatenate([[0], np.cumsum(table[data])]) for table in (LETTER, UPPER, SYMBOL)]
        self.letters, self.capitals, self.symbols = (t[stops] - t[starts] for t in totals)
        self.length = stops - starts
        self.ending = data[stops - 1] if len(stops) else data[:0]
        self.repeats, self.echoes = (self._as_before(step) for step in (1, 2))

    def _as_before(self, step: int) -> np.ndarray:
        """Whether each word equals the one ``step`` words before it in the same text."""
        out = np.zeros(len(self.hashes), bool)
        out[step:] = (self.hashes[step:] == self.hashes[:-step]) & (self.owner[step:] == self.owner[:-step])
        return out

    def total(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owner, values, minlength=len(self.count))

    def votes(self) -> np.ndarray:
        """One number per text: a base-3 digit for each heuristic, 0 silent, 1 poor, 2 good."""
        count = np.maximum(self.count, 1)
        same = self.owner[1:] == self.owner[:-1]
        pairs = mix(self.hashes[1:] + mix(self.hashes[:-1]))[same]
        distinct = np.unique(self.owner[1:][same].astype(np.uint64) << np.uint64(40) | pairs >> np.uint64(24))
        fresh = np.bincount((distinct >> np.uint64(40)).astype(np.int64), minlength=len(count))
        shares = [self.total(self.symbols) / np.maximum(self.total(self.length), 1),
                  self.total(self.capitals) / np.maximum(self.total(self.letters), 1),
                  self.total(self.repeats) / count, self.total(SYMBOL[self.ending]) / count,
                  self.total(self.letters == 0) / count, self.total(self.echoes) / count,
                  np.where(self.count > 1, 1 - fresh / np.maximum(self.count - 1, 1), 0)]
        out = np.zeros(len(count), np.int64)
        for share, (good, poor) in zip(shares, HEURISTICS.values()):
            out = 3 * out + np.where(self.count == 0, 0, np.where(share >= poor, 1, np.where(share <= good, 2, 0)))
        return out

    def features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashed forms of words (case, length, ending, repetition) with their share of each text."""
        form = (np.minimum(self.length, 15) | np.where(SYMBOL[self.ending], self.ending, 0).astype(np.int64) << 4
                | (self.capitals > self.letters // 2).astype(np.int64) << 12 | self.repeats.astype(np.int64) << 13
                | (self.letters == 0).astype(np.int64) << 14 | (self.symbols > 1).astype(np.int64) << 15)
        pairs, often = np.unique(self.owner << 16 | form, return_counts=True)
        rows = pairs >> 16
        hashed = mix((pairs & FORMS).astype(np.uint64)) >> np.uint64(64 - FEATURE_BITS)
        return rows, hashed.astype(np.int64), often / self.count[rows]


class VoteModel:
    """Expectation-maximisation over vote patterns: how often each heuristic is right, and what a pattern means."""

    def __init__(self, patterns: np.ndarray, counts: np.ndarray, steps: int = 200):
        votes = np.stack([patterns // 3 ** k % 3 for k in reversed(range(len(HEURISTICS)))], axis=1)
        # Start by believing every objection; heuristics are assumed to err independently of each other.
        good = np.where((votes == 1).any(axis=1), 0.1, 0.9)
        for _ in range(steps if len(patterns) else 0):
            weights = np.stack([counts * (1 - good), counts * good])
            self.prior = (weights.sum(axis=1) + 1) / (weights.sum() + 2)
            odds = np.log(self.prior)[:, None] * np.ones(len(patterns))
            self.rates = np.stack([[(weights * (votes[:, k] == vote)).sum(axis=1) + 0.1 for vote in range(3)]
                                   for k in range(len(HEURISTICS))])
            self.rates /= self.rates.sum(axis=1, keepdims=True)
            for k in range(len(HEURISTICS)):
                odds += np.log(self.rates[k][votes[:, k]]).T
            good = 1 / (1 + np.exp(np.clip(odds[0] - odds[1], -40, 40)))
        self.posterior = dict(zip(patterns.tolist(), good.tolist()))


def quality_scores(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Add the column ``quality``, from 0 (poor) to 1 (good), to documents with ``doc_id`` and ``text``.

    Heuristics vote on every document. Expectation-maximisation over the counts of
    all vote patterns (at most 3 to the number of heuristics) estimates how far each
    can be trusted; the resulting probabilities are the targets of a linear scorer
    on hashed word forms, fitted on at most ``sample`` different documents and applied to all.
    A text without words, or null, scores 0.
    """
    votes = add_column(docs.select("doc_id", "text"), "votes", T.LongType(), lambda data, ends: pa.array(Words(data, ends).votes()))
    patterns = votes.groupBy("votes").count().orderBy("votes").toPandas()
    model = VoteModel(patterns["votes"].to_numpy(np.int64), patterns["count"].to_numpy(float))

    share = min(1.0, sample / max(1, int(patterns["count"].sum())))
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 60))
    chosen = docs.select(place.alias("place"), "text").where(F.col("place") <= int(share * (1 << 60))).where("text is not null")

    def numbers(data, ends):
        found = Words(data, ends)
        rows, features, values = found.features()
        cuts, votes = np.searchsorted(rows, np.arange(len(ends))), found.votes()
        return pa.array([np.r_[votes[k], features[a:b], values[a:b]].astype(np.float64).tobytes()
                         for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))], pa.binary())

    lists = add_column(chosen, "numbers", T.BinaryType(), numbers).select("place", "numbers").dropDuplicates(["place"])
    lists = lists.orderBy("place").limit(sample).toPandas()["numbers"]
    lists = [x for x in (np.frombuffer(x) for x in sorted(lists)) if len(x) > 1]
    half = [len(x) // 2 for x in lists]
    rows = np.repeat(np.arange(len(lists)), half)
    features = np.concatenate([x[1:1 + n] for x, n in zip(lists, half)] or [np.zeros(0)]).astype(np.int64)
    values = np.concatenate([x[1 + n:] for x, n in zip(lists, half)] or [np.zeros(0)])
    target = np.array([model.posterior[int(x[0])] for x in lists])
    scorer = docs.sparkSession.sparkContext.broadcast(
        Logistic(rows, features, values, np.zeros((len(lists), 0)), target, np.unique(features)))

    def score(data, ends):
        found = Words(data, ends)
        return pa.array(np.where(found.count > 0, scorer.value.predict(*found.features(), np.zeros((len(ends) - 1, 0))), 0.0))
    return add_column(docs, "quality", T.DoubleType(), score)


def good_documents(spark: SparkSession, root: str) -> DataFrame:
    """The quality of each of ``documents``, and whether it is worth keeping (a half or more)."""
    found = quality_scores(read(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", "quality", (F.col("quality") >= 0.5).alias("kept"))
