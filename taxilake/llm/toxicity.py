"""Toxicity categories predicted one after the other by a chain of linear models."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilake.llm.linear import FEATURE_BITS, LEAST_SEEN, Logistic, tally, telling
from taxilake.llm.text import ALPHANUMERIC, add_column, words
from taxilake.sources.tables import read

#: The models are fitted on at most this many labelled documents.
SAMPLE = 20_000
FOLDS = 5


def distinct_words(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hashed feature of each distinct word, text after text."""
    starts, _, hashes = words(data, ends, ALPHANUMERIC)
    owner = np.repeat(np.arange(len(ends) - 1), np.diff(np.searchsorted(starts, ends)))
    pairs = np.unique(owner << FEATURE_BITS | (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64))
    return pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1)


def present(count: int) -> np.ndarray:
    """The value 1 for each feature, without memory for it."""
    return np.broadcast_to(1.0, count)


class Chain:
    """One model per category; each also sees the probabilities of the categories before it."""

    def __init__(self, rows: np.ndarray, features: np.ndarray, targets: np.ndarray, folds: np.ndarray):
        self.models, self.held_out = [], np.zeros((len(targets), 0))
        # Rare features tell nothing; most words are rare, so this halves the sample.
        common = (tally(features) >= LEAST_SEEN)[features]
        rows, features = rows[common], features[common]
        for target in targets.T:
            # What a later model learns from comes from models that did not see the document.
            guess = np.zeros(len(target))
            for fold in range(FOLDS):
                out, inside = np.flatnonzero(folds == fold), folds[rows] == fold
                number = np.cumsum(folds != fold) - 1
                fitted = self._fit(number[rows[~inside]], features[~inside], self.held_out[folds != fold], target[folds != fold])
                place = np.cumsum(folds == fold) - 1
                guess[out] = fitted.predict(place[rows[inside]], features[inside], present(inside.sum()), self.held_out[out])
            self.models.append(self._fit(rows, features, self.held_out, target))
            self.held_out = np.column_stack([self.held_out, guess])

    @staticmethod
    def _fit(rows, features, dense, target) -> Logistic:
        chosen = telling(rows, features, target, 5.0)
        return Logistic(rows, features, present(len(rows)), dense, target, chosen)

    def predict(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A column of probabilities per category."""
        rows, features = distinct_words(data, ends)
        out = np.zeros((len(ends) - 1, 0))
        for model in self.models:
            out = np.column_stack([out, model.predict(rows, features, present(len(rows)), out)])
        return out


def fit_chain(docs: DataFrame, labels: DataFrame, categories: list[str], sample: int = SAMPLE) -> Chain:
    """Fit the chain for 0/1 columns of ``labels``, in their order, on at most ``sample`` labelled documents.

    The sample is the labelled documents with the least hashes of doc_id. Labels
    with a null are left out; of repeated labels for a document the highest counts.
    """
    known = labels.select("doc_id", *(F.col(c).cast("double").alias(c) for c in categories)).dropna()
    known = known.groupBy("doc_id").agg(*(F.max(c).alias(c) for c in categories))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    chosen = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").dropDuplicates(["doc_id"])

    def features(data, ends):
        rows, found = distinct_words(data, ends)
        parts = np.split(found.astype(np.int32), np.cumsum(np.bincount(rows, minlength=len(ends) - 1))[:-1])
        return pa.array([p.tobytes() for p in parts], pa.binary())

    collected = add_column(chosen, "features", T.BinaryType(), features).drop("text").orderBy("doc_id").toPandas()
    lists = collected.pop("features")
    number = np.arange(len(lists), dtype=np.int32)
    rows = np.repeat(number, [len(x) // 4 for x in lists])
    found = np.frombuffer(b"".join(lists), np.int32)
    del lists
    return Chain(rows, found, collected[categories].to_numpy(float).reshape(-1, len(categories)), number % FOLDS)


def add_toxicity(docs: DataFrame, chain: Chain, categories: list[str], into: str = "toxicity") -> DataFrame:
    """Add a struct column with the probability of each category; see :func:`toxicity_scores`."""
    kind = T.StructType([T.StructField(c, T.DoubleType()) for c in categories])
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def score(data, ends):
        found = shared.value.predict(data, ends)
        return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in found.T], names=categories)
    return add_column(docs, into, kind, score)


def toxicity_scores(docs: DataFrame, labels: DataFrame, categories: list[str]) -> DataFrame:
    """Add the column ``toxicity``: the probability of each category for each document.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and a 0/1 column per
    category. The models see distinct words without regard to case. A document
    without words, or null, gets what the labels say on average. Without labels all
    probabilities are a half. Every row of ``docs`` is scored, repeated ones alike.
    """
    return add_toxicity(docs, fit_chain(docs, labels, categories), categories)


def scored_labels(labels: DataFrame) -> DataFrame:
    """The categories of the ``labels`` table in chain order: poor quality, then toxic."""
    return labels.select("doc_id", (1 - F.col("quality")).alias("poor"), "toxic")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """How toxic each of ``documents`` is, learnt from ``labels``; toxic at a probability of a half or more."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    found = toxicity_scores(docs, scored_labels(read(spark, root, "labels")), ["poor", "toxic"])
    return found.select("doc_id", F.col("toxicity.poor").alias("poor_probability"),
                        F.col("toxicity.toxic").alias("toxic_probability"), (F.col("toxicity.toxic") >= 0.5).alias("toxic"))
