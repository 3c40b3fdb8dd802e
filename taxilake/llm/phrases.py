"""Frequent phrases whose words keep company more often than chance has it.

Words and pairs of words are counted by their fingerprints, then longer phrases
whose pairs are all frequent. Each count comes with a document that holds an
occurrence, and only the frequent phrases are read from these. A second
fingerprint is summed over all occurrences: where the sum does not fit the text
that was read, different phrases share the first one, and these are counted again
by their text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from taxilake.llm.filters import admits, hash_filter
from taxilake.llm.storage import Workspace
from taxilake.llm.text import LOWER, mix, prefix_hashes, slices, span_hashes, words
from taxilake.sources.tables import read

#: No phrase crosses one of these.
BREAKS = np.zeros(256, np.int64)
BREAKS[list(b".,;:!?\n\v\f\r")] = 1
WORD = BREAKS == 0
WORD[list(b" \t")] = False

#: What each byte counts in the second fingerprint.
OTHER = mix(LOWER.astype(np.uint64) + np.uint64(1000))

LONGEST, LEAST, TOP = 5, 100, 2000
#: Parts of a language's phrases that are ranked by themselves first.
SHARES = 256
#: Phrases that a task holds before it adds up equal ones.
HELD = 1 << 21
#: Rows that a task hands to Spark at once.
SENT = 1 << 16


class Grams:
    """The words of a run of texts, and the fingerprints of the phrases that start at each."""

    def __init__(self, data: np.ndarray, ends: np.ndarray, seeds: np.ndarray):
        self.data = data
        self.starts, self.stops, hashes = words(data, ends, WORD)
        self.text = np.searchsorted(ends, self.starts, "right") - 1
        piece = np.cumsum(BREAKS[data])[self.starts] + self.text
        self.room = np.searchsorted(piece, piece, "right") - np.arange(len(piece))
        self.prefixes, self.seeds = prefix_hashes(hashes), seeds[self.text]

    def of_size(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where phrases of ``size`` words start, and their fingerprints."""
        at = np.flatnonzero(self.room >= size)
        return at, self._prints(at, size)

    def _prints(self, at: np.ndarray, size: int) -> np.ndarray:
        return mix(span_hashes(self.prefixes, at, at + size) + self.seeds[at] + np.uint64(size))

    def likely(self, short: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Sizes, starts and fingerprints of phrases of three words or more whose pairs the filter ``short`` admits."""
        fits = np.zeros(len(self.room), bool)
        pairs, prints = self.of_size(2)
        fits[pairs] = admits(short, prints)
        at = np.flatnonzero(fits)
        for size in range(3, longest + 1):
            at = at[self.room[at] >= size]
            at = at[fits[at + size - 2]]
            yield size, at, self._prints(at, size)

    def checks(self) -> Callable[[np.ndarray, int], np.ndarray]:
        """The second fingerprint, of 20 bits, of the phrases of some size that start at given words."""
        seconds = prefix_hashes(span_hashes(prefix_hashes(OTHER[self.data]), self.starts, self.stops))
        return lambda at, size: (span_hashes(seconds, at, at + size) >> np.uint64(44)).astype(np.int64)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, Grams]]:
    for batch in batches:
        seeds = batch["seed"].to_numpy().view(np.uint64)
        for first, data, ends in slices(batch["text"]):
            yield batch, first, Grams(data, ends, seeds[first:first + len(ends) - 1])


def print_counts(texts: DataFrame, least: int, longest: int = 2, short: np.ndarray | None = None) -> DataFrame:
    """Fingerprints that occur ``least`` times or more: columns print, n, checks, spot.

    Those of words and pairs, or with the filter ``short`` those of longer phrases
    made of pairs in it. ``checks`` is the sum of the second fingerprints, and
    ``spot`` the greatest among the documents. The seed of a language counts as a
    fingerprint of each of its words.
    """
    shared = texts.sparkSession.sparkContext.broadcast(short)

    def add_up(held):
        prints, checks, spots = (np.concatenate(column) for column in zip(*held))
        order = np.argsort(prints)
        prints = prints[order]
        first = np.flatnonzero(np.concatenate([[True], prints[1:] != prints[:-1]])[:len(prints)])
        sums, most = (f.reduceat(values[order], first) if len(first) else values for f, values in ((np.add, checks), (np.maximum, spots)))
        columns = [prints[first].view(np.int64), np.diff(np.append(first, len(prints))), sums, most]
        return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], names=["print", "n", "checks", "spot"])

    def in_parts(added):
        # Spark holds a whole batch outside its heap, so large ones go in parts.
        return (added.slice(start, SENT) for start in range(0, len(added), SENT))

    def run(batches):
        held = []
        for batch, start, grams in _runs(batches):
            check, spots = grams.checks(), batch["spot"].to_numpy()[start:][grams.text]
            if shared.value is None:
                held.append((grams.seeds, np.zeros(len(spots), np.int64), spots))
                found = [(size, *grams.of_size(size)) for size in (1, 2)]
            else:
                found = grams.likely(shared.value, longest)
            held += [(prints, check(at, size), spots[at]) for size, at, prints in found]
            if sum(len(part[0]) for part in held) > HELD:
                added, held = add_up(held), []
                yield from in_parts(added)
        if held:
            added, held = add_up(held), []
            yield from in_parts(added)
    found = texts.select("seed", "spot", "text").mapInArrow(run, "print long, n long, checks long, spot long")
    return found.groupBy("print").agg(*[F.sum(c).alias(c) for c in ("n", "checks")], F.max("spot").alias("spot")).where(F.col("n") >= least)


def _occurrences(texts: DataFrame, prints: np.ndarray, longest: int, each: bool) -> DataFrame:
    """Phrases whose fingerprint the filter ``prints`` admits: columns print, check, lang, phrase; ``each`` occurrence or one a text run."""
    shared = texts.sparkSession.sparkContext.broadcast(prints)

    def run(batches):
        for batch, start, grams in _runs(batches):
            raw, check = grams.data.tobytes(), grams.checks()
            for size in range(1, longest + 1):
                at, found = grams.of_size(size)
                known = admits(shared.value, found)
                at, found = at[known], found[known]
                if not each:
                    found, first = np.unique(found, return_index=True)
                    at = at[first]
                spans = zip(grams.starts[at].tolist(), grams.stops[at + size - 1].tolist())
                yield pa.RecordBatch.from_arrays([
                    pa.array(found.view(np.int64)), pa.array(check(at, size)), batch["lang"].take(pa.array(start + grams.text[at])),
                    pa.array([raw[a:b].decode() for a, b in spans], pa.string())], names=["print", "check", "lang", "phrase"])
    found = texts.select("seed", "lang", "text").mapInArrow(run, "print long, check long, lang string, phrase string")
    return found.withColumn("phrase", _spelled(F.col("phrase")))


def _spelled(phrase: Column) -> Column:
    """A phrase as its text has it, with A-Z in lower case and one space between words."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.regexp_replace(F.translate(phrase, upper, upper.lower()), "[ \t]+", " ")


def read_phrases(texts: DataFrame, frequent: DataFrame, longest: int) -> DataFrame:
    """Read frequent phrases from the documents at their spots: columns print, n, lang, phrase, alone.

    ``alone`` tells whether all occurrences have the second fingerprint of this text.
    """
    # Copies of a document are read once.
    pointed = texts.join(frequent.select("spot").distinct(), "spot", "left_semi").dropDuplicates(["content"])
    said = _occurrences(pointed, hash_filter(frequent, "print"), longest, each=False).groupBy("print").agg(
        F.min(F.struct("lang", "phrase", "check")).alias("one"))
    return frequent.join(said, "print").select(
        "print", "n", "one.lang", "one.phrase", (F.col("checks") == F.col("n") * F.col("one.check")).alias("alone"))


def scored(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Score phrases of two words or more: columns lang, phrase, a, l, r, n, score.

    ``counts`` has the occurrences of all phrases and of their parts (lang, phrase,
    n), and ``totals`` the words of each language (lang, n).

    A phrase is cut in two where that gives the lowest score, a * n / (l * r) in
    thousandths; of equal scores the first cut counts. A phrase goes if a longer
    one holds it and occurs as often.
    """
    parts = counts.withColumn("words", F.split("phrase", " "))
    size = F.size("words")

    def text(start, length):
        return F.array_join(F.slice("words", start, length), " ")
    phrases = parts.where(size > 1)
    longer = phrases.where(size > 2).withColumn("length", F.explode(F.sequence(F.lit(2), size - 1))).withColumn(
        "start", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)))
    absorbed = longer.select("lang", text(F.col("start"), F.col("length")).alias("phrase"), "n").groupBy("lang", "phrase").agg(
        F.max("n").alias("longest"))
    kept = phrases.join(absorbed, ["lang", "phrase"], "left").where("longest is null or longest < n")
    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "lang", "phrase", F.col("n").alias("a"), "k", text(F.lit(1), F.col("k")).alias("left"), text(F.col("k") + 1, size).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    cuts = cuts.join(totals, "lang")
    # The products pass 64 bits; decimals hold them whole.
    cuts = cuts.withColumn("score", F.expr("1000 * cast(a as decimal(15,0)) * cast(n as decimal(17,0)) "
                                           "div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))"))
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: columns lang, rank, phrase, a, l, r, n, score.

    ``docs`` has ``text`` and ``lang``. A phrase has 2 to ``longest`` words within
    a piece of text between punctuation marks or line ends, and occurs ``least``
    times or more (a). Its parts occur l and r times, and the language has n
    words. A-Z are lower-cased. Without a language, a row counts under ``und``; a
    null or empty text has no words, and repeated rows count each time.
    """
    work = Workspace(docs.sparkSession, "phrases")
    lang = F.coalesce("lang", F.lit("und"))
    content = F.xxhash64(lang, "text")
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("seed"), content.alias("content"),
                        F.shiftrightunsigned(content, 33).alias("spot"), "text")
    short = work.save(print_counts(texts, least), "short")
    long = work.save(print_counts(texts, least, longest, hash_filter(short, "print")), "long")
    found = work.save(read_phrases(texts, short.union(long), longest), "found")
    counts = found.where("alone").select("lang", "phrase", "n")
    shared = found.where("not alone")
    if not shared.isEmpty():
        # The filter may admit other phrases too; those have been counted already, to the same number.
        again = _occurrences(texts, hash_filter(shared, "print"), longest, each=True).groupBy("lang", "phrase").agg(F.count("*").alias("n"))
        counts = counts.union(again.where(F.col("n") >= least)).distinct()
    counts = work.save(counts, "counts")
    languages = counts.select("lang").distinct()
    totals = languages.join(short, F.xxhash64("lang") == F.col("print")).select("lang", "n")
    ranked = scored(counts, totals).withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(SHARES)))
    # The best of each share of a language come first, so no task ranks all its phrases.
    for group in (["lang", "share"], ["lang"]):
        best = W.partitionBy(*group).orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return work.finish(ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"), "phrases")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The leading phrases of each language of ``documents``."""
    return collocations(read(spark, root, "documents"))
