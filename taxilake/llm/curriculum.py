"""Mixing sources to target weights that change over the course of training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from taxilake.llm.storage import ROW_KEY, Workspace
from taxilake.sources.tables import read

WORD = r"[^\x20\x09-\x0D]+"
#: Weight of a source at the start and at the end of training, in between along a line. Sources take turns.
SCHEDULE = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))
#: Words the mix takes, as a share of all, and how often it may repeat a source.
SHARE, REPEATS = 1.5, 2
BUCKET_ROWS = 10_000
HASHES = 1 << 40


def targets(sizes: DataFrame) -> DataFrame:
    """Words to take from each source: columns source, rows, source_size, first, last, target.

    A source's demand is the integral of its weight over training. No target
    exceeds REPEATS times its source; the excess goes to the others by weight.
    The unknown is the level at which demand meets supply: targets are
    min(level * weight, cap). With sources in order of cap by weight, each one's
    remaining demand over the remaining weight is greatest at that level.
    """
    sources = sizes.groupBy("source").agg(F.count("*").alias("rows"), F.sum("size").alias("source_size"))
    turn = (F.row_number().over(W.orderBy(F.asc_nulls_last("source"))) - 1) % len(SCHEDULE) + 1
    sources = sources.withColumn("turn", turn)
    for name, side in (("first", 0), ("last", 1)):
        sources = sources.withColumn(name, F.element_at(F.array(*(F.lit(line[side]) for line in SCHEDULE)), F.col("turn")))
    weight, cap = (F.col("first") + F.col("last")) / 2, REPEATS * F.col("source_size")
    order = W.orderBy(cap / weight, F.asc_nulls_last("source"))
    everything = W.partitionBy()
    met = F.coalesce(F.sum(cap).over(order.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    left = F.sum(weight).over(order.rowsBetween(0, W.unboundedFollowing))
    level = (SHARE * F.sum("source_size").over(everything) - met) / left
    return sources.withColumn("level", level).select(
        "source", "rows", "source_size", "first", "last",
        F.least(F.max("level").over(everything) * weight, cap.cast("double")).alias("target"))


def training_position(words: Column, target: Column, first: Column, last: Column) -> Column:
    """When, from 0 to 1, a source's demand reaches ``words`` of its ``target``.

    The demand until time t is the integral of the weight line, first * t +
    (last - first) * t**2 / 2; this is its inverse.
    """
    area = words / target * (first + last) / 2
    return 2 * area / (first + F.sqrt(F.greatest(first * first + 2 * (last - first) * area, F.lit(0.0))))


def mixed(docs: DataFrame, *keys: str) -> DataFrame:
    """What the mix takes of each document, and when.

    ``docs`` has ``doc_id``, ``source`` and ``text``; the size of a document is its
    number of words. Returns a row per input row: doc_id, size, source_size,
    target, taken (words, repeats counted) and copies: an array of (position,
    words), one for each time that the mix takes the document. Columns named in
    ``keys`` come along; they tell rows apart that share a doc_id or have none.

    The documents of a source form a stream in the order of a hash, which starts
    again after its end; the mix takes the stream up to the target, to the word. Prefix
    sums run over buckets of about BUCKET_ROWS documents, so no task holds a
    whole source. Rows without a source form one of their own. A null or empty
    text has size 0 and is never taken.
    """
    work = Workspace(docs.sparkSession, "mix")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = work.save(docs.select("doc_id", "source", size.alias("size"), *keys), "sizes")
    goals = work.save(targets(sizes), "targets")
    # A null leaves the hash as it is, so keys only spread the rows without doc_id.
    spread = (F.when(F.col("doc_id").isNull(), F.col(key)) for key in keys)
    place = F.pmod(F.xxhash64("doc_id", "size", *spread), F.lit(HASHES))
    goals = goals.withColumnRenamed("source", "name").withColumn("stream", F.xxhash64("name", F.col("name").isNull()))
    rows = sizes.join(goals, F.col("source").eqNullSafe(F.col("name"))).withColumn("place", place).withColumn(
        "bucket", F.floor(F.col("place") / HASHES * F.ceil(F.col("rows") / BUCKET_ROWS)))
    before = W.partitionBy("stream").orderBy("bucket").rowsBetween(W.unboundedPreceding, -1)
    starts = rows.groupBy("stream", "bucket").agg(F.sum("size").alias("total")).select(
        "stream", "bucket", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("start"))
    within = W.partitionBy("stream", "bucket").orderBy("place", "doc_id", "size", *keys).rowsBetween(W.unboundedPreceding, -1)
    rows = rows.withColumn("offset", F.coalesce(F.sum("size").over(within), F.lit(0))).join(starts, ["stream", "bucket"])

    def copy(number: int) -> Column:
        at = F.col("start") + F.col("offset") + number * F.col("source_size")
        words = F.least("size", F.greatest(F.round("target").cast("long") - at, F.lit(0)))
        return F.when(words > 0, F.struct(training_position(at, F.col("target"), F.col("first"), F.col("last")).alias("position"),
                                          words.alias("words")))

    copies = F.array_compact(F.array(*(copy(number) for number in range(REPEATS))))
    rows = rows.select("doc_id", "size", "source_size", "target", copies.alias("copies"), *keys)
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda total, c: total + c["words"])
    return work.finish(rows.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "copies", *keys), "mix")


def training_order(docs: DataFrame) -> DataFrame:
    """The mixed corpus in training order: ``docs`` with position and words, a row for each copy taken.

    A copy counts its first ``words`` words only. Every row is a document of its
    own, also if it has no doc_id or shares one.
    """
    rows = Workspace(docs.sparkSession, "training-order").numbered(docs)
    copies = mixed(rows, ROW_KEY).select(ROW_KEY, F.explode("copies").alias("copy"))
    kept = [c for c in docs.columns if c.lower() not in ("position", "words", ROW_KEY)]
    ordered = rows.select(*kept, ROW_KEY).join(copies, ROW_KEY).select(*kept, "copy.position", "copy.words")
    return ordered.repartitionByRange("position", "doc_id").sortWithinPartitions("position", "doc_id")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each of ``documents`` a mix of all sources takes, in the order in which training first meets them."""
    first = F.get("copies", F.lit(0))["position"]
    found = mixed(read(spark, root, "documents")).withColumn("first", F.coalesce(first, F.lit(2.0)))
    return found.repartitionByRange("first", "doc_id").sortWithinPartitions("first", "doc_id").drop("first")
