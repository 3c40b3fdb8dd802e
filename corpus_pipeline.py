"""The corpus pipeline: takes toxic documents, near copies, benchmark passages and secrets out of
``documents`` and mixes the rest for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm import curriculum, decontaminate, minhash, secrets, toxicity
from taxilake.llm.spans import without_spans
from taxilake.llm.storage import ROW_KEY, Workspace
from taxilake.sources.tables import read


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are toxic with a probability of a half or more, and number the rows for the stages after."""
    labels = toxicity.scored_labels(read(spark, root, "labels"))
    clean = toxicity.toxicity_scores(docs, labels, ["poor", "toxic"]).where("toxicity.toxic < 0.5").select(docs.columns)
    return clean.withColumn(ROW_KEY, F.monotonically_increasing_id())


def without_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the row with the least doc_id of each group of near copies; rows without doc_id stay.

    Rows that share a doc_id are compared like any others, so one of each text stays.
    """
    work = Workspace(spark, "copies")
    rows = work.numbered(docs)
    known = rows.where("doc_id is not null")
    found = minhash.near_duplicates(known.select(F.col(ROW_KEY).alias("doc_id"), "text")).withColumnRenamed("doc_id", ROW_KEY)
    # Texts without words are in no group; they are copies if doc_id and text are the same.
    worded = F.col("n_shingles") > 0
    groups = known.select(ROW_KEY, "doc_id", F.xxhash64("text").alias("content")).join(found, ROW_KEY).groupBy(
        F.when(worded, F.col("component_id")), F.when(~worded, F.col("doc_id")), F.when(~worded, F.col("content")))
    first = groups.agg(F.min(F.struct("doc_id", ROW_KEY)).alias("first")).select(f"first.{ROW_KEY}")
    # Written first, the keys have a known size: few enough are broadcast, which spares a shuffle of all texts.
    dropped = work.save(known.select(ROW_KEY).join(first, ROW_KEY, "left_anti"), "dropped")
    return rows.join(dropped, ROW_KEY, "left_anti").select(docs.columns)


def _changed(docs: DataFrame, text, columns: list[str]) -> DataFrame:
    """Replace the text, and its length where the documents carry it."""
    docs = docs.withColumn("text", text)
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    return docs.select(columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut benchmark passages out of the texts; a document of which nothing but white space is left goes."""
    found = decontaminate.benchmark_overlap(docs, read(spark, root, "benchmark"))
    hit = F.col("overlap.n_hit") > 0
    text = F.when(hit, without_spans(F.col("text"), F.col("overlap.spans"))).otherwise(F.col("text"))
    found = found.withColumn("text", text).where(~hit | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return _changed(found, F.col("text"), docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask secrets in the texts."""
    return _changed(secrets.masked(docs), F.col("text"), docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and order the documents for training, by the weights of their sources."""
    return curriculum.training_order(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near-duplicates", without_copies),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("mix", mixed_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each to what the one before it wrote."""
    work = Workspace(spark, "corpus")
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, root), name)
    return docs
