"""Trips as they stood at any load time.

Each landed extraction of a trip may revise it. The history table keeps every
state as a version with the time span in which it was the newest one known.
Batches are merged into it as they arrive; only the months of their trips are
read and rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxilake.operators.tables import merge, read_table, table_exists
from taxilake.plans.windowed import STAGED_BY_MONTH, STAGED_COLUMNS, stage_rows
from taxilake.session import work_dir
from taxilake.sources.tables import read

HISTORY_COLUMNS = ["trip_id", "version", "valid_from", "valid_to", *STAGED_COLUMNS[1:]]


def trip_versions(rows: DataFrame) -> DataFrame:
    """Dated versions of staged rows that carry ``extracted_at`` (and ``version``, if they are versions already).

    Of a trip's rows with one load time, the smallest in the staged columns
    counts, NULL last. A row that differs from the one before it in any column
    opens a version, which ends where the next one begins. One shuffle by trip.
    """
    by_time = Window.partitionBy("trip_id").orderBy("extracted_at")
    in_order = Window.partitionBy("trip_id").orderBy("extracted_at", *[F.col(c).asc_nulls_last() for c in STAGED_COLUMNS[1:]])
    firsts = rows.withColumn("earlier", F.lag("extracted_at").over(in_order)).where(
        F.col("earlier").isNull() | (F.col("earlier") < F.col("extracted_at")))
    state = F.struct(*STAGED_COLUMNS)
    changes = firsts.withColumn("same", F.lag(state).over(by_time).eqNullSafe(state)).where(~F.col("same"))
    start = F.first(F.coalesce("version", F.lit(1))).over(by_time) if "version" in rows.columns else F.lit(1)
    return changes.select(
        "trip_id", (start + F.row_number().over(by_time) - 1).cast("bigint").alias("version"),
        F.col("extracted_at").alias("valid_from"), F.lead("extracted_at").over(by_time).alias("valid_to"), *STAGED_COLUMNS[1:])


def load_versions(landed: DataFrame, payment_lookup: DataFrame, path: str) -> None:
    """Merge a batch of landed rows into the history table at ``path``.

    Batches come in the order of their load times. A row that is not later than
    its trip's newest version has been loaded before and changes nothing, so a
    batch may be repeated. Rows without a trip id have no history.
    """
    rows = stage_rows(landed, payment_lookup, dedup=False, keep_version=True).where(F.col("trip_id").isNotNull())
    spark = landed.sparkSession
    if table_exists(spark, path):
        # The batch's trips tell by their pickup month where their versions lie.
        months = [r[0] for r in STAGED_BY_MONTH.tag(rows).select(STAGED_BY_MONTH.column).distinct().collect()]
        stored = read_table(spark, path, STAGED_BY_MONTH, keep_partition_column=True)
        newest = stored.where(F.col(STAGED_BY_MONTH.column).isin(months) & F.col("valid_to").isNull()).join(
            rows.select("trip_id").distinct(), "trip_id", "left_semi")
        newest = newest.select(*STAGED_COLUMNS, F.col("valid_from").alias("extracted_at"), "version")
        known = newest.select("trip_id", F.col("extracted_at").alias("known_until"))
        later = rows.join(known, "trip_id", "left").where(
            F.col("known_until").isNull() | (F.col("extracted_at") > F.col("known_until"))).drop("known_until")
        rows = newest.unionByName(later, allowMissingColumns=True)
    merge(trip_versions(rows), path, ["trip_id", "version"], STAGED_BY_MONTH)


def trips_as_of(history: DataFrame, time) -> DataFrame:
    """The staged trips as they stood at load time ``time``."""
    at = F.lit(str(time)).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*STAGED_COLUMNS)


def trip_version_history(spark: SparkSession, root: str) -> DataFrame:
    """The history of all landed trips, built from the landing table in one batch."""
    path = f"{work_dir(spark, 'history')}/trip_versions"
    load_versions(read(spark, root, "trip_extracts"), read(spark, root, "payment_lookup"), path)
    return read_table(spark, path, STAGED_BY_MONTH).select(*HISTORY_COLUMNS)
