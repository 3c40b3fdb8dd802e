"""Close each pickup month while trips stream in, and keep what lands after that.

A trip counts by its first landing: extractions that revise it later change
nothing. A month closes seven days after its end. Trips that land from then on
are late; they go to a table of their own instead of being dropped, however late
they are. What has landed is kept in a table by month, so a restarted stream, or a
batch that runs twice, counts no trip twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taxilake.functions import month_start, month_text
from taxilake.operators.tables import Partitioning, merge_keep_best, read_table, replace_rows
from taxilake.session import work_dir
from taxilake.streaming.staging import LANDING_SCHEMA

GRACE_DAYS = 7
TRIP = ["pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id", "fare_amount", "taxi_type"]
BY_MONTH = Partitioning("stored_month", lambda: month_text("pickup_month"), "pickup_month", month_text)


def landings(landed: DataFrame) -> DataFrame:
    """Landed rows as trips with ``pickup_month`` and ``landed_at``; incomplete rows are left out."""
    rows = landed.select(
        F.coalesce("tpep_pickup_datetime", "lpep_pickup_datetime").alias("pickup_datetime"),
        F.coalesce("tpep_dropoff_datetime", "lpep_dropoff_datetime").alias("dropoff_datetime"),
        F.col("PULocationID").alias("pickup_location_id"), F.col("DOLocationID").alias("dropoff_location_id"),
        "fare_amount", "taxi_type", F.col("extracted_at").alias("landed_at"))
    return rows.dropna(subset=TRIP[:4]).withColumn("pickup_month", month_start("pickup_datetime"))


def is_late(grace_days: int = GRACE_DAYS) -> F.Column:
    """Whether a trip landed ``grace_days`` or more after the end of its pickup month."""
    return F.col("landed_at") >= F.date_add(F.add_months("pickup_month", 1), grace_days).cast("timestamp_ntz")


def _apply_batch(batch: DataFrame, paths: dict[str, str]) -> None:
    trips = landings(batch)
    merge_keep_best(trips, paths["landed_trips"], TRIP, [F.col("landed_at").asc()], ["landed_at"], BY_MONTH)
    months = trips.select("pickup_month").distinct()
    # Bounded by the calendar.
    names = [r[0] for r in months.select(month_text("pickup_month")).collect()]
    known = read_table(batch.sparkSession, paths["landed_trips"], BY_MONTH, keep_partition_column=True)
    late = known.where(F.col(BY_MONTH.column).isin(names)).drop(BY_MONTH.column).where(is_late())
    replace_rows(months, late, paths["late_trips"], ["pickup_month"], BY_MONTH)


def start_landing_stream(spark: SparkSession, source: str, out_dir: str,
                         max_files_per_trigger: int | None = None) -> tuple[StreamingQuery, dict[str, str]]:
    """Stream the landed Parquet files of ``source`` into the tables ``landed_trips`` and ``late_trips`` under ``out_dir``.

    It ends with the files that are there; started again, it takes up those that came since.
    """
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in ["landed_trips", "late_trips", "_checkpoint"]}
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source).writeStream.option("checkpointLocation", paths["_checkpoint"]).foreachBatch(
        lambda batch, _: _apply_batch(batch, paths))
    return writer.trigger(availableNow=True).start(), paths


def landing_report(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Trips on time and late per service, pickup month and pickup zone."""
    return read_table(spark, paths["landed_trips"], BY_MONTH).groupBy("taxi_type", "pickup_month", "pickup_location_id").agg(
        F.count_if(~is_late()).alias("on_time_trips"), F.count_if(is_late()).alias("late_trips"))


def late_pickups_stream(spark: SparkSession, root: str) -> DataFrame:
    """Trips on time and late after the landing files of `root` have streamed in."""
    query, paths = start_landing_stream(spark, f"{root.rstrip('/')}/trip_extracts*.parquet", work_dir(spark, "late"))
    query.awaitTermination()
    return landing_report(spark, paths)
