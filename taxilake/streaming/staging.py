"""Stage landed trips continuously with Structured Streaming.

Landed files are read as a file stream. Each micro-batch is staged like a
window run (without a time window), then merged into the staged-trips table
keeping, per trip id, the newest extraction; remaining ties go to the
smallest row. That merge is order-independent and idempotent, so the result
does not depend on batch boundaries and a batch replayed after a failure
changes nothing. Rows whose trip id is NULL go to a quarantine table, one
folder per batch id so a replay overwrites rather than duplicates them. The
daily report is recomputed for the dates a batch touched from the staged
table, and those dates are replaced in the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taxilake.operators.tables import (delete_insert, merge_keep_best, overwrite, read_table, remove_own_folder,
                                       table_exists)
from taxilake.plans.windowed import (LANDING_COLUMNS, REPORT_BY_MONTH, REPORT_COLUMNS, STAGED_BY_MONTH,
                                     STAGED_COLUMNS, daily_report, stage_rows)
from taxilake.session import work_dir
from taxilake.sources.tables import read

LANDING_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in LANDING_COLUMNS)


def _apply_batch(batch: DataFrame, batch_id: int, payment_lookup: DataFrame, paths: dict[str, str]) -> None:
    spark = batch.sparkSession
    # The batch is staged once into its own folder (rewritten if the batch is
    # replayed); quarantine, merge and report all read that copy.
    folder = f"{paths['_batches']}/batch_id={batch_id}"
    overwrite(stage_rows(batch, payment_lookup, keep_version=True), folder)
    staged = read_table(spark, folder)
    try:
        overwrite(staged.where(F.col("trip_id").isNull()).drop("extracted_at"),
                  f"{paths['quarantine']}/batch_id={batch_id}")
        good = staged.where(F.col("trip_id").isNotNull())
        merge_keep_best(good, paths["staged_trips"], ["trip_id"], [F.col("extracted_at").desc_nulls_last()],
                        ["extracted_at"], STAGED_BY_MONTH, tiebreak_columns=STAGED_COLUMNS)
        # Dates touched by the batch: bounded by the calendar, not by rows.
        dates = [r[0] for r in good.select(F.to_date("pickup_datetime")).distinct().collect()]
        if dates and table_exists(spark, paths["staged_trips"]):
            months = sorted({d.strftime("%Y-%m") for d in dates})
            current = read_table(spark, paths["staged_trips"], STAGED_BY_MONTH, keep_partition_column=True)
            affected = current.where(F.col(STAGED_BY_MONTH.column).isin(months)) \
                .where(F.to_date("pickup_datetime").isin(dates)).drop(STAGED_BY_MONTH.column)
            delete_insert(daily_report(affected), paths["daily_report"], ["pickup_date"], REPORT_BY_MONTH)
    finally:
        remove_own_folder(spark, folder)


def start_staging_stream(spark: SparkSession, source: str, payment_lookup: DataFrame, out_dir: str,
                         file_glob: str | None = None, max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> tuple[StreamingQuery, dict[str, str]]:
    """Start the staging stream over landed Parquet files in ``source``.

    Writes ``staged_trips`` (keyed by trip id, with the extraction time kept
    for later comparisons), ``quarantine`` and ``daily_report`` under
    ``out_dir``; progress is checkpointed in ``out_dir/_checkpoint`` so a
    restarted stream resumes where it stopped.
    """
    paths = {n: f"{out_dir.rstrip('/')}/{n}" for n in ["staged_trips", "quarantine", "daily_report", "_checkpoint",
                                                        "_batches"]}
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    lookup_names = payment_lookup.select("payment_type_id", "payment_type_name")
    writer = (stream.writeStream.option("checkpointLocation", paths["_checkpoint"])
              .foreachBatch(lambda df, batch_id: _apply_batch(df, batch_id, lookup_names, paths)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), paths


def staged_trips(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The stream's staged trips in the staged-trip columns."""
    return read_table(spark, paths["staged_trips"], STAGED_BY_MONTH).select(*STAGED_COLUMNS)


def report(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The stream's daily report."""
    return read_table(spark, paths["daily_report"], REPORT_BY_MONTH).select(*REPORT_COLUMNS)


def _run_over_landing(spark: SparkSession, root: str) -> dict[str, str]:
    # The pattern matches a single file as well as a folder of part files.
    query, paths = start_staging_stream(spark, f"{root.rstrip('/')}/trip_extracts*.parquet",
                                        read(spark, root, "payment_lookup"), work_dir(spark, "stream"))
    query.awaitTermination()
    return paths


def stream_stage_trips(spark: SparkSession, root: str) -> DataFrame:
    """Staged trips after the landing files of ``root`` have streamed in."""
    return staged_trips(spark, _run_over_landing(spark, root))


def stream_daily_report(spark: SparkSession, root: str) -> DataFrame:
    """The daily report kept current by the staging stream over ``root``."""
    return report(spark, _run_over_landing(spark, root))
