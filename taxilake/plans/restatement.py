"""Correcting the star tables after a monthly trip file is published again.

A trip may have copies in several files, and only one of them is its fact. When
a file changes, the trips it held or holds are chosen again among the rows of all
files; their facts and the monthly revenue of their months follow. Everything else
stays as it is stored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.functions import file_month, month_text, surrogate_key, time_text
from taxilake.operators.contracts import enforce
from taxilake.operators.tables import Partitioning, overwrite, read_table, remove_own_folder, replace_rows
from taxilake.plans import star
from taxilake.session import work_dir

RAW_BY_MONTH = Partitioning("file_month", lambda: file_month(F.col("filename")))
MART_BY_MONTH = Partitioning("stored_month", lambda: month_text("revenue_month"), "revenue_month", month_text)
PICKUP = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime"}


def build_tables(green_raw: DataFrame, yellow_raw: DataFrame, payment_types: DataFrame, zones: DataFrame,
                 out_dir: str) -> dict[str, str]:
    """Store raw trips by file month, and trip facts and revenue mart by pickup month; returns their paths."""
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in ["green", "yellow", "trip_facts", "monthly_zone_revenue"]}
    overwrite(green_raw, paths["green"], RAW_BY_MONTH)
    overwrite(yellow_raw, paths["yellow"], RAW_BY_MONTH)
    star.rebuild_fact_table(star.facts_from_raw(green_raw, yellow_raw, payment_types, zones), paths["trip_facts"])
    overwrite(star.monthly_zone_revenue(star.read_fact_table(green_raw.sparkSession, paths["trip_facts"])),
              paths["monthly_zone_revenue"], MART_BY_MONTH)
    return paths


def _with_ids(raw: DataFrame, service: str) -> DataFrame:
    """Staged rows of one service in the columns of both, each with its trip id."""
    trips = star.service_trips(star.stage_yellow(raw), star.SERVICE_YELLOW) if service == "yellow" else \
        star.service_trips(star.stage_green(raw), star.SERVICE_GREEN)
    return trips.withColumn("trip_id", surrogate_key(
        F.col("vendor_id"), time_text("pickup_datetime"), F.col("pickup_location_id"), F.col("service_type")))


def restate_file(spark: SparkSession, paths: dict[str, str], service: str, filename: str, corrected: DataFrame,
                 payment_types: DataFrame, zones: DataFrame) -> list[str]:
    """Replace the rows of ``filename`` by ``corrected`` and bring facts and mart in line.

    ``paths`` is what :func:`build_tables` returns. Returns the pickup months that
    were rewritten. A trip without any row left vanishes; one whose kept copy is
    gone is represented by the best of its other copies, whichever file has it.
    The raw rows are replaced last: a run that stops midway is repeated with the
    same file and finds the same trips to correct.
    """
    raw = read_table(spark, paths[service], RAW_BY_MONTH, keep_partition_column=True)
    in_file = F.col("filename") == filename
    month = file_month(F.lit(filename))
    earlier = raw.where((F.col("file_month") == month) & in_file).drop("file_month")
    corrected = corrected.select(*earlier.columns)
    touched_path = work_dir(spark, "restated-trips")
    try:
        both = _with_ids(earlier.unionByName(corrected), service)
        overwrite(both.select("trip_id", "pickup_datetime").distinct(), touched_path)
        touched = read_table(spark, touched_path)
        # Months are bounded by the calendar.
        months = sorted(r[0] for r in touched.select(month_text("pickup_datetime")).distinct().collect())
        if months:
            now = raw.drop("file_month").where(~in_file).unionByName(corrected)
            copies = _with_ids(now.where(_picked_up_in(PICKUP[service], months)), service)
            copies = copies.join(touched.select("trip_id"), "trip_id", "left_semi")
            facts = star.trip_facts(star.clean_trips(copies, payment_types), star.zone_dimension(zones))
            replace_rows(touched, enforce(facts, star.FACT_SCHEMA), paths["trip_facts"], ["trip_id"], star.PICKUP_MONTH)
            current = read_table(spark, paths["trip_facts"], star.PICKUP_MONTH, keep_partition_column=True).where(
                F.col(star.PICKUP_MONTH.column).isin(months))
            rewritten = spark.createDataFrame([(f"{m}-01",) for m in months], "day string").select(
                F.to_date("day").alias("revenue_month"))
            replace_rows(rewritten, star.monthly_zone_revenue(current), paths["monthly_zone_revenue"], ["revenue_month"], MART_BY_MONTH)
        name = spark.createDataFrame([(filename,)], "filename string")
        replace_rows(name, corrected, paths[service], ["filename"], RAW_BY_MONTH)
    finally:
        remove_own_folder(spark, touched_path)
    return months


def _picked_up_in(column: str, months: list[str]) -> F.Column:
    """Pickups in any of ``months``, as time ranges that a Parquet scan can skip by."""
    def after(month):
        return F.add_months(F.lit(f"{month}-01").cast("date"), 1).cast("timestamp_ntz")
    return reduce(lambda a, b: a | b, [
        (F.col(column) >= F.lit(f"{month}-01").cast("timestamp_ntz")) & (F.col(column) < after(month)) for month in months])
