"""Data-check jobs over the raw, landing and star tables.

Each returns the offending groups or a per-column failure count; none
removes rows. Checks of one table share one scan where they can.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.functions import hours_between
from taxilake.operators import quality as q
from taxilake.plans import star
from taxilake.sources.tables import read

POSITIVE_COLUMNS = ["passenger_count", "trip_distance", "fare_amount", "total_amount"]
NON_NEGATIVE_COLUMNS = ["trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                        "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee"]
ACCEPTED_PAYMENT_TYPES = [1, 2, 3, 4, 5]
INPUT_TABLES = ["yellow_tripdata", "green_tripdata", "fhv_tripdata", "trip_extracts", "taxi_zones",
                "payment_types", "payment_lookup"]


def column_failures(df: DataFrame, checks: Sequence[q.Check]) -> DataFrame:
    """``(column_name, failures, status)`` of row checks, all in one pass."""
    return q.run_checks(df, "", checks).select("column_name", "failures", "status")


def values_outside(df: DataFrame, col: str, accepted: Sequence) -> DataFrame:
    """Distinct non-NULL values of ``col`` outside ``accepted``, with their row counts."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(accepted)))
            .groupBy(col).agg(F.count(F.lit(1)).alias("rows")))


def orphan_keys(df: DataFrame, cols: Sequence[str], parent: DataFrame, parent_key: str) -> DataFrame:
    """Per foreign-key column: non-NULL values without a parent row, with row counts.

    One pass: every row yields one ``(column, value)`` pair per key column,
    the pairs are counted (pre-summed in every task, so hot values are
    cheap), and only the counted pairs meet the parent keys in an anti-join.
    """
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("location_id")) for c in cols])).alias("p")
    ).select("p.*").where(F.col("location_id").isNotNull())
    counts = pairs.groupBy("column_name", "location_id").agg(F.count(F.lit(1)).alias("rows"))
    keys = parent.select(F.col(parent_key).alias("__key")).distinct()
    return counts.join(keys, F.col("location_id") == F.col("__key"), "left_anti")


def freshness(df: DataFrame, source: str, ts: str, as_of, warn_hours: float = 24,
              error_hours: float = 48) -> DataFrame:
    """Age of the newest ``ts`` at ``as_of``: ``pass``, ``warn`` after
    ``warn_hours``, ``error`` after ``error_hours`` or when there is no row."""
    as_of_ts = F.lit(str(as_of)).cast("timestamp_ntz")
    newest = df.agg(F.max(ts).alias("newest_pickup"))
    age = hours_between(F.col("newest_pickup"), as_of_ts)
    return newest.select(
        F.lit(source).alias("source_table"), "newest_pickup", age.alias("age_hours"),
        F.when(F.col("newest_pickup").isNull() | (age > error_hours), "error")
         .when(age > warn_hours, "warn").otherwise("pass").alias("status"))


# ---------------------------------------------------------------------------
# Jobs over a data folder: each takes (spark, root).

def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL count per column of the landing table."""
    return q.null_profile(read(spark, root, "trip_extracts"))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Zone names used by more than one zone-lookup row."""
    return q.repeated_values(read(spark, root, "taxi_zones"), ["zone"], skip_nulls=True)


def check_unique_combination(spark: SparkSession, root: str) -> DataFrame:
    """Repeated (vendor, pickup second, pickup zone) keys in raw yellow trips."""
    return q.repeated_values(read(spark, root, "yellow_tripdata"),
                             ["VendorID", "tpep_pickup_datetime", "PULocationID"], skip_nulls=False)


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Fact payment types outside 1-5, with their trip counts; the cleaned trips hold them already."""
    return values_outside(star.clean_service_trips(spark, root), "payment_type", ACCEPTED_PAYMENT_TYPES)


def check_relationship(spark: SparkSession, root: str) -> DataFrame:
    """Fact pickup and dropoff locations with no zone-dimension row; the cleaned trips hold them already."""
    return orphan_keys(star.clean_service_trips(spark, root), ["pickup_location_id", "dropoff_location_id"],
                       star.zone_dimension_table(spark, root), "location_id")


def check_positive(spark: SparkSession, root: str) -> DataFrame:
    """Non-positive values in raw yellow columns that must be positive."""
    return column_failures(read(spark, root, "yellow_tripdata"), [q.positive(c) for c in POSITIVE_COLUMNS])


def check_non_negative(spark: SparkSession, root: str) -> DataFrame:
    """Negative values in raw yellow money and distance columns."""
    return column_failures(read(spark, root, "yellow_tripdata"), [q.non_negative(c) for c in NON_NEGATIVE_COLUMNS])


def check_not_empty(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every input table and whether it holds a row."""
    out = None
    for name in INPUT_TABLES:
        part = read(spark, root, name).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", (F.col("row_count") > 0).alias("passed"))
        out = part if out is None else out.unionByName(part)
    return out


def check_row_rule(spark: SparkSession, root: str) -> DataFrame:
    """Raw yellow rows whose dropoff is not after their pickup."""
    return read(spark, root, "yellow_tripdata").where(
        F.col("tpep_dropoff_datetime") <= F.col("tpep_pickup_datetime"))


def source_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Freshness of the raw green and yellow sources as of 2021-07-02 12:00."""
    as_of = "2021-07-02 12:00:00"
    return freshness(read(spark, root, "green_tripdata"), "green_tripdata", "lpep_pickup_datetime", as_of) \
        .unionByName(freshness(read(spark, root, "yellow_tripdata"), "yellow_tripdata", "tpep_pickup_datetime", as_of))
