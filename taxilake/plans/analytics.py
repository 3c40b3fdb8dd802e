"""Analytical questions over raw trips and the revenue mart.

Each answer is one aggregation or a top-k over one; ``orderBy().limit(k)``
is planned as a top-k per task followed by a merge of k rows, never a full
sort. Lookups are broadcast after a size check.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxilake.functions import file_month, month_start
from taxilake.operators.joins import lookup_roles
from taxilake.plans import star
from taxilake.sources.tables import read


def _ts(value) -> F.Column:
    return F.lit(str(value)).cast("timestamp_ntz")


def closed_range(col: str, lo, hi) -> F.Column:
    """Closed range; a date bound means midnight of that day."""
    return F.col(col).between(_ts(f"{lo} 00:00:00" if len(str(lo)) == 10 else lo),
                              _ts(f"{hi} 00:00:00" if len(str(hi)) == 10 else hi))


def short_trip_count(green: DataFrame, lo, hi, miles: float = 1.0) -> DataFrame:
    """Trips of at most ``miles`` picked up in the closed range ``[lo, hi]``."""
    return green.where(closed_range("lpep_pickup_datetime", lo, hi) & (F.col("trip_distance") <= miles)) \
        .agg(F.count(F.lit(1)).alias("trip_count"))


def longest_trip(green: DataFrame, below: float = 100.0) -> DataFrame:
    """Pickup time and distance of the single longest trip under ``below`` miles;
    ties go to the earliest pickup."""
    return (green.where(F.col("trip_distance") < below)
            .orderBy(F.col("trip_distance").desc(), F.col("lpep_pickup_datetime").asc_nulls_last())
            .limit(1).select("lpep_pickup_datetime", "trip_distance"))


def busiest_pickup_zone(trips: DataFrame, zones: DataFrame, location: str = "PULocationID") -> DataFrame:
    """The (zone id, zone name) with most pickups; unmatched trips drop out.

    Ids sharing a name are counted apart; ties go to the smaller id.
    """
    z = zones.select(F.col("locationid").alias("__loc"), "zone")
    counts = (trips.join(z, F.col(location) == F.col("__loc"), "inner")
              .groupBy("__loc", "zone").agg(F.count(F.lit(1)).alias("trip_count")))
    return (counts.orderBy(F.col("trip_count").desc(), F.col("__loc").asc())
            .limit(1).select("trip_count", "zone", F.col("__loc").cast("bigint").alias("pickup_location_id")))


def largest_tip(green: DataFrame, zones: DataFrame, zone_id: int, start, end) -> DataFrame:
    """The best-tipped trip picked up in the zone named like lookup row ``zone_id``
    within ``[start, end)``, with its dropoff zone.

    Ties go to the earliest pickup, then the smaller dropoff id; NULL tips
    come last. No row when there is no candidate.
    """
    names = zones.select(F.col("locationid").alias("__loc"), F.col("zone").alias("__zone"))
    target = zones.where(F.col("locationid") == zone_id).select(F.col("zone").alias("pickup_zone"))
    ts = F.col("lpep_pickup_datetime")
    candidates = (green.where((ts >= _ts(start)) & (ts < _ts(end)))
                  .join(names, F.col("PULocationID") == F.col("__loc"), "inner")
                  .join(target, F.col("__zone") == F.col("pickup_zone"), "inner")
                  .drop("__loc", "__zone"))
    best = candidates.orderBy(F.col("tip_amount").desc_nulls_last(), ts.asc(), F.col("DOLocationID").asc()).limit(1)
    return (best.join(names, F.col("DOLocationID") == F.col("__loc"), "left")
            .select("pickup_zone", F.col("__zone").alias("dropoff_zone"), "tip_amount", "lpep_pickup_datetime"))


def count_matching_files(df: DataFrame, table_name: str, patterns: Sequence[str]) -> DataFrame:
    """Rows whose ``filename`` matches each LIKE pattern, in one pass over ``df``."""
    wide = df.agg(*[F.count_if(F.col("filename").like(p)).alias(f"p{i}") for i, p in enumerate(patterns)])
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(table_name).alias("table_name"), F.lit(p).alias("pattern"),
                 F.col(f"p{i}").cast("bigint").alias("row_count")) for i, p in enumerate(patterns)])).alias("r")
    ).select("r.*")


def zero_fare_count(trips: DataFrame) -> DataFrame:
    """Trips whose fare is exactly zero (``-0.0`` included)."""
    return trips.where(F.col("fare_amount") == 0).agg(F.count(F.lit(1)).alias("trip_count"))


def distinct_vendors(trips: DataFrame, lo, hi, ts: str = "tpep_dropoff_datetime") -> DataFrame:
    """Distinct vendors with ``ts`` in the closed range (NULL is one value)."""
    return trips.where(closed_range(ts, lo, hi)).select("VendorID").distinct()


def zone_revenue_ranking(mart: DataFrame, service: str, year: int) -> DataFrame:
    """All pickup zones by one service's yearly revenue, highest first, no limit.

    Equal revenues are ordered by zone name; NULL revenue ranks last. The
    ranking window runs over the per-zone totals, at most one row per zone
    name of the lookup.
    """
    yearly = (mart.where((F.col("service_type") == service) & (F.year("revenue_month") == year))
              .groupBy("pickup_zone").agg(F.sum("revenue_monthly_total_amount").cast("decimal(38,3)").alias("revenue")))
    order = Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("pickup_zone").asc_nulls_last())
    return yearly.withColumn("rank", F.row_number().over(order).cast("int"))


def monthly_trip_total(mart: DataFrame, service: str, year: int, month: int) -> DataFrame:
    """Sum of the mart's trip counts for one service and month (NULL if none)."""
    first_day = F.make_date(F.lit(year), F.lit(month), F.lit(1))
    return (mart.where((F.col("service_type") == service) & (F.col("revenue_month") == first_day))
            .agg(F.sum("total_monthly_trips").cast("bigint").alias("total_trips")))


def rows_per_file(trips: DataFrame, table_name: str, pickup: str) -> DataFrame:
    """Per landed file: rows, rows picked up outside the file's month (or with no
    pickup), and the pickup range."""
    named_month = file_month(F.col("filename"))
    outside = F.col(pickup).isNull() | (F.date_format(F.col(pickup), "yyyy-MM") != named_month)
    return (trips.groupBy("filename")
            .agg(F.count(F.lit(1)).alias("row_count"), F.count_if(outside).alias("rows_outside_month"),
                 F.min(pickup).alias("min_pickup"), F.max(pickup).alias("max_pickup"))
            .select(F.lit(table_name).alias("table_name"), "filename", "row_count", "rows_outside_month",
                    "min_pickup", "max_pickup"))


def approx_distinct_locations(trips: DataFrame, service: str, pickup: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct pickup locations per pickup month, one HyperLogLog++
    sketch per group merged across tasks (relative standard deviation ``rsd``)."""
    return (trips.groupBy(month_start(pickup).alias("pickup_month"))
            .agg(F.approx_count_distinct("PULocationID", rsd).cast("double").alias("approx_locations"))
            .select(F.lit(service).alias("service"), "pickup_month", "approx_locations"))


def trip_quality(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per service and pickup month of unioned trips, the rows that show each defect and those that show none.

    Defects are tallied per trip key first, which tells repeated trips without
    a window and sums up hot keys in every task.
    """
    known = zones.select(F.col("locationid").alias("id"), F.lit(True).alias("known"))
    trips = lookup_roles(trips, known, "id", {"pickup": "pickup_location_id", "dropoff": "dropoff_location_id"},
                         {"known": "known"})
    amounts = ["trip_distance", "fare_amount", "tip_amount", "tolls_amount", "total_amount"]
    defects = {
        "missing_payment_type": F.col("payment_type").isNull(),
        "no_passengers": F.col("passenger_count") <= 0,
        "negative_amount": F.least(*amounts) < 0,
        "dropoff_not_after_pickup": F.col("dropoff_datetime") <= F.col("pickup_datetime"),
        "unknown_zone": (F.col("pickup_location_id").isNotNull() & F.col("pickup_known").isNull())
                        | (F.col("dropoff_location_id").isNotNull() & F.col("dropoff_known").isNull()),
    }
    defects = {name: F.coalesce(found, F.lit(False)) for name, found in defects.items()}
    per_key = trips.groupBy(*star.TRIP_KEY).agg(
        F.count(F.lit(1)).alias("trips"), *[F.count_if(found).alias(name) for name, found in defects.items()],
        F.count_if(~reduce(or_, defects.values())).alias("sound"))
    once = F.col("trips") == 1
    return per_key.groupBy("service_type", month_start("pickup_datetime").alias("pickup_month")).agg(
        F.sum("trips").alias("trips"), *[F.sum(name).alias(name) for name in defects],
        F.sum(F.when(once, 0).otherwise(F.col("trips"))).alias("repeated_trip"),
        F.sum(F.when(once, F.col("sound")).otherwise(0)).alias("sound_trips"))


def daily_zone_demand(trips: DataFrame, fhv: DataFrame, zones: DataFrame, first: str, last: str) -> DataFrame:
    """Pickups per zone and day from ``first`` to ``last``, zeros included, with the mean of the last seven days.

    ``trips`` are unioned green and yellow trips, of which each trip key counts
    once; staged for-hire trips all count.
    """
    keys = trips.select(*star.TRIP_KEY).distinct().select("pickup_location_id", "pickup_datetime", "service_type")
    rides = keys.unionByName(fhv.select("pickup_location_id", "pickup_datetime", F.lit("Fhv").alias("service_type")))
    services = {"yellow_trips": star.SERVICE_YELLOW, "green_trips": star.SERVICE_GREEN, "fhv_trips": "Fhv"}
    counts = (rides.groupBy(F.col("pickup_location_id").alias("location_id"),
                            F.to_date("pickup_datetime").alias("pickup_date"))
              .agg(*[F.count_if(F.col("service_type") == name).alias(column) for column, name in services.items()]))
    days = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    grid = zones.select(F.col("locationid").cast("int").alias("location_id"), "zone", F.explode(days).alias("pickup_date"))
    filled = grid.join(counts, ["location_id", "pickup_date"], "left").fillna(0, list(services))
    week = Window.partitionBy("location_id").orderBy("pickup_date").rowsBetween(-6, 0)
    return (filled.withColumn("total_trips", sum(F.col(c) for c in services))
            .select("location_id", "zone", "pickup_date", *services, "total_trips",
                    F.avg("total_trips").over(week).alias("avg_trips_7_days")))


# ---------------------------------------------------------------------------
# Jobs over a data folder: each takes (spark, root).

def short_trip_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Green trips of at most a mile picked up from 2019-01-01 to 2020-12-01 (midnight)."""
    return short_trip_count(read(spark, root, "green_tripdata"), "2019-01-01", "2020-12-01", 1)


def longest_trip_job(spark: SparkSession, root: str) -> DataFrame:
    """The longest green trip under 100 miles."""
    return longest_trip(read(spark, root, "green_tripdata"), 100)


def busiest_pickup_zone_job(spark: SparkSession, root: str) -> DataFrame:
    """The zone with most green pickups."""
    return busiest_pickup_zone(read(spark, root, "green_tripdata"), read(spark, root, "taxi_zones"))


def largest_tip_job(spark: SparkSession, root: str) -> DataFrame:
    """The best-tipped green trip of 2020 from the zone of lookup row 74."""
    return largest_tip(read(spark, root, "green_tripdata"), read(spark, root, "taxi_zones"), 74,
                       "2020-01-01 00:00:00", "2021-01-01 00:00:00")


def rows_by_file_pattern(spark: SparkSession, root: str) -> DataFrame:
    """Rows loaded from yellow 2020, green 2020 and yellow March 2021 files."""
    yellow = count_matching_files(read(spark, root, "yellow_tripdata"), "yellow_tripdata",
                                  ["yellow_tripdata_2020-%", "yellow_tripdata_2021-03%"])
    green = count_matching_files(read(spark, root, "green_tripdata"), "green_tripdata", ["green_tripdata_2020-%"])
    return yellow.unionByName(green)


def zero_fare_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips with a zero fare."""
    return zero_fare_count(read(spark, root, "yellow_tripdata"))


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of raw, staged, mart and landing tables side by side."""
    def count_of(label: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(label).alias("label"),
                                                                                   "row_count")
    fhv = read(spark, root, "fhv_tripdata")
    in_2019 = F.year("request_datetime") == 2019
    staged = F.col("dispatching_base_num").isNotNull()
    fhv_counts = fhv.agg(F.count(F.lit(1)).alias("fhv_tripdata"), F.count_if(staged).alias("stage_fhv_trips"),
                         F.count_if(in_2019).alias("fhv_2019_raw"),
                         F.count_if(staged & in_2019).alias("fhv_2019_staged"))
    fhv_long = fhv_counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("label"), F.col(c).cast("bigint").alias("row_count")) for c in fhv_counts.columns
    ])).alias("r")).select("r.*")
    mart = star.monthly_zone_revenue(star.facts_from_raw(*star.raw_inputs(spark, root)))
    out = fhv_long
    for name in ["yellow_tripdata", "green_tripdata", "trip_extracts"]:
        out = out.unionByName(count_of(name, read(spark, root, name)))
    return out.unionByName(count_of("monthly_zone_revenue", mart))


def zone_revenue_ranking_job(spark: SparkSession, root: str) -> DataFrame:
    """Pickup zones ranked by green revenue in 2020."""
    return zone_revenue_ranking(star.monthly_zone_revenue_mart(spark, root, ("2020-01-01", "2021-01-01")), "Green", 2020)


def monthly_trip_total_job(spark: SparkSession, root: str) -> DataFrame:
    """Green trips of October 2019 from the mart."""
    return monthly_trip_total(star.monthly_zone_revenue_mart(spark, root, ("2019-10-01", "2019-11-01")), "Green", 2019, 10)


def preview_trips(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Any ``n`` yellow trips, for a quick look."""
    return read(spark, root, "yellow_tripdata").limit(n)


def rows_per_source_file(spark: SparkSession, root: str) -> DataFrame:
    """Rows per landed yellow and green file, with rows outside the file's month."""
    return rows_per_file(read(spark, root, "yellow_tripdata"), "yellow_tripdata", "tpep_pickup_datetime") \
        .unionByName(rows_per_file(read(spark, root, "green_tripdata"), "green_tripdata", "lpep_pickup_datetime"))


def approx_distinct_pickup_locations(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct pickup locations per service and pickup month."""
    return approx_distinct_locations(read(spark, root, "yellow_tripdata"), "yellow", "tpep_pickup_datetime") \
        .unionByName(approx_distinct_locations(read(spark, root, "green_tripdata"), "green", "lpep_pickup_datetime"))


def borough_flows(facts: DataFrame) -> DataFrame:
    """Trips, revenue and mean duration per service, pickup month and
    (pickup borough, dropoff borough) pair; trips with no zone count under
    ``Unknown``. Partial aggregation pre-sums hot pairs in every task."""
    return (facts.groupBy("service_type", month_start("pickup_datetime").alias("pickup_month"),
                          F.coalesce("pickup_borough", F.lit("Unknown")).alias("pickup_borough"),
                          F.coalesce("dropoff_borough", F.lit("Unknown")).alias("dropoff_borough"))
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"),
                 F.avg("trip_duration_minutes").alias("avg_duration_minutes")))


def base_monthly_trips(staged_fhv: DataFrame) -> DataFrame:
    """For-hire trips per dispatching base (exact text) and pickup month, with
    total miles and mean trip seconds. A base dispatching a third of all trips
    is pre-summed in every task before the shuffle."""
    return (staged_fhv.groupBy("dispatching_base_num", month_start("pickup_datetime").alias("pickup_month"))
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("trip_distance").alias("total_miles"),
                 F.avg("trip_duration_seconds").alias("avg_trip_seconds")))


def borough_flows_job(spark: SparkSession, root: str) -> DataFrame:
    """Borough-to-borough flows of ``root``'s trip facts."""
    return borough_flows(star.facts_from_raw(*star.raw_inputs(spark, root)))


def fhv_monthly_base_trips(spark: SparkSession, root: str) -> DataFrame:
    """Monthly trips per dispatching base of ``root``'s staged for-hire trips."""
    return base_monthly_trips(star.stage_fhv(read(spark, root, "fhv_tripdata")))


REFUND_PAYMENT_TYPES = [3, 4]


def refund_matching(trips: DataFrame, service: str, pickup: str, dropoff: str) -> DataFrame:
    """Refund rows (negative total, payment no charge or dispute) matched to the
    trips they negate: same vendor, times and zones, and the opposite total.

    Rows are counted per trip and amount, never paired, so a trip repeated
    many times costs one group: within a group ``min(originals, refunds)``
    refunds are matched. One row per pickup month: refund rows, matched and
    unmatched refunds and the refunded total (negative).
    """
    refund = (F.col("total_amount") < 0) & F.col("payment_type").isin(REFUND_PAYMENT_TYPES)
    original = F.col("total_amount") > 0
    per_trip = (trips.groupBy("VendorID", pickup, dropoff, "PULocationID", "DOLocationID",
                              F.abs("total_amount").alias("amount"))
                .agg(F.count_if(refund).alias("refunds"), F.count_if(original).alias("originals"),
                     F.sum(F.when(refund, F.col("total_amount"))).alias("refunded"))
                .where(F.col("refunds") > 0))
    matched = F.least("refunds", "originals")
    return (per_trip.groupBy(month_start(pickup).alias("pickup_month"))
            .agg(F.sum("refunds").cast("bigint").alias("refund_rows"), F.sum(matched).cast("bigint").alias("matched"),
                 F.sum(F.col("refunds") - matched).cast("bigint").alias("unmatched"),
                 F.sum("refunded").alias("refunded_total"))
            .select(F.lit(service).alias("service"), "pickup_month", "refund_rows", "matched", "unmatched",
                    "refunded_total"))


def dedup_report(unioned: DataFrame) -> DataFrame:
    """Rows the trip deduplication keeps and drops, per service and pickup month.

    One grouped pass over the trip key gives each key's row count; a key
    keeps one row and drops the rest.
    """
    per_key = unioned.groupBy(*star.TRIP_KEY).agg(F.count(F.lit(1)).alias("n"))
    return (per_key.groupBy("service_type", month_start("pickup_datetime").alias("pickup_month"))
            .agg(F.sum("n").cast("bigint").alias("staged_rows"), F.count(F.lit(1)).alias("kept_rows"),
                 F.sum(F.col("n") - 1).cast("bigint").alias("dropped_rows")))


def refund_matching_job(spark: SparkSession, root: str) -> DataFrame:
    """Refunds matched to their trips in ``root``'s raw yellow and green trips."""
    return refund_matching(read(spark, root, "yellow_tripdata"), "yellow", "tpep_pickup_datetime",
                           "tpep_dropoff_datetime").unionByName(
        refund_matching(read(spark, root, "green_tripdata"), "green", "lpep_pickup_datetime",
                        "lpep_dropoff_datetime"))


def dedup_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows kept and dropped by the star deduplication over ``root``'s trips."""
    green, yellow, _, _ = star.raw_inputs(spark, root)
    return dedup_report(star.union_services(star.stage_green(green), star.stage_yellow(yellow)))


def payment_mix(facts: DataFrame) -> DataFrame:
    """Trips and revenue per service, pickup month and payment description, with
    each payment's share of the month's trips. The share window runs over the
    aggregated rows (a handful of payment labels per month), not over trips."""
    per_payment = (facts.groupBy("service_type", month_start("pickup_datetime").alias("pickup_month"),
                                 "payment_type_description")
                   .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")))
    month = Window.partitionBy("service_type", "pickup_month")
    return per_payment.withColumn("trip_share", F.col("trips") / F.sum("trips").over(month))


AIRPORT_SERVICE_ZONE = "Airport"


def airport_trips(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips touching an airport zone (service zone ``Airport``) per service,
    pickup month and direction (``from``, ``to`` or ``between`` airports), with
    revenue and mean duration. The zone lookup is joined twice, broadcast."""
    airports = zones.where(F.col("service_zone") == AIRPORT_SERVICE_ZONE).select(
        F.col("locationid").cast("int").alias("__airport"))
    pu = airports.select(F.col("__airport").alias("__pu"))
    do = airports.select(F.col("__airport").alias("__do"))
    tagged = (facts.join(pu, F.col("pickup_location_id") == F.col("__pu"), "left")
              .join(do, F.col("dropoff_location_id") == F.col("__do"), "left"))
    from_airport, to_airport = F.col("__pu").isNotNull(), F.col("__do").isNotNull()
    direction = (F.when(from_airport & to_airport, "between").when(from_airport, "from")
                 .when(to_airport, "to"))
    return (tagged.where(from_airport | to_airport)
            .groupBy("service_type", month_start("pickup_datetime").alias("pickup_month"), direction.alias("direction"))
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"),
                 F.avg("trip_duration_minutes").alias("avg_duration_minutes")))


def payment_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """Payment mix per service and month of ``root``'s trip facts."""
    return payment_mix(star.facts_from_raw(*star.raw_inputs(spark, root)))


def airport_trips_job(spark: SparkSession, root: str) -> DataFrame:
    """Airport trips per service, month and direction of ``root``'s trip facts."""
    inputs = star.raw_inputs(spark, root)
    return airport_trips(star.facts_from_raw(*inputs), inputs[3])


def trip_quality_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Defects of the unioned trips of ``root`` before cleaning, per service and pickup month."""
    return trip_quality(star.union_service_trips(spark, root), read(spark, root, "taxi_zones"))


def daily_zone_demand_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily pickups per zone over the months that the trip files cover, January 2019 to June 2021."""
    return daily_zone_demand(star.union_service_trips(spark, root), star.stage_fhv_trips(spark, root),
                             read(spark, root, "taxi_zones"), "2019-01-01", "2021-06-30")
