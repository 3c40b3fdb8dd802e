"""How the fleet is used: gaps between pickups, trips under way, silent feeds, revenue at every level, fares.

Pickup zones and feeds are very uneven, so nothing here sorts a whole zone or
feed in one task: work is split by day, and days meet only as one row each.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxilake.functions import hours_between, month_start, to_money
from taxilake.functions.dates import epoch_seconds
from taxilake.operators.tables import overwrite, read_table
from taxilake.plans import star, windowed
from taxilake.plans.analytics import daily_zone_demand_job
from taxilake.session import work_dir
from taxilake.sources.tables import read

WARN_HOURS, ERROR_HOURS = 24, 48
#: With this size, a quantile of a merged sketch is off by about 0.15% in rank.
SKETCH_SIZE = 4000
FARE_RANGES = [("2019-01-01", "2019-12-31"), ("2020-02-17", "2020-04-12"), ("2020-04-01", "2021-06-30"), ("2019-01-01", "2021-06-30")]


def previous_pickups(facts: DataFrame) -> DataFrame:
    """Each trip with the latest pickup before its own in the same zone.

    Of several trips picked up at that moment, the one with the smallest id
    counts. Within a day, a window finds it; the first pickups of a day take the
    last one of the zone's previous busy day. Trips are shuffled once, by zone and
    day; every step over trips works on that.
    """
    zone, at = "pickup_location_id", "pickup_datetime"
    trips = facts.select("trip_id", at, F.struct(zone, F.to_date(at).alias("day")).alias("place")).repartition("place")
    moment = trips.groupBy("place", at).agg(F.min("trip_id").alias("id"))
    last = moment.groupBy("place").agg(F.max(F.struct(F.col(at).alias("at"), "id")).alias("last"))
    carried = last.select(F.col("place").alias("on"), F.lag("last").over(
        Window.partitionBy(f"place.{zone}").orderBy("place.day")).alias("carried"))
    same_moment = Window.partitionBy("place", at)
    trips = trips.withColumn("moment", F.struct(F.col(at).alias("at"), F.min("trip_id").over(same_moment).alias("id")))
    before = Window.partitionBy("place").orderBy(F.timestamp_diff("MICROSECOND", F.to_timestamp_ntz(F.lit("1970-01-01")), F.col(at))) \
        .rangeBetween(Window.unboundedPreceding, -1)
    trips = trips.withColumn("earlier", F.max("moment").over(before))
    # Places compare as a whole, so trips without a zone find theirs too.
    found = trips.join(carried, F.col("place") == F.col("on"), "left").withColumn("previous", F.coalesce("earlier", "carried"))
    return found.select("trip_id", f"place.{zone}", at, F.col("previous.id").alias("previous_trip_id"), F.col("previous.at").alias("previous_pickup"),
                        (epoch_seconds(at) - epoch_seconds("previous.at")).alias("seconds_since_previous"))


def trips_under_way(facts: DataFrame) -> DataFrame:
    """Per pickup zone and date, the trips under way and the most at the same moment.

    A trip counts from its pickup until just before its dropoff, on every date
    that it touches. Starts add one and ends take one off, in the order of time.
    """
    trips = facts.where(F.col("dropoff_datetime") > F.col("pickup_datetime"))
    last_moment = F.col("dropoff_datetime") - F.expr("interval 1 microsecond")
    days = trips.select("pickup_location_id", "pickup_datetime", "dropoff_datetime", F.explode(
        F.sequence(F.to_date("pickup_datetime"), F.to_date(last_moment))).alias("trip_date"))
    midnight = F.col("trip_date").cast("timestamp_ntz")
    events = days.select("pickup_location_id", "trip_date", F.inline(F.array(
        F.struct(F.greatest("pickup_datetime", midnight).alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("dropoff_datetime").alias("at"), F.lit(-1).alias("change")))))
    events = events.where(F.to_date("at") == F.col("trip_date"))
    # The frame of an ordered window holds all events of the same moment.
    day = Window.partitionBy("pickup_location_id", "trip_date").orderBy("at")
    counted = events.withColumn("now", F.sum("change").over(day))
    peak = counted.groupBy("pickup_location_id", "trip_date").agg(
        F.count_if(F.col("change") > 0).alias("trips"), F.min(F.struct((-F.col("now")).alias("less"), "at")).alias("peak"))
    return peak.select("pickup_location_id", "trip_date", "trips", (-F.col("peak.less")).alias("peak_trips"), F.col("peak.at").alias("peak_at"))


def feed_outages(trips: DataFrame, warn_hours: int = WARN_HOURS, error_hours: int = ERROR_HOURS) -> DataFrame:
    """Stretches of more than ``warn_hours`` (24 at least) between two pickups of a vendor's feed.

    Such a gap lies between the last pickup of one day and the first of the next
    day that has any, so a feed shrinks to one row a day before it is ordered.
    """
    feed = ["service_type", "vendor_id"]
    daily = trips.groupBy(*feed, F.to_date("pickup_datetime").alias("day")).agg(
        F.min("pickup_datetime").alias("first"), F.max("pickup_datetime").alias("last"))
    gaps = daily.withColumn("last_pickup", F.lag("last").over(Window.partitionBy(*feed).orderBy("day"))).withColumn(
        "gap_hours", hours_between("last_pickup", "first"))
    return gaps.where(F.col("gap_hours") > warn_hours).select(
        *feed, "last_pickup", F.col("first").alias("next_pickup"), "gap_hours",
        F.when(F.col("gap_hours") > error_hours, "error").otherwise("warn").alias("status"))


def revenue_cube(facts: DataFrame) -> DataFrame:
    """Trips, revenue and tips for every subset of service, pickup borough, payment and month.

    The trips are added up once for each full combination; all levels come from those sums.
    """
    levels = ["service_type", "pickup_borough", "payment_type_description", "pickup_month"]
    finest = facts.groupBy(*levels[:3], month_start("pickup_datetime").alias("pickup_month")).agg(
        F.count("*").alias("trips"), F.sum("total_amount").alias("revenue"), F.sum("tip_amount").alias("tips"))
    names = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in levels])
    cube = finest.cube(*levels).agg(names.alias("names"), F.sum("trips").alias("trips"), F.sum("revenue").cast("decimal(28,3)").alias("revenue"),
                                    F.sum("tips").cast("decimal(28,3)").alias("tips"))
    return cube.select(F.when(F.col("names") == "", "total").otherwise(F.col("names")).alias("grouped_by"), *levels, "trips", "revenue", "tips")


def fare_summaries(facts: DataFrame) -> DataFrame:
    """One mergeable sketch of the fares per pickup date and service, with their exact number."""
    return facts.where(F.col("fare_amount").isNotNull()).groupBy(F.to_date("pickup_datetime").alias("pickup_date"), "service_type").agg(
        F.count("*").alias("trips"), F.kll_sketch_agg_double(F.col("fare_amount").cast("double"), SKETCH_SIZE).alias("sketch"))


def fare_quantiles(summaries: DataFrame, ranges: Sequence[tuple[str, str]],
                   quantiles: Sequence[float] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Fare quantiles for ranges of pickup dates (both ends included), from stored summaries alone.

    Columns range_start, range_end, service_type, trips and fare_p50 and so on. A
    range without fares of a service has no row for it.
    """
    dates = summaries.sparkSession.createDataFrame([tuple(map(dt.date.fromisoformat, r)) for r in ranges], "range_start date, range_end date")
    inside = summaries.join(F.broadcast(dates), F.col("pickup_date").between(F.col("range_start"), F.col("range_end")))
    merged = inside.groupBy("range_start", "range_end", "service_type").agg(
        F.sum("trips").alias("trips"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    return merged.select("range_start", "range_end", "service_type", "trips", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(float(q))).alias(f"fare_p{q * 100:g}") for q in quantiles])


def odd_fares(facts: DataFrame, spreads: float = 3.0) -> DataFrame:
    """Trips whose fare is more than ``spreads`` spreads from what distance and duration let expect.

    Standard-rate trips with plausible values are judged. Per service, the fare is
    fitted by least squares from means and covariances, which one pass collects.
    A service whose trips all lie on one line of distance and duration has no single fit and gives no rows.
    """
    judged = facts.where("rate_code_id = 1 and trip_distance > 0 and trip_distance < 100 and trip_duration_minutes > 0 and fare_amount > 0")
    x, z, y = (F.col(c).cast("double") for c in ["trip_distance", "trip_duration_minutes", "fare_amount"])
    sums = judged.groupBy("service_type").agg(
        F.avg(x).alias("mx"), F.avg(z).alias("mz"), F.avg(y).alias("my"), F.var_pop(x).alias("xx"), F.var_pop(z).alias("zz"),
        F.var_pop(y).alias("yy"), F.covar_pop(x, z).alias("xz"), F.covar_pop(x, y).alias("xy"), F.covar_pop(z, y).alias("zy"))
    sums = sums.withColumn("det", F.expr("xx * zz - xz * xz")).where("det > 1e-9 * xx * zz")
    fit = sums.withColumn("b", F.expr("(xy * zz - zy * xz) / det")).withColumn("c", F.expr("(zy * xx - xy * xz) / det")).select(
        F.col("service_type").alias("service"), F.expr("my - b * mx - c * mz").alias("a"), "b", "c",
        F.sqrt(F.greatest(F.expr("yy - b * xy - c * zy"), F.lit(0.0))).alias("spread"))
    told = judged.join(F.broadcast(fit), F.col("service_type") == F.col("service")).withColumn(
        "expected_fare", F.col("a") + F.col("b") * x + F.col("c") * z).withColumn("deviation", y - F.col("expected_fare"))
    return told.where(F.abs("deviation") > spreads * F.col("spread")).select(
        "trip_id", "service_type", "pickup_datetime", "trip_distance", "trip_duration_minutes", "fare_amount", "expected_fare", "deviation")


def reconcile_models(star_trips: DataFrame, windowed_trips: DataFrame) -> DataFrame:
    """Trips and revenue that the star and the windowed model have in common, per service and pickup month.

    Trips correspond if times, zones, fare and service are equal. Both models are
    stacked and looked at by these once, so no trip is paired with another.
    """
    key = ["pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id", "fare_amount", "service_type"]

    def side(trips, service, in_star):
        return trips.select(*key[:2], *[F.col(c).cast("bigint").alias(c) for c in key[2:4]], to_money("fare_amount").alias("fare_amount"),
                            F.initcap(service).alias("service_type"), to_money("total_amount").alias("total"), "vendor_id",
                            F.lit(in_star).alias("in_star"))
    both = side(star_trips, "service_type", True).unionByName(side(windowed_trips, "taxi_type", False))
    alike, in_star, total = Window.partitionBy(*key), F.col("in_star"), F.col("total")
    matched = F.max(in_star).over(alike) & ~F.min(in_star).over(alike)
    status = (F.when(F.col("matched"), "both").when(in_star, "star_only").when(F.col("vendor_id").isNull(), "no_vendor")
              .otherwise("windowed_only"))
    return both.withColumn("matched", matched).groupBy(
        "service_type", month_start("pickup_datetime").alias("pickup_month"), status.alias("status")).agg(
        F.count_if(in_star).alias("star_trips"), F.count_if(~in_star).alias("windowed_trips"),
        F.sum(F.when(in_star, total)).alias("star_revenue"), F.sum(F.when(~in_star, total)).alias("windowed_revenue"))


def forecast_demand(history: DataFrame, first: str, days: int, level_days: int = 28, week_days: int = 84) -> DataFrame:
    """Expected pickups per zone for ``days`` days from ``first`` on, from daily demand before it.

    A zone's level is its mean over the last ``level_days``. All zones together tell
    how busy each day of the week is, over the last ``week_days``.
    """
    start = F.lit(first).cast("date")
    before = history.where(F.col("pickup_date") < start)
    levels = before.where(F.col("pickup_date") >= F.date_sub(start, level_days)).groupBy("location_id", "zone").agg(
        F.avg("total_trips").alias("level"))
    weekday = F.weekday("pickup_date").alias("weekday")
    week = before.where(F.col("pickup_date") >= F.date_sub(start, week_days)).groupBy(weekday).agg(F.avg("total_trips").alias("mean"))
    # Seven rows.
    week = week.select("weekday", F.coalesce(F.try_divide("mean", F.avg("mean").over(Window.partitionBy())), F.lit(1.0)).alias("share"))
    ahead = levels.withColumn("pickup_date", F.explode(F.sequence(start, F.date_add(start, days - 1)))).withColumn("weekday", weekday)
    return ahead.join(week, "weekday", "left").select(
        "location_id", "zone", "pickup_date", (F.col("level") * F.coalesce("share", F.lit(1.0))).alias("forecast_trips"))


# ---------------------------------------------------------------------------
# Jobs over a data folder: each takes (spark, root).


def previous_pickup_same_zone(spark: SparkSession, root: str) -> DataFrame:
    """Previous pickup in the same zone of every trip of `root`."""
    return previous_pickups(star.trip_fact_table(spark, root))


def trips_under_way_job(spark: SparkSession, root: str) -> DataFrame:
    """Most trips under way at once per pickup zone and date of `root`."""
    return trips_under_way(star.facts_from_raw(*star.raw_inputs(spark, root)))


def feed_outages_job(spark: SparkSession, root: str) -> DataFrame:
    """Outages of more than 24 hours of the vendors' feeds of `root`."""
    return feed_outages(star.union_service_trips(spark, root))


def revenue_cube_job(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of `root`'s trips at every level."""
    return revenue_cube(star.facts_from_raw(*star.raw_inputs(spark, root)))


def fare_quantiles_by_range(spark: SparkSession, root: str) -> DataFrame:
    """Store daily fare summaries of `root` and answer four date ranges from them."""
    path = f"{work_dir(spark, 'fares')}/fare_summaries"
    overwrite(fare_summaries(star.facts_from_raw(*star.raw_inputs(spark, root))), path)
    return fare_quantiles(read_table(spark, path), FARE_RANGES)


def odd_fares_job(spark: SparkSession, root: str) -> DataFrame:
    """Trips of `root` whose fare does not fit their distance and duration."""
    return odd_fares(star.trip_fact_table(spark, root))


def reconcile_trip_models(spark: SparkSession, root: str) -> DataFrame:
    """Trips and revenue of `root` that the star and the windowed model share, and those that only one has."""
    raw = {"yellow": read(spark, root, "yellow_tripdata"), "green": read(spark, root, "green_tripdata")}
    landed = [windowed.align_to_landing(rows, service, windowed.LOAD_TIME) for service, rows in raw.items()]
    staged = windowed.stage_rows(landed[0].unionByName(landed[1]), read(spark, root, "payment_lookup"))
    return reconcile_models(star.clean_service_trips(spark, root), staged)


def forecast_zone_demand(spark: SparkSession, root: str) -> DataFrame:
    """Expected pickups per zone and day of June 2021, from the demand of `root` before it."""
    return forecast_demand(daily_zone_demand_job(spark, root), "2021-06-01", 30)
