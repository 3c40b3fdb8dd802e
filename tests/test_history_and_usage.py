"""Histories built in batches, and jobs whose results are estimates."""

import datetime as dt

from pyspark.sql import functions as F

from taxilake.operators.tables import read_table
from taxilake.plans import history, star, usage
from taxilake.plans.analytics import daily_zone_demand_job
from taxilake.plans.windowed import STAGED_BY_MONTH, STAGED_COLUMNS, stage_rows
from taxilake.sources.tables import read
from tests.oracle import rows_of_spark


def test_batches_in_order_give_the_same_history(spark, odd, scratch):
    landed, names = read(spark, odd, "trip_extracts"), read(spark, odd, "payment_lookup")
    whole = history.trip_version_history(spark, odd)
    times = sorted(r[0] for r in landed.select("extracted_at").distinct().collect())
    path, bounds = f"{scratch}/history", [times[0], times[len(times) // 3], times[2 * len(times) // 3], None]
    for first, after in zip(bounds, bounds[1:]):
        batch = landed.where(F.col("extracted_at") >= F.lit(str(first)).cast("timestamp_ntz"))
        batch = batch if after is None else batch.where(F.col("extracted_at") < F.lit(str(after)).cast("timestamp_ntz"))
        history.load_versions(batch, names, path)
        # A batch that is loaded again changes nothing.
        history.load_versions(batch, names, path)
    stored = read_table(spark, path, STAGED_BY_MONTH).select(*history.HISTORY_COLUMNS)
    assert rows_of_spark(stored) == rows_of_spark(whole) and stored.where("version > 1").count() > 0
    now = rows_of_spark(stored.where("valid_to is null").select(*STAGED_COLUMNS))
    assert rows_of_spark(history.trips_as_of(stored, times[-1])) == now
    assert now == rows_of_spark(stage_rows(landed, names).where("trip_id is not null"))


def test_fare_quantiles_are_close_in_rank(spark, sf001):
    facts = star.trip_fact_table(spark, sf001).select("pickup_datetime", "service_type", "fare_amount").toPandas().dropna()
    found = usage.fare_quantiles_by_range(spark, sf001).collect()
    assert len(found) == 8
    for row in found:
        day = facts.pickup_datetime.dt.date
        fares = facts.fare_amount[(day >= row.range_start) & (day <= row.range_end) & (facts.service_type == row.service_type)].astype(float)
        assert row.trips == len(fares)
        for share, value in [(0.5, row.fare_p50), (0.9, row.fare_p90), (0.99, row.fare_p99)]:
            assert (fares < value).mean() <= share + 0.005 and (fares <= value).mean() >= share - 0.005


def test_forecast_is_no_worse_than_recent_means(spark, sf001):
    demand = daily_zone_demand_job(spark, sf001).select("location_id", "pickup_date", "total_trips").toPandas()
    found = usage.forecast_zone_demand(spark, sf001).toPandas()
    assert len(found) == 265 * 30 and found.forecast_trips.ge(0).all()
    june, may = dt.date(2021, 6, 1), demand[(demand.pickup_date >= dt.date(2021, 5, 4)) & (demand.pickup_date < dt.date(2021, 6, 1))]
    real = demand[demand.pickup_date >= june].merge(found, on=["location_id", "pickup_date"])
    plain = real.location_id.map(may.groupby("location_id").total_trips.mean())

    def error(forecast):
        return ((real.total_trips - forecast) ** 2).mean() ** 0.5
    assert len(real) == len(found) and error(real.forecast_trips) <= 1.05 * error(plain)


def test_trips_are_shuffled_once_for_deduplication_and_storage(spark):
    types = {f.name: f.dataType for f in star.FACT_SCHEMA.fields}
    trips = spark.range(2).select(*[F.col("id").cast("string").cast(types[c]).alias(c) for c in star.UNION_COLUMNS])
    payments = spark.createDataFrame([(0, "Unknown")], "payment_type int, description string")
    plan = star.clean_trips(trips, payments)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange rangepartitioning(pickup_datetime") == 1
    assert "Exchange hashpartitioning(vendor_id" not in plan


def test_previous_pickups_shuffle_trips_by_zone_and_day_only(spark):
    facts = spark.createDataFrame([("a", None, "2020-01-01 10:00:00"), ("b", None, "2020-01-03 09:00:00"), ("c", 7, "2020-01-03 09:30:00"),
                                   ("d", 7, "2020-01-03 09:30:00"), ("e", 7, "2020-01-03 09:31:00")],
                                  "trip_id string, pickup_location_id int, at string").select(
        "trip_id", "pickup_location_id", F.col("at").cast("timestamp_ntz").alias("pickup_datetime"))
    found = usage.previous_pickups(facts)
    assert {r.trip_id: (r.previous_trip_id, r.seconds_since_previous) for r in found.collect()} == {
        "a": (None, None), "b": ("a", 47 * 3600), "c": (None, None), "d": (None, None), "e": ("c", 60)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression [place") == 2
