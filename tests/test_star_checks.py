"""The star model's checks on rows with planted faults, and fact loads that bring further columns."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from taxilake.operators.contracts import SchemaContractError
from taxilake.operators.tables import read_table
from taxilake.plans import analytics, star
from taxilake.sources.tables import read

NOON = dt.datetime(2020, 1, 1, 12)


def test_planted_faults_are_counted(spark):
    """The rows are made up for the test."""
    trip = "trip_id string, vendor_id int, service_type string, pickup_datetime timestamp_ntz, total_amount double"
    clean = spark.createDataFrame([("a", 1, "Green", NOON, 1.0), ("a", None, "Green", NOON, 1.0), ("b", 1, "green", None, None),
                                   (None, 2, "Yellow", NOON, 1.0)], trip)
    facts = spark.createDataFrame([("a", 1, "Green", NOON, 1.0, 1, 9), ("b", 1, "Yellow", NOON, 1.0, 8, 9)],
                                  trip + ", pickup_location_id int, dropoff_location_id int")
    staged = spark.createDataFrame([(1, NOON), (1, None)], "vendor_id int, pickup_datetime timestamp_ntz")
    payments = spark.createDataFrame([(1,), (1,), (None,)], "payment_type int")
    zones = spark.createDataFrame([(1,), (2,)], "location_id int")
    vendors = spark.createDataFrame([(1,), (2,)], "vendor_id int")
    mart = spark.createDataFrame([("x", NOON.date(), "Green", 1.0, 1)] * 2,
                                 "pickup_zone string, revenue_month date, service_type string, "
                                 "revenue_monthly_total_amount double, total_monthly_trips long")
    report = star.star_checks_suite(payments, staged, staged, clean, zones, facts, vendors, mart).collect()
    assert len(report) == 33
    failing = {(r.table_name, r.check_name, r.column_name): r.failures for r in report if r.status == "fail"}
    assert failing == {
        ("payment_types", "not_null", "payment_type"): 1, ("payment_types", "unique", "payment_type"): 1,
        ("stg_green_tripdata", "not_null", "pickup_datetime"): 1, ("stg_yellow_tripdata", "not_null", "pickup_datetime"): 1,
        ("int_trips", "unique", "trip_id"): 1, ("int_trips", "not_null", "trip_id"): 1,
        ("int_trips", "not_null", "vendor_id"): 1, ("int_trips", "not_null", "pickup_datetime"): 1,
        ("int_trips", "not_null", "total_amount"): 1, ("int_trips", "accepted_values", "service_type"): 1,
        ("fct_trips", "relationships", "pickup_location_id"): 1, ("fct_trips", "relationships", "dropoff_location_id"): 2,
        ("fct_monthly_zone_revenue", "unique_combination", "pickup_zone,revenue_month,service_type"): 1}


def test_fact_load_accepts_declared_further_columns_only(spark, sf0001, scratch):
    facts = star.facts_from_raw(*star.raw_inputs(spark, sf0001)).where("pickup_datetime < timestamp_ntz'2019-03-01'")
    path, february = f"{scratch}/facts", F.lit("2019-02-01").cast("timestamp_ntz")
    star.load_fact_table(facts.where(F.col("pickup_datetime") < february), path)
    later = facts.where(F.col("pickup_datetime") >= february).withColumn("source", F.lit("new"))
    with pytest.raises(SchemaContractError):
        star.load_fact_table(later, path)
    star.load_fact_table(later, path, StructType([*star.FACT_SCHEMA.fields, StructField("source", StringType())]))
    table = read_table(spark, path, star.PICKUP_MONTH, merge_schema=True)
    assert table.count() == facts.count()
    assert table.where("source = 'new'").count() == later.count() > 0


def test_preview_shows_ten_trips_of_the_table(spark, sf0001):
    shown = analytics.preview_trips(spark, sf0001)
    assert shown.count() == 10
    assert shown.exceptAll(read(spark, sf0001, "yellow_tripdata")).count() == 0
