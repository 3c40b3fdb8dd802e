"""A re-published file against building all tables afresh."""

import os

import pytest
from pyspark.sql import functions as F

from taxilake.plans import restatement, star
from taxilake.operators.tables import read_table
from tests.oracle import rows_of_spark

FILE = "yellow_tripdata_2020-03.csv"


@pytest.fixture(scope="module")
def inputs(spark, odd):
    return star.raw_inputs(spark, odd)


def stored_files(path):
    return {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def mart(spark, paths):
    return rows_of_spark(read_table(spark, paths["monthly_zone_revenue"], restatement.MART_BY_MONTH))


def test_restated_file_equals_a_fresh_build(spark, inputs, scratch):
    green, yellow, payments, zones = inputs
    paths = restatement.build_tables(green, yellow, payments, zones, scratch)
    before, files = mart(spark, paths), {name: stored_files(paths[name]) for name in ["trip_facts", "monthly_zone_revenue"]}
    original = yellow.where(F.col("filename") == FILE)
    # Corrections made up for the test: some trips vanish, the others get another tip.
    corrected = original.where("trip_distance <> 0").withColumn("tip_amount", F.col("tip_amount") + 1)
    fresh = yellow.where(F.col("filename") != FILE).unionByName(corrected)
    want_facts = star.facts_from_raw(green, fresh, payments, zones)
    for _ in range(2):
        months = restatement.restate_file(spark, paths, "yellow", FILE, corrected, payments, zones)
        assert mart(spark, paths) == rows_of_spark(star.monthly_zone_revenue(want_facts)) != before
        assert rows_of_spark(star.read_fact_table(spark, paths["trip_facts"])) == rows_of_spark(want_facts)
    assert "2020-03" in months
    for name, column in [("trip_facts", "pickup_month"), ("monthly_zone_revenue", "stored_month")]:
        kept = {file for file in files[name] if not any(f"{column}={month}/" in file for month in months)}
        assert kept and kept <= stored_files(paths[name])
    restatement.restate_file(spark, paths, "yellow", FILE, original, payments, zones)
    assert mart(spark, paths) == before


def test_file_without_rows_leaves_no_trips(spark, inputs, scratch):
    green, yellow, payments, zones = inputs
    paths = restatement.build_tables(green, yellow, payments, zones, scratch)
    restatement.restate_file(spark, paths, "yellow", FILE, yellow.limit(0), payments, zones)
    want = star.facts_from_raw(green, yellow.where(F.col("filename") != FILE), payments, zones)
    assert rows_of_spark(star.read_fact_table(spark, paths["trip_facts"])) == rows_of_spark(want)
    assert read_table(spark, paths["yellow"], restatement.RAW_BY_MONTH).where(F.col("filename") == FILE).count() == 0
