"""Semantic decisions of the pipelines on hand-made rows: tie-breaking,
zone-name grouping, payment labels, approximate counts and laws."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from taxilake.functions import to_money
from taxilake.operators.tables import read_table
from taxilake.plans import analytics, star, windowed
from taxilake.sources.tables import read

GREEN_SCHEMA = (
    "VendorID bigint, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
    "store_and_fwd_flag string, RatecodeID double, PULocationID bigint, DOLocationID bigint, "
    "passenger_count double, trip_distance double, fare_amount double, extra double, mta_tax double, "
    "tip_amount double, tolls_amount double, ehail_fee double, improvement_surcharge double, "
    "total_amount double, payment_type double, trip_type double, congestion_surcharge double, filename string")

T0 = dt.datetime(2020, 1, 5, 10, 0, 0)

# Trips below are made up for the tests.


def green_row(vendor=2, pickup=T0, dropoff=T0 + dt.timedelta(minutes=5), pu=1, do=2, fare=10.0, tip=1.0,
              payment=1.0):
    return (vendor, pickup, dropoff, "N", 1.0, pu, do, 1.0, 1.5, fare, 0.5, 0.5, tip, 0.0, None, 0.3,
            fare + tip + 1.3, payment, 1.0, 0.0, "green_tripdata_2020-01.csv")


def zones(spark):
    # Made-up zone lookup: ids 56 and 57 share a name.
    return spark.createDataFrame([(1, "B1", "Alpha", "Core"), (2, "B1", "Beta", "Core"), (56, "B2", "Twin", "Outer"),
                                  (57, "B2", "Twin", "Outer")], "locationid int, borough string, zone string, "
                                                                "service_zone string")


def payments(spark):
    return spark.createDataFrame([(0, "Not recorded"), (1, "Card"), (2, "Cash")], "payment_type int, description string")


def empty_yellow(spark):
    return spark.createDataFrame([], (
        "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "passenger_count double, trip_distance double, RatecodeID double, store_and_fwd_flag string, "
        "PULocationID bigint, DOLocationID bigint, payment_type double, fare_amount double, extra double, "
        "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, total_amount double, "
        "congestion_surcharge double, airport_fee double, filename string"))


def facts_of(spark, rows):
    green = spark.createDataFrame(rows, GREEN_SCHEMA)
    return star.facts_from_raw(green, empty_yellow(spark), payments(spark), zones(spark))


def test_dedup_keeps_earliest_dropoff_whatever_the_order(spark):
    rows = [green_row(dropoff=T0 + dt.timedelta(minutes=m), tip=t) for m, t in [(9, 1.0), (3, 5.0), (3, 2.0), (4, 0.0)]]
    survivors = set()
    for seed in range(4):
        random.Random(seed).shuffle(rows)
        got = facts_of(spark, rows).select("dropoff_datetime", "tip_amount").collect()
        assert len(got) == 1
        survivors.add(tuple(got[0]))
    assert survivors == {(T0 + dt.timedelta(minutes=3), __import__("decimal").Decimal("2.000"))}


def test_null_dropoff_loses_and_null_payment_is_coded_zero(spark):
    rows = [green_row(dropoff=None, payment=None), green_row(payment=None),
            green_row(payment=7.0, pickup=T0 + dt.timedelta(hours=2))]
    got = sorted((r.pickup_datetime, r.payment_type, r.payment_type_description, r.dropoff_datetime is None)
                 for r in facts_of(spark, rows).collect())
    assert [(g[1], g[2], g[3]) for g in got] == [(0, "Not recorded", False), (7, "Unknown", False)]


def test_zones_sharing_a_name_form_one_mart_row_but_two_zone_groups(spark):
    rows = [green_row(pu=56), green_row(pu=57, pickup=T0 + dt.timedelta(hours=1)),
            green_row(pu=999, pickup=T0 + dt.timedelta(hours=2))]
    mart = star.monthly_zone_revenue(facts_of(spark, rows))
    assert sorted((r.pickup_zone, r.total_monthly_trips) for r in mart.collect()) == [("Twin", 2), ("Unknown Zone", 1)]
    green = spark.createDataFrame(rows + [green_row(pu=57, pickup=T0 + dt.timedelta(hours=3))], GREEN_SCHEMA)
    top = analytics.busiest_pickup_zone(green, zones(spark)).first()
    assert (top.trip_count, top.zone, top.pickup_location_id) == (2, "Twin", 57)


def test_approximate_distinct_locations_within_five_percent(spark, sf001):
    from taxilake.sources.tables import read
    yellow = read(spark, sf001, "yellow_tripdata")
    approx = analytics.approx_distinct_locations(yellow, "yellow", "tpep_pickup_datetime")
    exact = yellow.groupBy(F.trunc(F.to_date("tpep_pickup_datetime"), "month").alias("pickup_month")) \
        .agg(F.count_distinct("PULocationID").alias("exact"))
    rows = approx.join(exact, "pickup_month").collect()
    assert rows and all(abs(r.approx_locations - r.exact) <= 0.05 * r.exact for r in rows)


def test_backfill_by_month_equals_one_wide_window(spark, sf001):
    from taxilake.sources.tables import read
    landed, names = read(spark, sf001, "trip_extracts"), read(spark, sf001, "payment_lookup")
    wide = windowed.stage_rows(landed, names, "2020-01-01 00:00:00", "2020-04-01 00:00:00")
    parts = None
    for lo, hi in windowed.month_windows("2020-01-01", "2020-04-01"):
        part = windowed.stage_rows(landed, names, lo, hi)
        parts = part if parts is None else parts.unionByName(part)
    assert sorted(map(tuple, wide.collect()), key=str) == sorted(map(tuple, parts.collect()), key=str)


def test_window_rerun_leaves_tables_unchanged(spark, sf001, scratch):
    from taxilake.operators.tables import read_table
    from taxilake.sources.tables import read
    landed, names = read(spark, sf001, "trip_extracts"), read(spark, sf001, "payment_lookup")
    paths = windowed.run_window(landed, names, "2020-02-01 00:00:00", "2020-03-01 00:00:00", scratch)

    def snapshot():
        staged = read_table(spark, paths["staged_trips"], windowed.STAGED_BY_MONTH).collect()
        report = read_table(spark, paths["daily_report"], windowed.REPORT_BY_MONTH).collect()
        return sorted(map(tuple, staged), key=str), sorted(map(tuple, report), key=str)
    first = snapshot()
    windowed.run_window(landed, names, "2020-02-01 00:00:00", "2020-03-01 00:00:00", scratch)
    assert snapshot() == first


def test_months_touched_and_windows():
    from taxilake.functions import months_touched
    assert months_touched("2020-01-15", "2020-02-10") == ["2020-01", "2020-02"]
    assert months_touched("2020-12-31", "2021-01-01") == ["2020-12", "2021-01"]
    assert windowed.month_windows("2020-01-01", "2020-03-01") == [
        ("2020-01-01 00:00:00", "2020-02-01 00:00:00"), ("2020-02-01 00:00:00", "2020-03-01 00:00:00")]


def test_monthly_fact_loads_match_a_brute_force_replay(spark, sf0001):
    from taxilake.functions import months_touched
    from taxilake.plans import warehouse
    from taxilake.plans.windowed import files_of_months
    green, yellow, payments, zones_df = star.raw_inputs(spark, sf0001)
    table, mark, losses = {}, None, {}
    for month in months_touched("2019-01-01", "2021-06-30"):
        batch = star.facts_from_raw(green.where(files_of_months("green", [month])),
                                    yellow.where(files_of_months("yellow", [month])), payments, zones_df).collect()
        loaded = [row for row in batch if mark is None or row.pickup_datetime > mark]
        if batch:
            losses[month] = (mark, len(batch), len(loaded), len(batch) - len(loaded))
        for row in loaded:
            table[row.trip_id] = tuple(row)
        if table:
            mark = max(r[10] for r in table.values())
    got = sorted(map(tuple, warehouse.monthly_fact_loads(spark, sf0001).collect()), key=str)
    assert got == sorted(table.values(), key=str)
    report = {r.file_month: (r.high_water_mark, r.batch_rows, r.loaded_rows, r.lost_rows)
              for r in star.high_water_losses_report(spark, sf0001).collect()}
    assert report == losses


def test_star_rerun_changes_no_table(spark, sf0001, scratch):
    from taxilake.operators.tables import read_table
    inputs = star.raw_inputs(spark, sf0001)
    paths = star.build_star(*inputs, out_dir=scratch)

    def snapshot():
        return {name: sorted(map(tuple, read_table(spark, p).collect()), key=str)
                for name, p in paths.items() if name != "star_checks"}
    first = snapshot()
    star.build_star(*inputs, out_dir=scratch)
    assert snapshot() == first


def test_backfill_in_any_order_with_reruns_equals_one_wide_run(spark, sf0001, scratch):
    from taxilake.operators.tables import read_table
    from taxilake.sources.tables import read
    landed, names = read(spark, sf0001, "trip_extracts"), read(spark, sf0001, "payment_lookup")
    months = windowed.month_windows("2020-01-01", "2020-04-01")
    for lo, hi in [months[2], months[0], months[1], months[0]]:
        paths = windowed.run_window(landed, names, lo, hi, scratch)
    got = sorted(map(tuple, read_table(spark, paths["staged_trips"], windowed.STAGED_BY_MONTH)
                     .select(*windowed.STAGED_COLUMNS).collect()), key=str)
    wide = windowed.stage_rows(landed, names, "2020-01-01 00:00:00", "2020-04-01 00:00:00")
    assert got == sorted(map(tuple, wide.where(F.col("trip_id").isNotNull()).collect()), key=str)
    report = sorted(map(tuple, read_table(spark, paths["daily_report"], windowed.REPORT_BY_MONTH)
                        .select(*windowed.REPORT_COLUMNS).collect()), key=str)
    assert report == sorted(map(tuple, windowed.daily_report(wide).collect()), key=str)


def test_rerun_audit_reports_no_change(spark, sf0001):
    rows = {r.table_name: r for r in star.star_rerun_audit(spark, sf0001).collect()}
    assert set(rows) == {"zone_dimension", "clean_trips", "trip_facts", "vendor_dimension", "monthly_zone_revenue"}
    assert all(not r.changed and r.rows_before == r.rows_after and r.rows_before > 0 for r in rows.values())


def test_fingerprint_sees_a_changed_value(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "k int, v string")
    b = spark.createDataFrame([(2, "y"), (1, "x")], "k int, v string")
    c = spark.createDataFrame([(1, "x"), (2, "z")], "k int, v string")
    assert star.table_fingerprint(a) == star.table_fingerprint(b) != star.table_fingerprint(c)


def test_part_day_window_keeps_the_daily_report_whole(spark, sf001, scratch):
    landed, names = read(spark, sf001, "trip_extracts"), read(spark, sf001, "payment_lookup")
    first = windowed.run_window(landed, names, "2020-01-01 00:00:00", "2020-02-01 00:00:00", scratch)

    def state():
        tables = [read_table(spark, first["daily_report"], windowed.REPORT_BY_MONTH).select(*windowed.REPORT_COLUMNS),
                  read_table(spark, first["quarantine"], windowed.STAGED_BY_MONTH).select(*windowed.STAGED_COLUMNS)]
        return [sorted(str([round(v, 6) if isinstance(v, float) else v for v in row]) for row in t.collect()) for t in tables]

    before = state()
    windowed.run_window(landed, names, "2020-01-10 12:00:00", "2020-01-20 12:00:00", scratch)
    assert state() == before


@pytest.mark.parametrize("value", [float("nan"), float("inf")])
def test_strict_money_refuses_what_is_no_amount(spark, value):
    with pytest.raises(Exception, match="no amount"):
        spark.createDataFrame([(value,)], "x double").select(to_money("x")).collect()
