"""Every library job against an independent DuckDB statement of its result,
on the smallest sample and on the sample with NULLs, repeats and repeated keys."""

import pytest

from taxilake.plans import (analytics, analytics_sql, checks, history, star, star_sql, usage, usage_sql, warehouse, windowed,
                            windowed_sql)
from taxilake.streaming import late, staging
from tests.oracle import assert_same_rows, duck

JOBS = {
    "stage_yellow_trips": (star.stage_yellow_trips, star_sql.STAGED_YELLOW_SQL),
    "stage_green_trips": (star.stage_green_trips, star_sql.STAGED_GREEN_SQL),
    "stage_fhv_trips": (star.stage_fhv_trips, star_sql.STAGED_FHV_SQL),
    "union_services": (star.union_service_trips, star_sql.UNION_SERVICES_SQL),
    "clean_trips": (star.clean_service_trips, star_sql.CLEAN_TRIPS_SQL),
    "zone_dimension": (star.zone_dimension_table, star_sql.ZONE_DIMENSION_SQL),
    "trip_facts": (star.trip_fact_table, star_sql.TRIP_FACTS_SQL),
    "vendor_dimension": (star.vendor_dimension_table, star_sql.VENDOR_DIMENSION_SQL),
    "monthly_zone_revenue": (star.monthly_zone_revenue_mart, star_sql.MONTHLY_ZONE_REVENUE_SQL),
    "star_schema_build": (star.star_schema_build, star_sql.MONTHLY_ZONE_REVENUE_SQL),
    "clean_trip_checks": (star.clean_trip_checks, star_sql.CLEAN_TRIP_CHECKS_SQL),
    "grow_fact_table": (star.grow_fact_table, star_sql.GROWN_FACTS_SQL),
    "trip_quality_analysis": (analytics.trip_quality_analysis, analytics_sql.TRIP_QUALITY_SQL),
    "daily_zone_demand": (analytics.daily_zone_demand_job, analytics_sql.DAILY_ZONE_DEMAND_SQL),
    "dev_sample": (star.dev_sample_trips, star_sql.DEV_SAMPLE_SQL),
    "ingest_raw_trips": (windowed.ingest_raw_trips, windowed_sql.INGEST_RAW_TRIPS_SQL),
    "stage_trip_window": (windowed.stage_trip_window, windowed_sql.STAGE_TRIP_WINDOW_SQL),
    "daily_trip_report": (windowed.daily_trip_report, windowed_sql.DAILY_TRIP_REPORT_SQL),
    "top_payment_types": (windowed.top_payment_types_report, windowed_sql.TOP_PAYMENT_TYPES_SQL),
    "windowed_trip_run": (windowed.windowed_trip_run, windowed_sql.WINDOWED_TRIP_RUN_SQL),
    "backfill_trip_windows": (windowed.backfill_trip_windows, windowed_sql.BACKFILL_TRIP_WINDOWS_SQL),
    "failing_trip_rows": (windowed.failing_trip_rows, windowed_sql.FAILING_TRIP_ROWS_SQL),
    "window_checks": (windowed.window_checks, windowed_sql.WINDOW_CHECKS_REPORT_SQL),
    "merge_staged_months": (windowed.merge_staged_months, windowed_sql.MERGE_STAGED_MONTHS_SQL),
    "delete_insert": (windowed.delete_insert_green_february, windowed_sql.DELETE_INSERT_GREEN_FEBRUARY_SQL),
    "short_trip_count": (analytics.short_trip_count_job, analytics_sql.SHORT_TRIP_COUNT_SQL),
    "longest_trip": (analytics.longest_trip_job, analytics_sql.LONGEST_TRIP_SQL),
    "busiest_pickup_zone": (analytics.busiest_pickup_zone_job, analytics_sql.BUSIEST_PICKUP_ZONE_SQL),
    "largest_tip": (analytics.largest_tip_job, analytics_sql.LARGEST_TIP_SQL),
    "rows_by_file_pattern": (analytics.rows_by_file_pattern, analytics_sql.ROWS_BY_FILE_PATTERN_SQL),
    "table_row_counts": (analytics.table_row_counts, analytics_sql.TABLE_ROW_COUNTS_SQL),
    "zero_fare_count": (analytics.zero_fare_count_job, analytics_sql.ZERO_FARE_COUNT_SQL),
    "zone_revenue_ranking": (analytics.zone_revenue_ranking_job, analytics_sql.ZONE_REVENUE_RANKING_SQL),
    "monthly_trip_total": (analytics.monthly_trip_total_job, analytics_sql.MONTHLY_TRIP_TOTAL_SQL),
    "rows_per_source_file": (analytics.rows_per_source_file, analytics_sql.ROWS_PER_SOURCE_FILE_SQL),
    "borough_flows": (analytics.borough_flows_job, analytics_sql.BOROUGH_FLOWS_SQL),
    "fhv_monthly_base_trips": (analytics.fhv_monthly_base_trips, analytics_sql.FHV_MONTHLY_BASE_TRIPS_SQL),
    "refund_matching": (analytics.refund_matching_job, analytics_sql.REFUND_MATCHING_SQL),
    "dedup_report": (analytics.dedup_report_job, analytics_sql.DEDUP_REPORT_SQL),
    "payment_mix": (analytics.payment_mix_job, analytics_sql.PAYMENT_MIX_SQL),
    "airport_trips": (analytics.airport_trips_job, analytics_sql.AIRPORT_TRIPS_SQL),
    "external_trip_table": (warehouse.external_trip_table, analytics_sql.YELLOW_TRIPS_SQL),
    "native_trip_table": (warehouse.native_trip_table, analytics_sql.YELLOW_TRIPS_SQL),
    "partitioned_trip_table": (warehouse.partitioned_trip_table, analytics_sql.PARTITIONED_TRIP_TABLE_SQL),
    "vendors_in_range": (warehouse.vendors_in_range, analytics_sql.VENDORS_IN_RANGE_SQL),
    "distinct_pickup_locations": (warehouse.distinct_pickup_locations, analytics_sql.DISTINCT_PICKUP_LOCATIONS_SQL),
    "current_revenue_view": (warehouse.current_revenue_view, analytics_sql.CURRENT_REVENUE_VIEW_SQL),
    "load_after_high_water": (warehouse.load_after_high_water_job, analytics_sql.LOAD_AFTER_HIGH_WATER_SQL),
    "check_not_null": (checks.check_not_null, analytics_sql.CHECK_NOT_NULL_SQL),
    "check_unique": (checks.check_unique, analytics_sql.CHECK_UNIQUE_SQL),
    "check_unique_combination": (checks.check_unique_combination, analytics_sql.CHECK_UNIQUE_COMBINATION_SQL),
    "check_accepted_values": (checks.check_accepted_values, analytics_sql.CHECK_ACCEPTED_VALUES_SQL),
    "check_relationship": (checks.check_relationship, analytics_sql.CHECK_RELATIONSHIP_SQL),
    "check_positive": (checks.check_positive, analytics_sql.CHECK_POSITIVE_SQL),
    "check_non_negative": (checks.check_non_negative, analytics_sql.CHECK_NON_NEGATIVE_SQL),
    "check_not_empty": (checks.check_not_empty, analytics_sql.CHECK_NOT_EMPTY_SQL),
    "check_row_rule": (checks.check_row_rule, analytics_sql.CHECK_ROW_RULE_SQL),
    "source_freshness": (checks.source_freshness, analytics_sql.SOURCE_FRESHNESS_SQL),
    "trip_version_history": (history.trip_version_history, windowed_sql.TRIP_VERSION_HISTORY_SQL),
    "previous_pickup_same_zone": (usage.previous_pickup_same_zone, usage_sql.PREVIOUS_PICKUP_SQL),
    "trips_under_way": (usage.trips_under_way_job, usage_sql.TRIPS_UNDER_WAY_SQL),
    "feed_outages": (usage.feed_outages_job, usage_sql.FEED_OUTAGES_SQL),
    "revenue_cube": (usage.revenue_cube_job, usage_sql.REVENUE_CUBE_SQL),
    "odd_fares": (usage.odd_fares_job, usage_sql.ODD_FARES_SQL),
    "reconcile_trip_models": (usage.reconcile_trip_models, usage_sql.RECONCILE_TRIP_MODELS_SQL),
    "late_pickups_stream": (late.late_pickups_stream, windowed_sql.LATE_PICKUPS_SQL),
    "stream_stage_trips": (staging.stream_stage_trips, windowed_sql.STREAM_STAGE_TRIPS_SQL),
    "stream_daily_report": (staging.stream_daily_report, windowed_sql.STREAM_DAILY_REPORT_SQL),
}

CORE_ON_ODD = ["clean_trip_checks", "grow_fact_table", "trip_quality_analysis", "daily_zone_demand", "refund_matching", "dedup_report", "clean_trips", "trip_facts", "monthly_zone_revenue", "stage_trip_window", "windowed_trip_run",
               "backfill_trip_windows", "check_unique_combination", "check_relationship", "stream_stage_trips", "trip_version_history", "previous_pickup_same_zone",
               "trips_under_way", "feed_outages", "revenue_cube", "odd_fares", "reconcile_trip_models", "late_pickups_stream"]


@pytest.fixture(scope="module")
def small_db(sf0001):
    return duck(sf0001)


@pytest.fixture(scope="module")
def odd_db(odd):
    return duck(odd)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql_on_smallest_sample(spark, sf0001, small_db, name):
    job, sql = JOBS[name]
    assert_same_rows(job(spark, sf0001), small_db, sql)


@pytest.mark.parametrize("name", CORE_ON_ODD)
def test_job_matches_sql_on_odd_sample(spark, odd, odd_db, name):
    job, sql = JOBS[name]
    assert_same_rows(job(spark, odd), odd_db, sql)
