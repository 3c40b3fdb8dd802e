"""Physical plans: pruning, pushdown, broadcasts and no Python in the hot path."""

import pytest

from taxilake.plans import analytics, checks, star, warehouse, windowed
from taxilake.sources.tables import read


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


JOBS = [star.clean_service_trips, star.stage_yellow_trips, windowed.stage_trip_window, windowed.daily_trip_report,
        analytics.busiest_pickup_zone_job, analytics.rows_per_source_file, checks.check_relationship,
        checks.check_non_negative]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plans(spark, sf0001, capsys, job):
    text = plan_of(job(spark, sf0001), capsys)
    for marker in ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]:
        assert marker not in text


def test_lookups_are_broadcast_and_facts_shuffle_once(spark, sf0001, capsys):
    facts = star.facts_from_raw(*star.raw_inputs(spark, sf0001))
    tree = plan_of(facts, capsys).split("\n\n")[0]
    assert tree.count("BroadcastHashJoin") == 3
    assert tree.count("BroadcastExchange") == 3
    assert tree.count("Exchange") - tree.count("BroadcastExchange") == 1
    assert "WindowGroupLimit" in tree


def test_window_filter_reaches_the_scan(spark, sf0001, capsys):
    text = plan_of(windowed.stage_rows(read(spark, sf0001, "trip_extracts"), read(spark, sf0001, "payment_lookup"),
                                        *windowed.WINDOW), capsys)
    pushed = [ln for ln in text.splitlines() if ln.startswith("PushedFilters") and "pickup_datetime" in ln]
    assert pushed and "Or(" in pushed[0]
    assert "GreaterThanOrEqual(tpep_pickup_datetime" in pushed[0]
    assert "LessThan(lpep_pickup_datetime" in pushed[0]


def test_distinct_count_reads_one_column(spark, sf0001, capsys):
    ext = warehouse.external_trip_table(spark, sf0001)
    text = plan_of(ext.select("PULocationID").distinct(), capsys)
    assert "ReadSchema: struct<PULocationID:bigint>" in text


def test_date_range_read_prunes_partitions(spark, sf0001, scratch, capsys):
    path = f"{scratch}/by_date"
    warehouse.write_by_date(read(spark, sf0001, "yellow_tripdata"), path, "tpep_dropoff_datetime", "dropoff_date",
                            ["VendorID"])
    rows = warehouse.read_date_range(spark, path, "tpep_dropoff_datetime", "dropoff_date", "2020-03-01", "2020-03-15")
    text = plan_of(rows.select("VendorID").distinct(), capsys)
    line = [ln for ln in text.splitlines() if ln.startswith("PartitionFilters")][0]
    assert "dropoff_date" in line and "2020-03-01" in line and "2020-03-15" in line
    read_files = {r[0] for r in rows.select("_metadata.file_path").distinct().collect()}
    assert read_files and all("dropoff_date=2020-03-" in f for f in read_files)


def test_top_one_is_not_a_full_sort(spark, sf0001, capsys):
    text = plan_of(analytics.longest_trip_job(spark, sf0001), capsys)
    assert "TakeOrderedAndProject" in text


def test_external_table_sees_files_landed_later(spark, scratch):
    spark.createDataFrame([(1,)], "PULocationID bigint").write.parquet(f"{scratch}/landing/a")
    first = warehouse.external_table(spark, "landing_external_test", f"{scratch}/landing/a")
    assert first.count() == 1
    spark.createDataFrame([(2,), (3,)], "PULocationID bigint").write.mode("append").parquet(f"{scratch}/landing/a")
    assert warehouse.read_external(spark, "landing_external_test").count() == 3


def test_date_partitions_are_vendor_ordered(spark, sf0001, scratch):
    import os
    path = f"{scratch}/by_date"
    warehouse.write_by_date(read(spark, sf0001, "yellow_tripdata"), path, "tpep_dropoff_datetime", "dropoff_date",
                            ["VendorID"])
    folders = [d for d in os.listdir(path) if d.startswith("dropoff_date=")]
    assert len(folders) == read(spark, sf0001, "yellow_tripdata").selectExpr(
        "count(distinct to_date(tpep_dropoff_datetime))").first()[0]
    for folder in folders[:50]:
        files = sorted(f for f in os.listdir(f"{path}/{folder}") if f.endswith(".parquet"))
        vendors = []
        for f in files:
            vendors += [r[0] for r in spark.read.parquet(f"{path}/{folder}/{f}").select("VendorID").collect()]
        keyed = [(v is not None, v or 0) for v in vendors]
        assert keyed == sorted(keyed)


def test_mart_aggregates_partially_before_the_shuffle(spark, sf0001, capsys):
    tree = plan_of(star.monthly_zone_revenue_mart(spark, sf0001), capsys).split("\n\n")[0]
    lines = tree.splitlines()
    aggs = [i for i, ln in enumerate(lines) if "HashAggregate" in ln]
    exchanges = [i for i, ln in enumerate(lines) if "Exchange hashpartitioning" in ln or ln.strip().startswith("+- Exchange")]
    assert len(aggs) >= 2 and exchanges and aggs[0] < exchanges[0] < aggs[-1]


@pytest.mark.parametrize("job, day", [(analytics.zone_revenue_ranking_job, "2020-01-01"),
                                      (analytics.monthly_trip_total_job, "2019-10-01")], ids=["ranking", "total"])
def test_mart_questions_scan_their_months_only(spark, sf0001, capsys, job, day):
    text = plan_of(job(spark, sf0001), capsys)
    assert any(f"GreaterThanOrEqual(lpep_pickup_datetime,{day}" in ln for ln in text.splitlines()
               if ln.startswith("PushedFilters"))


def test_vendors_are_listed_without_deduplication(spark, sf0001, capsys):
    assert "Window" not in plan_of(star.vendor_dimension_table(spark, sf0001), capsys)


def test_id_and_label_are_added_after_deduplication(spark, sf0001):
    plan = star.clean_service_trips(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("Window [", 1)
    assert "md5" in above and "Join LeftOuter" in above
    assert "md5" not in below and "Join" not in below
