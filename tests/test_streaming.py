"""The staging stream: batch boundaries do not matter and a restart resumes."""

import os

from pyspark.sql import functions as F

from taxilake.plans import windowed
from taxilake.sources.tables import read
from taxilake.streaming import late, staging


def land_in_batches(spark, root, folder, groups):
    """Write the landing rows as one file per group of load times, oldest first."""
    landed = read(spark, root, "trip_extracts")
    times = sorted(r[0] for r in landed.select("extracted_at").distinct().collect())
    chunks = [times[i::groups] for i in range(groups)]
    order = sorted(chunks, key=lambda c: min(c))
    for i, chunk in enumerate(order):
        landed.where(F.col("extracted_at").isin(chunk)).coalesce(1).write.parquet(f"{folder}/tmp{i}")
        part = [f for f in os.listdir(f"{folder}/tmp{i}") if f.endswith(".parquet")][0]
        os.rename(f"{folder}/tmp{i}/{part}", f"{folder}/in/batch{i:03d}.parquet")
    return landed


def expected_rows(spark, root):
    staged = windowed.stage_rows(read(spark, root, "trip_extracts"), read(spark, root, "payment_lookup"))
    return sorted(map(tuple, staged.where(F.col("trip_id").isNotNull()).collect()), key=str)


def test_stream_result_does_not_depend_on_batches(spark, sf0001, scratch):
    os.makedirs(f"{scratch}/in")
    land_in_batches(spark, sf0001, scratch, 3)
    query, paths = staging.start_staging_stream(spark, f"{scratch}/in", read(spark, sf0001, "payment_lookup"),
                                                f"{scratch}/out", max_files_per_trigger=1)
    query.awaitTermination()
    got = sorted(map(tuple, staging.staged_trips(spark, paths).collect()), key=str)
    assert got == expected_rows(spark, sf0001)
    report = sorted(map(tuple, staging.report(spark, paths).collect()), key=str)
    want = sorted(map(tuple, windowed.daily_report(staging.staged_trips(spark, paths)).collect()), key=str)
    assert report == want


def test_stream_restart_resumes_from_checkpoint(spark, sf0001, scratch):
    os.makedirs(f"{scratch}/in")
    land_in_batches(spark, sf0001, scratch, 4)
    names = read(spark, sf0001, "payment_lookup")
    files_now = sorted(os.listdir(f"{scratch}/in"))
    # First run sees only half of the files; the rest arrive before the restart.
    hidden = files_now[2:]
    for f in hidden:
        os.rename(f"{scratch}/in/{f}", f"{scratch}/{f}")
    q1, paths = staging.start_staging_stream(spark, f"{scratch}/in", names, f"{scratch}/out", max_files_per_trigger=1)
    q1.awaitTermination()
    for f in hidden:
        os.rename(f"{scratch}/{f}", f"{scratch}/in/{f}")
    q2, _ = staging.start_staging_stream(spark, f"{scratch}/in", names, f"{scratch}/out", max_files_per_trigger=1)
    q2.awaitTermination()
    got = sorted(map(tuple, staging.staged_trips(spark, paths).collect()), key=str)
    assert got == expected_rows(spark, sf0001)


def test_stream_quarantines_rows_without_trip_id(spark, sf0001, scratch):
    os.makedirs(f"{scratch}/in")
    land_in_batches(spark, sf0001, scratch, 2)
    query, paths = staging.start_staging_stream(spark, f"{scratch}/in", read(spark, sf0001, "payment_lookup"),
                                                f"{scratch}/out", max_files_per_trigger=1)
    query.awaitTermination()
    quarantined = spark.read.parquet(paths["quarantine"])
    assert quarantined.where(F.col("trip_id").isNotNull()).count() == 0
    staged = windowed.stage_rows(read(spark, sf0001, "trip_extracts"), read(spark, sf0001, "payment_lookup"),
                                 dedup=False)
    def keys(df):
        return {tuple(r) for r in df.select(*windowed.DEDUP_KEY).distinct().collect()}
    assert keys(quarantined) == keys(staged.where(F.col("trip_id").isNull()))


def test_late_trips_are_listed_once_over_restarts(spark, sf0001, scratch):
    os.makedirs(f"{scratch}/in")
    landed = land_in_batches(spark, sf0001, scratch, 3)
    last = sorted(os.listdir(f"{scratch}/in"))[-1]
    os.rename(f"{scratch}/in/{last}", f"{scratch}/{last}")
    for _ in range(2):
        query, paths = late.start_landing_stream(spark, f"{scratch}/in", f"{scratch}/out", max_files_per_trigger=1)
        query.awaitTermination()
        if not os.path.exists(f"{scratch}/in/{last}"):
            os.rename(f"{scratch}/{last}", f"{scratch}/in/{last}")
    first = late.landings(landed).groupBy(*late.TRIP, "pickup_month").agg(F.min("landed_at").alias("landed_at"))
    want = sorted(map(str, first.where(late.is_late()).select(*late.TRIP, "landed_at").collect()))
    stored = spark.read.parquet(paths["late_trips"]).select(*late.TRIP, "landed_at")
    assert want and sorted(map(str, stored.collect())) == want
    assert late.landing_report(spark, paths).agg(F.sum("on_time_trips") + F.sum("late_trips")).first()[0] == first.count()
