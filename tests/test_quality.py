"""Every check on a passing and a failing input; the suite runner and row listing."""

import pytest
from pyspark.sql import functions as F

from taxilake.operators import quality as q
from taxilake.operators.contracts import SchemaContractError, contract_report, enforce
from taxilake.plans.checks import freshness, orphan_keys, values_outside
from taxilake.plans.star import FACT_SCHEMA

DATA = "k int, x double, s string"


def failures(spark, rows, check):
    df = spark.createDataFrame(rows, DATA)
    return q.run_checks(df, "t", [check]).first()["failures"]


@pytest.mark.parametrize("check,good,bad,count", [
    (lambda: q.not_null("s"), [(1, 1.0, "a")], [(1, 1.0, None), (2, 1.0, None)], 2),
    (lambda: q.positive("x"), [(1, 1.0, "a"), (2, None, "a")], [(1, 0.0, "a"), (2, -0.0, "a"), (3, -1.0, "a")], 3),
    (lambda: q.non_negative("x"), [(1, 0.0, "a"), (2, -0.0, "a"), (3, None, "a")], [(1, -0.5, "a")], 1),
    (lambda: q.unique("k"), [(1, 1.0, "a"), (None, 1.0, "a"), (None, 1.0, "a")],
     [(1, 1.0, "a"), (1, 2.0, "a"), (2, 1.0, "a"), (2, 1.0, "a")], 2),
    (lambda: q.unique_combination(["k", "s"]), [(1, 1.0, "a"), (1, 1.0, "b")],
     [(None, 1.0, None), (None, 2.0, None)], 1),
    (lambda: q.accepted_values("s", ["a", "b"]), [(1, 1.0, "a"), (2, 1.0, None)],
     [(1, 1.0, "c"), (2, 1.0, "c"), (3, 1.0, "d")], 2),
    (lambda: q.row_rule("small", F.col("x") < 1), [(1, 1.0, "a"), (2, None, "a")], [(1, 0.5, "a")], 1),
    (lambda: q.not_empty(), [(1, 1.0, "a")], [], 1),
])
def test_check_passes_and_fails(spark, check, good, bad, count):
    assert failures(spark, good, check()) == 0
    assert failures(spark, bad, check()) == count


def test_relationship_check(spark):
    parent = spark.createDataFrame([(1,), (2,)], "id int")
    assert failures(spark, [(1, 1.0, "a"), (None, 1.0, "a")], q.relationship("k", parent, "id")) == 0
    assert failures(spark, [(3, 1.0, "a"), (3, 1.0, "b"), (1, 1.0, "a")], q.relationship("k", parent, "id")) == 2


def test_suite_report_and_raise(spark):
    df = spark.createDataFrame([(1, -1.0, None), (1, 2.0, "a")], DATA)
    checks = [q.not_null("s"), q.non_negative("x"), q.unique("k"), q.not_empty()]
    report = {(r.check_name, r.column_name): (r.failures, r.status) for r in q.run_checks(df, "t", checks).collect()}
    assert report == {("not_null", "s"): (1, "fail"), ("non_negative", "x"): (1, "fail"),
                      ("unique", "k"): (1, "fail"), ("not_empty", None): (0, "pass")}
    with pytest.raises(q.DataCheckError):
        q.run_checks(df, "t", checks, raise_on_error=True)


def test_failing_rows_one_row_per_failure(spark):
    df = spark.createDataFrame([(1, -1.0, None), (2, 2.0, "a"), (3, None, None)], DATA)
    got = sorted(tuple(r) for r in q.failing_rows(df, [q.not_null("s"), q.non_negative("x")], ["k"]).collect())
    assert got == [(1, "non_negative", "x"), (1, "not_null", "s"), (3, "not_null", "s")]


def test_null_profile_counts_nulls_not_nan(spark):
    df = spark.createDataFrame([(1, float("nan"), None), (None, 1.0, "a")], DATA)
    got = {r.column_name: (r.null_count, r.status) for r in q.null_profile(df).collect()}
    assert got == {"k": (1, "fail"), "x": (0, "pass"), "s": (1, "fail")}


def test_values_outside_and_orphans(spark):
    df = spark.createDataFrame([(0,), (1,), (7,), (7,), (None,)], "payment_type int")
    assert sorted(tuple(r) for r in values_outside(df, "payment_type", [1, 2, 3, 4, 5]).collect()) == [(0, 1), (7, 2)]
    facts = spark.createDataFrame([(1, 266), (270, 2), (None, 1)], "pickup_location_id int, dropoff_location_id int")
    zones = spark.createDataFrame([(1,), (2,)], "location_id int")
    got = sorted(tuple(r) for r in orphan_keys(facts, ["pickup_location_id", "dropoff_location_id"], zones,
                                               "location_id").collect())
    assert got == [("dropoff_location_id", 266, 1), ("pickup_location_id", 270, 1)]


@pytest.mark.parametrize("newest,status", [("2021-07-01 13:00:00", "pass"), ("2021-07-01 11:00:00", "warn"),
                                           ("2021-06-30 11:00:00", "error"), ("2021-07-03 00:00:00", "pass")])
def test_freshness(spark, newest, status):
    df = spark.createDataFrame([(newest,)], "t string").select(F.col("t").cast("timestamp_ntz").alias("t"))
    assert freshness(df, "src", "t", "2021-07-02 12:00:00").first()["status"] == status


def test_freshness_of_empty_source_is_error(spark):
    df = spark.createDataFrame([], "t timestamp_ntz")
    row = freshness(df, "src", "t", "2021-07-02 12:00:00").first()
    assert row["newest_pickup"] is None and row["status"] == "error"


def test_schema_contract(spark):
    good = spark.createDataFrame([], FACT_SCHEMA)
    assert contract_report(spark, good, FACT_SCHEMA).count() == 0
    assert enforce(good, FACT_SCHEMA) is good
    bad = good.withColumn("trip_duration_minutes", F.col("trip_duration_minutes").cast("int")) \
        .drop("pickup_zone").withColumn("note", F.lit("x"))
    got = sorted(tuple(r) for r in contract_report(spark, bad, FACT_SCHEMA).collect())
    assert got == sorted([("trip_duration_minutes", "bigint", "int", "type"), ("pickup_zone", "string", None, "missing"),
                          ("note", None, "string", "extra")])
    with pytest.raises(SchemaContractError):
        enforce(bad, FACT_SCHEMA)


def test_scalar_check(spark):
    df = spark.createDataFrame([(1, 1.0, "a"), (2, 2.0, "b")], DATA)
    report = q.run_checks(df, "t", [q.scalar("row_count_is_2", F.count(F.lit(1)), 2),
                                     q.scalar("row_count_is_3", F.count(F.lit(1)), 3)])
    assert sorted((r.check_name, r.failures) for r in report.collect()) == [("row_count_is_2", 0), ("row_count_is_3", 1)]


def test_unique_tells_packed_ids_from_other_text(spark):
    df = spark.createDataFrame([("ab",), ("ab",), ("AB",), ("abc",), ("",), ("\u0001«",), (None,), (None,)], "id string")
    report = {r.check_name: r.failures for r in q.run_checks(df, "t", [q.unique("id"), q.not_null("id")]).collect()}
    assert report == {"unique": 1, "not_null": 2}


def test_stored_table_shuffles_its_ids_only_if_hashes_repeat(spark, scratch):
    checks = [q.unique("id"), q.not_null("id"), q.accepted_values("id", ["a", "b"]), q.not_empty()]
    for name, ids, repeated in [("single", ["a", "b", "c", None, None], 0), ("twice", ["a", "a", "c", "c", "b", None], 2),
                                ("none", [], 0)]:
        spark.createDataFrame([(i,) for i in ids], "id string").write.parquet(f"{scratch}/{name}")
        table = spark.read.parquet(f"{scratch}/{name}")
        report = q.run_checks(table, "t", checks, stored=True)
        assert sorted(report.collect()) == sorted(q.run_checks(table, "t", checks).collect())
        assert {r.check_name: r.failures for r in report.collect()}["unique"] == repeated
        assert ("__value" in report._jdf.queryExecution().toString()) == (repeated > 0)
