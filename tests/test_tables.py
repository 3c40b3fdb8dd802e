"""Table loads on small hand-made batches: merge, delete-insert, interval
replacement, high-water loads and schema evolution."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from taxilake.functions import month_text
from taxilake.operators import tables
from taxilake.operators.tables import (BatchKeyError, Partitioning, SchemaConflict, append, append_evolving,
                                       delete_insert, high_water_mark, load_after_high_water, merge,
                                       merge_keep_best, overwrite, read_table, replace_interval, table_exists)

BY_MONTH = Partitioning("m", lambda: month_text("ts"), "ts", month_text)
SCHEMA = "id string, ts timestamp_ntz, v int"


def rows(spark, data):
    return spark.createDataFrame(
        [(i, None if t is None else dt.datetime.fromisoformat(t), v) for i, t, v in data], SCHEMA)


def content(spark, path):
    return sorted((tuple(r) for r in read_table(spark, path, BY_MONTH).select("id", "ts", "v").collect()),
                  key=lambda r: tuple(str(x) for x in r))


def test_merge_replaces_matches_and_keeps_the_rest(spark, scratch):
    path = f"{scratch}/t"
    merge(rows(spark, [("a", "2020-01-05", 1), ("b", "2020-02-05", 1), ("c", "2020-03-05", 1)]), path, ["id"], BY_MONTH)
    merge(rows(spark, [("b", "2020-02-05", 2), ("d", "2020-02-06", 2)]), path, ["id"], BY_MONTH)
    got = content(spark, path)
    assert [(r[0], r[2]) for r in got] == [("a", 1), ("b", 2), ("c", 1), ("d", 2)]


def test_merge_twice_equals_once(spark, scratch):
    base = rows(spark, [("a", "2020-01-05", 1), ("b", "2020-02-05", 1)])
    batch = rows(spark, [("b", "2020-02-05", 5), ("e", "2020-02-09", 5)])
    once, twice = f"{scratch}/once", f"{scratch}/twice"
    for p in (once, twice):
        merge(base, p, ["id"], BY_MONTH)
    merge(batch, once, ["id"], BY_MONTH)
    merge(batch, twice, ["id"], BY_MONTH)
    merge(batch, twice, ["id"], BY_MONTH)
    assert content(spark, once) == content(spark, twice)


def test_merge_leaves_untouched_partitions_alone(spark, scratch):
    path = f"{scratch}/t"
    merge(rows(spark, [("a", "2020-01-05", 1), ("b", "2020-02-05", 1)]), path, ["id"], BY_MONTH)
    def files(month):
        return sorted(f for f in spark.read.parquet(path).inputFiles() if f"/m={month}/" in f)
    jan, feb = files("2020-01"), files("2020-02")
    merge(rows(spark, [("b", "2020-02-05", 7)]), path, ["id"], BY_MONTH)
    assert files("2020-01") == jan
    assert files("2020-02") != feb


@pytest.mark.parametrize("bad", [
    [("a", "2020-01-05", 1), ("a", "2020-01-06", 2)],
    [(None, "2020-01-05", 1)],
])
def test_merge_rejects_bad_keys_and_keeps_target(spark, scratch, bad):
    path = f"{scratch}/t"
    merge(rows(spark, [("z", "2020-01-01", 0)]), path, ["id"], BY_MONTH)
    with pytest.raises(BatchKeyError):
        merge(rows(spark, bad), path, ["id"], BY_MONTH)
    assert content(spark, path) == [("z", dt.datetime(2020, 1, 1), 0)]


def test_delete_insert_keeps_repeats_and_null_keys(spark, scratch):
    path = f"{scratch}/t"
    overwrite(rows(spark, [("a", "2020-01-05", 1), ("b", "2020-01-06", 1), (None, "2020-01-07", 1)]), path, BY_MONTH)
    delete_insert(rows(spark, [("a", "2020-01-05", 2), ("a", "2020-01-05", 3), (None, "2020-01-08", 4)]),
                  path, ["id"], BY_MONTH)
    got = [(r[0], r[2]) for r in content(spark, path)]
    assert sorted(got, key=str) == sorted([("a", 2), ("a", 3), ("b", 1), (None, 1), (None, 4)], key=str)


def test_replace_interval_and_empty_batch_empties_it(spark, scratch):
    path = f"{scratch}/t"
    overwrite(rows(spark, [("a", "2020-01-31", 1), ("b", "2020-02-01", 1), ("c", "2020-02-20", 1),
                           ("d", "2020-03-01", 1), ("n", None, 1)]), path, BY_MONTH)
    replace_interval(rows(spark, [("x", "2020-02-10", 9), ("y", "2020-03-02", 9)]), path, "ts",
                     "2020-02-01 00:00:00", "2020-03-01 00:00:00", BY_MONTH)
    assert sorted(r[0] for r in content(spark, path)) == ["a", "d", "n", "x"]
    replace_interval(rows(spark, []), path, "ts", "2020-02-01 00:00:00", "2020-03-01 00:00:00", BY_MONTH)
    assert sorted(r[0] for r in content(spark, path)) == ["a", "d", "n"]


def test_high_water_loads_only_later_rows(spark, scratch):
    path = f"{scratch}/t"
    merge(rows(spark, [("a", "2020-01-05 10:00:00", 1)]), path, ["id"], BY_MONTH)
    assert high_water_mark(spark, path, "ts", BY_MONTH) == dt.datetime(2020, 1, 5, 10)
    load_after_high_water(rows(spark, [("before", "2020-01-04", 1), ("at", "2020-01-05 10:00:00", 1),
                                       ("after", "2020-01-05 10:00:01", 1)]), path, "ts", ["id"], BY_MONTH)
    assert sorted(r[0] for r in content(spark, path)) == ["a", "after"]


def test_high_water_on_empty_table_is_a_first_load(spark, scratch):
    path = f"{scratch}/t"
    append(rows(spark, []), path, BY_MONTH)
    assert table_exists(spark, path) and high_water_mark(spark, path, "ts", BY_MONTH) is None
    load_after_high_water(rows(spark, [("a", "2019-01-01", 1), ("b", "2020-01-01", 1)]), path, "ts", ["id"], BY_MONTH)
    assert sorted(r[0] for r in content(spark, path)) == ["a", "b"]


def test_keep_best_merge_ignores_batch_split(spark, scratch):
    data = [("k", "2020-01-05", 3), ("k", "2020-01-05", 1), ("j", "2020-02-01", 2), ("k", "2020-01-05", 2)]
    prefer = [F.col("v").desc()]
    whole, split = f"{scratch}/whole", f"{scratch}/split"
    merge_keep_best(rows(spark, data), whole, ["id"], prefer, ["v"], BY_MONTH)
    for part in (data[:1], data[1:3], data[3:]):
        merge_keep_best(rows(spark, part), split, ["id"], prefer, ["v"], BY_MONTH)
    assert content(spark, whole) == content(spark, split)
    assert [(r[0], r[2]) for r in content(spark, split)] == [("j", 2), ("k", 3)]


def test_append_evolving_adds_new_columns(spark, scratch):
    path = f"{scratch}/t"
    append(spark.createDataFrame([(1, "a")], "id int, s string"), path)
    append_evolving(spark.createDataFrame([(2, "b", 1.5)], "id int, s string, extra double"), path)
    got = sorted(tuple(r) for r in read_table(spark, path, merge_schema=True).select("id", "s", "extra").collect())
    assert got == [(1, "a", None), (2, "b", 1.5)]
    with pytest.raises(SchemaConflict):
        append_evolving(spark.createDataFrame([(3, 1)], "id int, s int"), path)


def test_high_water_lookback_picks_up_late_rows(spark, scratch):
    path = f"{scratch}/t"
    merge(rows(spark, [("a", "2020-01-05 10:00:00", 1)]), path, ["id"], BY_MONTH)
    late = rows(spark, [("late", "2020-01-05 09:30:00", 1), ("a", "2020-01-05 10:00:00", 2)])
    load_after_high_water(late, path, "ts", ["id"], BY_MONTH, lookback=dt.timedelta(hours=1))
    assert sorted((r[0], r[2]) for r in content(spark, path)) == [("a", 2), ("late", 1)]


def test_high_water_mark_skips_an_emptied_newest_partition(spark, scratch):
    path = f"{scratch}/t"
    overwrite(rows(spark, [("a", "2020-01-05", 1), ("b", "2020-02-05", 1)]), path, BY_MONTH)
    replace_interval(rows(spark, []), path, "ts", "2020-02-01 00:00:00", "2020-03-01 00:00:00", BY_MONTH)
    assert high_water_mark(spark, path, "ts", BY_MONTH) == dt.datetime(2020, 1, 5)


def test_high_water_ignores_the_session_zone(spark, scratch):
    path = f"{scratch}/t"
    merge(rows(spark, [("a", "2020-01-05 10:00:00", 1)]), path, ["id"], BY_MONTH)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        load_after_high_water(rows(spark, [("b", "2020-01-05 09:00:00", 1), ("c", "2020-01-05 10:00:01", 1)]),
                              path, "ts", ["id"], BY_MONTH)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert sorted(r[0] for r in content(spark, path)) == ["a", "c"]


def test_emptied_partition_with_special_characters(spark, scratch):
    by_label = Partitioning("label", lambda: F.col("s"))
    path = f"{scratch}/t"
    schema = "id string, s string"
    overwrite(spark.createDataFrame([("a", "p:q/1"), ("b", "keep")], schema), path, by_label)
    delete_insert(spark.createDataFrame([("a", "moved")], schema), path, ["id"], by_label, key_fixes_partition=False)
    got = sorted(tuple(r) for r in read_table(spark, path, by_label).select("id", "s").collect())
    assert got == [("a", "moved"), ("b", "keep")]


def grown(spark, path):
    """A table whose last load brought the column ``note``, and a batch that lacks it."""
    append(rows(spark, [("a", "2020-01-05", 1), ("b", "2020-02-05", 2)]), path, BY_MONTH)
    append_evolving(rows(spark, [("c", "2020-02-06", 3)]).withColumn("note", F.lit("kept")), path, BY_MONTH)
    return rows(spark, [("b", "2020-02-05", 20)])


LOADS = {
    "merge": lambda b, p: merge(b, p, ["id"], BY_MONTH),
    "delete_insert": lambda b, p: delete_insert(b, p, ["id"], BY_MONTH),
    "merge_keep_best": lambda b, p: merge_keep_best(b, p, ["id"], [F.col("v").desc()], ["v"], BY_MONTH, ["v"]),
    "replace_interval": lambda b, p: replace_interval(b, p, "ts", "2020-02-05 00:00:00", "2020-02-06 00:00:00", BY_MONTH),
}


@pytest.mark.parametrize("name", LOADS)
def test_loads_keep_gained_columns(spark, scratch, name):
    path = f"{scratch}/t"
    LOADS[name](grown(spark, path), path)
    got = {r.id: (r.v, r.note) for r in read_table(spark, path, BY_MONTH, merge_schema=True).collect()}
    assert got == {"a": (1, None), "b": (20, None), "c": (3, "kept")}


def test_empty_first_load_leaves_a_readable_table(spark, scratch):
    path, batch = f"{scratch}/t", rows(spark, [("b", "2020-02-05", 20)])
    merge(batch.limit(0), path, ["id"], BY_MONTH)
    assert content(spark, path) == []
    assert high_water_mark(spark, path, "ts", BY_MONTH) is None
    merge(batch, path, ["id"], BY_MONTH)
    assert [r[0] for r in content(spark, path)] == ["b"]


def test_loads_open_only_the_partitions_they_touch(spark, scratch):
    path, by_part = f"{scratch}/t", Partitioning("part", lambda: F.col("k") % 3)
    rows = spark.range(9).select(F.col("id").alias("k"), F.lit("old").alias("v"))
    append(rows, path, by_part)
    # A file that cannot be read stands for the files of other partitions.
    with open(f"{path}/part=2/part-broken.parquet", "w") as file:
        file.write("not a data file")
    merge(spark.createDataFrame([(0, "new", 1.5), (12, "new", None)], "k bigint, v string, gained double"), path, ["k"], by_part)
    found = spark.read.parquet(f"{path}/part=0").collect()
    assert sorted((r.k, r.v, r.gained) for r in found) == [(0, "new", 1.5), (3, "old", None), (6, "old", None), (12, "new", None)]


def test_unsorted_writes_stream_rows_to_one_file_per_value(spark, scratch):
    rows = spark.range(100).withColumn("part", F.col("id") % 3).repartition(1)
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    with tables.unsorted_writes(spark):
        assert int(spark.conf.get(setting)) > 3
        rows.write.partitionBy("part").parquet(f"{scratch}/t")
    assert spark.conf.get(setting) == before
    stored = spark.read.parquet(f"{scratch}/t")
    assert len(stored.inputFiles()) == 3
    assert {(r.id, r.part) for r in stored.collect()} == {(i, i % 3) for i in range(100)}


def test_arranged_batches_keep_their_tasks(spark, scratch):
    month = tables.Partitioning("part", lambda: F.col("id") % 2)
    batch = spark.range(40).repartition(4)
    tables.merge(batch, f"{scratch}/t", ["id"], month, arranged=True)
    stored = tables.read_table(spark, f"{scratch}/t", month)
    assert len(stored.inputFiles()) == 8
    assert sorted(r.id for r in stored.collect()) == list(range(40))


def test_rows_stream_to_their_partitions_without_a_sort(spark, scratch):
    spark.sql("create table streamed_months (fare int, month string) using parquet partitioned by (month) "
              f"location '{scratch}/months'")
    insert = "explain insert into streamed_months select cast(id as int), cast(id % 3 as string) from range(9)"
    try:
        assert "Sort [" in spark.sql(insert).first()[0]
        with tables.unsorted_writes(spark):
            assert "Sort [" not in spark.sql(insert).first()[0]
        assert "Sort [" in spark.sql(insert).first()[0]
    finally:
        spark.sql("drop table streamed_months")
