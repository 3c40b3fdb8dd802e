"""File sources on small files the tests write, including malformed ones."""

import datetime as dt
import gzip
import os

import pytest
from pyspark.sql import functions as F

from taxilake.sources import files
from taxilake.sources.schemas import SEEDS


def write_text(path, text, compress=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = text.encode()
    with (gzip.open(path, "wb") if compress else open(path, "wb")) as fh:
        fh.write(data)


# Two made-up trip lines for the tests.
CSV = "VendorID,lpep_pickup_datetime,fare_amount,store_and_fwd_flag\n1,2020-01-01 10:00:00,12.5,N\n,2020-01-01 11:00:00,,\n"
SCHEMA = "VendorID bigint, lpep_pickup_datetime timestamp_ntz, fare_amount double, store_and_fwd_flag string"


def test_typed_csv_reads_nulls_and_times(spark, scratch):
    write_text(f"{scratch}/a.csv", CSV)
    got = [tuple(r) for r in files.scan_csv_typed(spark, f"{scratch}/a.csv", SCHEMA).collect()]
    assert got == [(1, dt.datetime(2020, 1, 1, 10), 12.5, "N"), (None, dt.datetime(2020, 1, 1, 11), None, None)]


@pytest.mark.parametrize("bad_line", ["x,2020-01-01 10:00:00,1.0,N", "1,2020-13-45 10:00:00,1.0,N", "1,2020-01-01 10:00:00"])
def test_typed_csv_fails_on_malformed_line(spark, scratch, bad_line):
    write_text(f"{scratch}/bad.csv", CSV + bad_line + "\n")
    with pytest.raises(Exception):
        files.scan_csv_typed(spark, f"{scratch}/bad.csv", SCHEMA).collect()


def test_inferred_gzip_csv(spark, scratch):
    write_text(f"{scratch}/green_tripdata_2020-01.csv.gz", CSV, compress=True)
    df = files.scan_csv_inferred(spark, f"{scratch}/green_tripdata_2020-01.csv.gz")
    assert dict(df.dtypes)["VendorID"] == "int"
    assert df.count() == 2


def test_parquet_by_name_widens_and_aligns(spark, scratch):
    a = spark.createDataFrame([(1, 2, 1.0)], "VendorID bigint, passenger_count bigint, fare_amount double")
    b = spark.createDataFrame([(2, 1.5, 2.0, 0.5)], "VendorID bigint, passenger_count double, fare_amount double, "
                                                    "Airport_fee double")
    c = spark.createDataFrame([(3, 1.0, 3.0, 1.25)], "VendorID bigint, passenger_count double, fare_amount double, "
                                                     "airport_fee double")
    paths = []
    for name, df in [("a", a), ("b", b), ("c", c)]:
        df.write.parquet(f"{scratch}/{name}")
        paths.append(f"{scratch}/{name}")
    out = files.scan_parquet_by_name(spark, paths, ["VendorID", "passenger_count", "fare_amount", "airport_fee"])
    assert out.dtypes == [("VendorID", "bigint"), ("passenger_count", "double"), ("fare_amount", "double"),
                          ("airport_fee", "double")]
    assert sorted(tuple(r) for r in out.collect()) == [(1, 2.0, 1.0, None), (2, 1.5, 2.0, 0.5), (3, 1.0, 3.0, 1.25)]


def test_declared_columns_no_file_has_are_typed_nulls(spark, scratch):
    spark.createDataFrame([(1, 2.0)], "VendorID bigint, fare_amount double").write.parquet(f"{scratch}/a")
    out = files.scan_parquet_by_name(spark, [f"{scratch}/a"], ["VendorID", "trip_type", "fare_amount", "note"],
                                     {"trip_type": "double"})
    assert out.dtypes == [("VendorID", "bigint"), ("trip_type", "double"), ("fare_amount", "double"),
                          ("note", "string")]
    assert [tuple(r) for r in out.collect()] == [(1, None, 2.0, None)]


def test_ingest_months_skips_or_refuses_missing(spark, scratch):
    for month in ["2020-01", "2020-02"]:
        spark.createDataFrame([(1, f"yellow_tripdata_{month}.csv")], "VendorID bigint, filename string") \
            .coalesce(1).write.parquet(f"{scratch}/tmp_{month}")
        part = [f for f in os.listdir(f"{scratch}/tmp_{month}") if f.endswith(".parquet")][0]
        os.rename(f"{scratch}/tmp_{month}/{part}", f"{scratch}/yellow_tripdata_{month}.parquet")
    rows, missing = files.ingest_months(spark, scratch, ["yellow", "green"], "2020-01-15", "2020-03-10")
    assert rows.count() == 2
    assert missing == [("yellow", "2020-03"), ("green", "2020-01"), ("green", "2020-02"), ("green", "2020-03")]
    with pytest.raises(files.MissingFiles):
        files.ingest_months(spark, scratch, ["yellow"], "2020-01-15", "2020-03-10", on_missing="raise")
    with pytest.raises(files.MissingFiles):
        files.ingest_months(spark, scratch, ["yellow"], "2021-01-01", "2021-02-01")


def test_file_inventory(spark, scratch):
    write_text(f"{scratch}/yellow_tripdata_2020-01.csv", "a,b\n1,2\n3,4\n")
    write_text(f"{scratch}/yellow_tripdata_2099-01.csv", "a,b\n1,2\n")
    expected = files.monthly_file_names(spark, ["yellow"], "2020-01", "2020-02", "csv")
    got = sorted(tuple(r) for r in files.file_inventory(spark, scratch, expected).collect())
    assert got == [("yellow_tripdata_2020-01.csv", True, 2, 12), ("yellow_tripdata_2020-02.csv", False, None, None)]


def test_convert_csv_to_parquet_resumes(spark, scratch):
    src, dst = f"{scratch}/src", f"{scratch}/dst"
    for month, n in [("2019-12", 2), ("2020-01", 3)]:
        body = "VendorID,fare_amount\n" + "".join(f"{i},{i}.5\n" for i in range(n))
        write_text(f"{src}/green_tripdata_{month}.csv.gz", body, compress=True)
    first = files.convert_csv_to_parquet(spark, src, dst)
    assert sorted(tuple(r) for r in first.collect()) == [("green", "2019-12", 2), ("green", "2020-01", 3)]
    write_text(f"{src}/green_tripdata_2020-02.csv.gz", "VendorID,fare_amount\n9,9.5\n", compress=True)
    again = files.convert_csv_to_parquet(spark, src, dst)
    assert sorted(tuple(r) for r in again.collect()) == [("green", "2019-12", 2), ("green", "2020-01", 3),
                                                         ("green", "2020-02", 1)]
    assert sorted(os.listdir(src)) == ["green_tripdata_2019-12.csv.gz", "green_tripdata_2020-01.csv.gz",
                                       "green_tripdata_2020-02.csv.gz"]


def test_provenance_names_the_file(spark, scratch):
    spark.createDataFrame([(1,)], "VendorID bigint").coalesce(1).write.parquet(f"{scratch}/p")
    scan = spark.read.parquet(f"{scratch}/p")
    row = files.tag_provenance(scan, "yellow", "2021-07-01 00:00:00").first()
    assert row.taxi_type == "yellow" and row.extracted_at == dt.datetime(2021, 7, 1)
    assert row.source_file.startswith("part-") and row.source_file.endswith(".parquet")


def test_monthly_file_names(spark):
    names = [r[0] for r in files.monthly_file_names(spark, ["yellow", "green"], "2019-11", "2020-01", "csv")
             .orderBy(F.col("file_name")).collect()]
    assert names == sorted(f"{s}_tripdata_{m}.csv" for s in ["yellow", "green"] for m in ["2019-11", "2019-12", "2020-01"])


def test_seed_keeps_literal_na_strings(spark, scratch):
    # Made-up lookup rows whose names are the literal strings NA, N/A and NV.
    write_text(f"{scratch}/zones.csv", "locationid,borough,zone,service_zone\n264,Unknown,NV,N/A\n265,N/A,NA,N/A\n")
    got = [tuple(r) for r in files.load_seed(spark, f"{scratch}/zones.csv", SEEDS["taxi_zones"]).collect()]
    assert got == [(264, "Unknown", "NV", "N/A"), (265, "N/A", "NA", "N/A")]


def test_files_with_other_headers_convert_by_name(spark, scratch):
    # Rows made up for the test.
    for month, text in {"2020-01": "a,b,c\n1,2.5,x\n", "2020-02": "a,c\n3,y\n"}.items():
        os.makedirs(f"{scratch}/in", exist_ok=True)
        with open(f"{scratch}/in/green_tripdata_{month}.csv", "w") as f:
            f.write(text)
    counts = files.convert_csv_to_parquet(spark, f"{scratch}/in", f"{scratch}/out", "csv")
    assert sorted((r.file_month, r.row_count) for r in counts.collect()) == [("2020-01", 1), ("2020-02", 1)]
    rows = spark.read.option("mergeSchema", True).parquet(f"{scratch}/out").select("a", "b", "c").collect()
    assert sorted(map(tuple, rows)) == [(1, 2.5, "x"), (3, None, "y")]


def test_month_stored_as_folder_is_found(spark, scratch):
    spark.range(6).repartition(2).write.parquet(f"{scratch}/green_tripdata_2020-01.parquet")
    rows, missing = files.ingest_months(spark, scratch, ["green"], "2020-01-05", "2020-02-05")
    assert rows.count() == 6 and missing == [("green", "2020-02")]


def test_malformed_field_fails_even_if_not_selected(spark, scratch):
    with open(f"{scratch}/bad.csv", "w") as f:
        f.write("a,b\n1,oops\n")
    with pytest.raises(Exception):
        files.scan_csv_typed(spark, f"{scratch}/bad.csv", "a int, b int").select("a").collect()


def test_empty_file_counts_as_landed(spark, scratch):
    open(f"{scratch}/green_tripdata_2020-01.csv", "w").close()
    expected = files.monthly_file_names(spark, ["green"], "2020-01", "2020-02", "csv")
    found = {r.file_name: r.landed for r in files.file_inventory(spark, scratch, expected).collect()}
    assert found == {"green_tripdata_2020-01.csv": True, "green_tripdata_2020-02.csv": False}


def test_later_month_with_wider_types_converts(spark, scratch):
    # Rows made up for the test: February needs decimals, March text, in another order and spelling.
    texts = {"2020-01": "a,b\n1,2\n", "2020-02": "a,b\n3,2.5\n", "2020-03": "B,a,c\n7,x,4\n"}
    for month, text in texts.items():
        write_text(f"{scratch}/in/green_tripdata_{month}.csv.gz", text, compress=True)
        counts = files.convert_csv_to_parquet(spark, f"{scratch}/in", f"{scratch}/out")
    assert sorted(tuple(r) for r in counts.collect()) == [("green", month, 1) for month in sorted(texts)]
    paths = files.load_raw_tables(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/raw", types={"c": "bigint", "d": "double"},
                                  columns={"green": ["b", "a", "c", "d"]})
    table = spark.read.parquet(paths["green"])
    assert table.dtypes == [("b", "double"), ("a", "string"), ("c", "bigint"), ("d", "double")]
    assert sorted(map(tuple, table.collect())) == [(2.0, "1", None, None), (2.5, "3", None, None), (7.0, "x", 4, None)]
