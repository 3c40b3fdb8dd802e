"""The windowed loader: land raw monthly files, stage one pickup window, merge.

    raw monthly files --land--> landing table (append, reruns duplicate)
    landing --stage_window--> staged trips (merge on trip_id) --> daily report (replace dates)

A run is bound to a half-open pickup window ``[start, end)``; rerunning a
window replaces its own rows and nothing else. Deduplication keeps the newest
extraction of a trip; its key holds the pickup time, so a key never spans two
windows and month-by-month backfills equal one wide run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxilake.functions import (composite_hash, file_month, month_text, months_touched, source_kind, time_text,
                                to_long)
from taxilake.operators import quality as q
from taxilake.operators.dedup import keep_latest
from taxilake.operators.joins import lookup
from taxilake.operators.tables import (Partitioning, append, delete_insert, merge, overwrite, read_table,
                                       remove_own_folder, replace_interval)
from taxilake.session import work_dir
from taxilake.sources.files import MissingFiles
from taxilake.sources.tables import read

LANDING_COLUMNS = [
    ("VendorID", "bigint"), ("tpep_pickup_datetime", "timestamp_ntz"), ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("lpep_pickup_datetime", "timestamp_ntz"), ("lpep_dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "bigint"), ("trip_distance", "double"), ("RatecodeID", "bigint"),
    ("store_and_fwd_flag", "string"), ("PULocationID", "bigint"), ("DOLocationID", "bigint"),
    ("payment_type", "bigint"), ("fare_amount", "double"), ("extra", "double"), ("mta_tax", "double"),
    ("tip_amount", "double"), ("tolls_amount", "double"), ("improvement_surcharge", "double"),
    ("total_amount", "double"), ("congestion_surcharge", "double"), ("airport_fee", "double"),
    ("taxi_type", "string"), ("extracted_at", "timestamp_ntz"), ("filename", "string"),
]

_INTEGRAL = {"VendorID", "passenger_count", "RatecodeID", "PULocationID", "DOLocationID", "payment_type"}

STAGED_COLUMNS = ["trip_id", "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count",
                  "trip_distance", "rate_code_id", "store_and_fwd_flag", "pickup_location_id",
                  "dropoff_location_id", "payment_type", "payment_type_name", "fare_amount", "extra", "mta_tax",
                  "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge",
                  "airport_fee", "taxi_type"]

DEDUP_KEY = ["pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id",
             "fare_amount", "taxi_type"]

REPORT_COLUMNS = ["pickup_date", "taxi_type", "payment_type", "trip_count", "total_fare", "total_tip",
                  "total_amount", "total_distance"]

STAGED_BY_MONTH = Partitioning("pickup_month", lambda: month_text("pickup_datetime"), "pickup_datetime", month_text)
REPORT_BY_MONTH = Partitioning("report_month", lambda: month_text("pickup_date"), "pickup_date", month_text)


class NoInputFiles(MissingFiles):
    """No monthly file of the requested services and range exists."""


def _ts(value) -> F.Column:
    return F.lit(str(value)).cast("timestamp_ntz")


def align_to_landing(raw: DataFrame, taxi_type: str, extracted_at) -> DataFrame:
    """Raw rows of one service in the landing table's 24 columns.

    Columns are matched by name without case; a landing column the service
    lacks is NULL and unlisted columns are dropped. Integral codes become
    bigint (strictly: a fractional code would fail the job).
    """
    have = {c.lower(): c for c in raw.columns}
    cols = []
    for name, dtype in LANDING_COLUMNS:
        if name == "taxi_type":
            cols.append(F.lit(taxi_type).alias(name))
        elif name == "extracted_at":
            cols.append(_ts(extracted_at).alias(name))
        elif name.lower() in have:
            src = F.col(f"`{have[name.lower()]}`")
            kind = source_kind(raw.schema[have[name.lower()]].dataType)
            cols.append((to_long(src, source=kind) if name in _INTEGRAL else src.cast(dtype)).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return raw.select(*cols)


def _next_month(month: str) -> str:
    y, m = int(month[:4]), int(month[5:7])
    return f"{y + (m == 12):04d}-{1 if m == 12 else m + 1:02d}"


def files_of_months(service: str, months: list[str]) -> F.Column:
    """Rows whose ``filename`` is a monthly file of ``service`` for one of ``months``.

    Besides the exact test on the month in the name, the names are bounded
    as text (``{service}_tripdata_{first}`` to before the month after the
    last): that range is pushed into the Parquet scan, and because a file's
    rows are stored together, row groups of other months are skipped.
    """
    name = F.col("filename")
    lo, hi = f"{service}_tripdata_{min(months)}", f"{service}_tripdata_{_next_month(max(months))}"
    return (name >= F.lit(lo)) & (name < F.lit(hi)) & file_month(name).isin(months)


def select_monthly_files(raw_by_service: dict[str, DataFrame], start, end,
                         on_missing: str = "skip") -> tuple[dict[str, DataFrame], list[tuple[str, str]]]:
    """Rows of the monthly files (rows sharing a ``filename``) the closed range touches.

    Returns the selected rows per service and the ``(service, month)`` pairs
    with no file. A missing month is skipped, or raises when ``on_missing`` is
    ``raise``; no file at all always raises :class:`NoInputFiles`.
    """
    months = months_touched(start, end)
    selected, present = {}, set()
    for service, raw in raw_by_service.items():
        rows = raw.where(files_of_months(service.lower(), months))
        selected[service] = rows
        # One row per landed file: bounded by the number of files, not rows.
        present |= {(service, r[0]) for r in rows.select(file_month(F.col("filename"))).distinct().collect()}
    missing = [(s, m) for s in raw_by_service for m in months if (s, m) not in present]
    if not present:
        raise NoInputFiles(f"no monthly file for {sorted(raw_by_service)} in {months[0]}..{months[-1]}")
    if missing and on_missing == "raise":
        raise NoInputFiles(f"missing monthly files: {missing}")
    return selected, missing


def land_months(raw_by_service: dict[str, DataFrame], start, end, extracted_at,
                on_missing: str = "skip") -> tuple[DataFrame, list[tuple[str, str]]]:
    """Landing rows of every monthly file the closed range touches, tagged.

    Returns the rows (service in lower case, ``extracted_at`` the load time,
    filename kept) and the missing ``(service, month)`` pairs.
    """
    selected, missing = select_monthly_files(raw_by_service, start, end, on_missing)
    frames = [align_to_landing(rows, service.lower(), extracted_at) for service, rows in selected.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out, missing


def stage_rows(landed: DataFrame, payment_lookup: DataFrame, start=None, end=None,
               dedup: bool = True, keep_version: bool = False) -> DataFrame:
    """Stage landed rows: unify service columns, drop incomplete rows, keep the
    newest extraction per trip, hash the trip id and label the payment.

    With ``start``/``end`` only pickups in ``[start, end)`` are kept. The
    implied "yellow or green pickup in range" predicate is added so that the
    filter reaches the Parquet scan. Without ``dedup`` every row is kept.
    With ``keep_version`` the ``extracted_at`` column is kept as well.
    """
    rows = landed
    if start is not None:
        lo, hi = _ts(start), _ts(end)

        def in_range(c):
            return (F.col(c) >= lo) & (F.col(c) < hi)
        rows = rows.where(in_range("tpep_pickup_datetime") | in_range("lpep_pickup_datetime"))
    rows = rows.withColumns({
        "pickup_datetime": F.coalesce("tpep_pickup_datetime", "lpep_pickup_datetime"),
        "dropoff_datetime": F.coalesce("tpep_dropoff_datetime", "lpep_dropoff_datetime"),
    })
    if start is not None:
        rows = rows.where((F.col("pickup_datetime") >= _ts(start)) & (F.col("pickup_datetime") < _ts(end)))
    rows = rows.where(F.col("pickup_datetime").isNotNull() & F.col("dropoff_datetime").isNotNull()
                      & F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
    rows = rows.select(
        composite_hash(time_text("pickup_datetime"), time_text("dropoff_datetime"), F.col("PULocationID"),
                       F.col("DOLocationID"), F.col("fare_amount").cast("decimal(18,2)"),
                       F.col("taxi_type")).alias("trip_id"),
        F.col("VendorID").alias("vendor_id"), "pickup_datetime", "dropoff_datetime", "passenger_count",
        "trip_distance", F.col("RatecodeID").alias("rate_code_id"), "store_and_fwd_flag",
        F.col("PULocationID").alias("pickup_location_id"), F.col("DOLocationID").alias("dropoff_location_id"),
        "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
        "total_amount", "congestion_surcharge", "airport_fee", "taxi_type", "extracted_at")
    names = payment_lookup.select(F.col("payment_type_id").cast("bigint").alias("payment_type"),
                                  F.col("payment_type_name"))
    rows = lookup(rows, names, "payment_type", "left")
    if dedup:
        rows = keep_latest(rows.select(*STAGED_COLUMNS, "extracted_at"), DEDUP_KEY, "extracted_at",
                           tiebreak_columns=STAGED_COLUMNS)
    return rows.select(*STAGED_COLUMNS, *(["extracted_at"] if keep_version else []))


def staged_trip_checks() -> list[q.Check]:
    """The sixteen declared checks of a staged window."""
    return ([q.not_null(c) for c in ["trip_id", "pickup_datetime", "dropoff_datetime", "pickup_location_id",
                                     "dropoff_location_id", "payment_type", "taxi_type"]]
            + [q.unique("trip_id"), q.positive("passenger_count")]
            + [q.non_negative(c) for c in ["trip_distance", "fare_amount", "tip_amount", "tolls_amount",
                                           "total_amount"]]
            + [q.not_empty(),
               q.row_rule("dropoff_after_pickup", F.col("dropoff_datetime") <= F.col("pickup_datetime"))])


def check_window(staged: DataFrame, raise_on_error: bool = False) -> DataFrame:
    """Report of the staged-window checks: ``check_name, column_name, failures, status``."""
    return q.run_checks(staged, "staged_trips", staged_trip_checks(), raise_on_error).drop("table_name")


def failing_window_rows(staged: DataFrame) -> DataFrame:
    """One row per (staged row, failed row-level check), identified by the dedup key."""
    checks = [c for c in staged_trip_checks() if c.violation is not None]
    dropoff_rule = [c for c in checks if c.check_name == "dropoff_after_pickup"][0]
    checks = [c for c in checks if c is not dropoff_rule] + [
        q.row_rule("dropoff_after_pickup", dropoff_rule.violation, "dropoff_datetime")]
    return q.failing_rows(staged, checks, DEDUP_KEY + ["trip_id"])


def daily_report(staged: DataFrame) -> DataFrame:
    """Trip count and fare, tip, total and distance sums per pickup date, service
    and payment type (NULL payment is its own group)."""
    return (staged.groupBy(F.to_date("pickup_datetime").alias("pickup_date"), "taxi_type", "payment_type")
            .agg(F.count(F.lit(1)).alias("trip_count"), F.sum("fare_amount").alias("total_fare"),
                 F.sum("tip_amount").alias("total_tip"), F.sum("total_amount").alias("total_amount"),
                 F.sum("trip_distance").alias("total_distance")))


def top_payment_types(report: DataFrame, k: int = 10) -> DataFrame:
    """Payment types ranked by summed trip count, largest first, top ``k``.

    Ties are ordered by payment type ascending, NULL last, with consecutive
    ranks. The ranking runs on the per-type totals, a handful of rows.
    """
    order = [F.col("trip_count").desc(), F.col("payment_type").asc_nulls_last()]
    totals = report.groupBy("payment_type").agg(F.sum("trip_count").cast("bigint").alias("trip_count"))
    top = totals.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def merge_staged(staged: DataFrame, staged_path: str) -> None:
    """Merge staged rows into the staged-trips table on ``trip_id``; rows without one cannot be merged."""
    merge(staged.where(F.col("trip_id").isNotNull()), staged_path, ["trip_id"], STAGED_BY_MONTH)


def refresh_report(paths: dict[str, str], spark: SparkSession, start, end) -> None:
    """Recompute the daily report for every date that ``[start, end)`` touches.

    The dates are counted from the stored trips, quarantined ones included, so a
    window that starts or ends within a day leaves that day's report whole.
    """
    first = dt.datetime.fromisoformat(str(start)).date()
    last = (dt.datetime.fromisoformat(str(end)) - dt.timedelta(microseconds=1)).date() + dt.timedelta(days=1)
    at = F.col("pickup_datetime")
    trips = [read_table(spark, paths[name], STAGED_BY_MONTH, keep_partition_column=True)
             .where(STAGED_BY_MONTH.prune("pickup_datetime", _ts(first), _ts(last)))
             .where((at >= _ts(first)) & (at < _ts(last))).select(*STAGED_COLUMNS)
             for name in ["staged_trips", "quarantine"]]
    replace_interval(daily_report(trips[0].unionByName(trips[1])), paths["daily_report"], "pickup_date",
                     F.lit(str(first)).cast("date"), F.lit(str(last)).cast("date"), REPORT_BY_MONTH)


def run_window(landed: DataFrame, payment_lookup: DataFrame, start, end, out_dir: str,
               raise_on_failed_checks: bool = False) -> dict[str, str]:
    """Stage ``[start, end)`` of the landed rows, check it, merge it and refresh the report.

    Writes the check report, replaces the window's quarantined NULL-id rows, merges the rest into
    the staged table and replaces the report's dates of the window. A rerun
    of the same window leaves the staged table and report unchanged.
    """
    paths = {n: f"{out_dir.rstrip('/')}/{n}" for n in ["staged_trips", "daily_report", "window_checks",
                                                        "quarantine"]}
    spark = landed.sparkSession
    stage_path = work_dir(spark, "window-stage")
    overwrite(stage_rows(landed, payment_lookup, start, end), stage_path)
    try:
        staged = read_table(spark, stage_path)
        append(check_window(staged, raise_on_failed_checks).withColumns(
            {"window_start": _ts(start), "window_end": _ts(end)}), paths["window_checks"])
        replace_interval(staged.where(F.col("trip_id").isNull()), paths["quarantine"], "pickup_datetime", _ts(start),
                         _ts(end), STAGED_BY_MONTH)
        merge_staged(staged, paths["staged_trips"])
        refresh_report(paths, spark, start, end)
    finally:
        remove_own_folder(spark, stage_path)
    return paths


def month_windows(start, end) -> list[tuple[str, str]]:
    """Consecutive month windows ``[m, next m)`` covering ``[start, end)``."""
    s = dt.date.fromisoformat(str(start)[:10])
    e = dt.date.fromisoformat(str(end)[:10])
    out = []
    while s < e:
        n = dt.date(s.year + (s.month == 12), 1 if s.month == 12 else s.month + 1, 1)
        out.append((f"{s} 00:00:00", f"{min(n, e)} 00:00:00"))
        s = n
    return out


# ---------------------------------------------------------------------------
# Jobs over a data folder: each takes (spark, root).

WINDOW = ("2020-01-01 00:00:00", "2020-04-01 00:00:00")
LOAD_TIME = "2021-07-01 00:00:00"
INGEST_RANGE = ("2020-01-15", "2020-03-10")


def _raw_services(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {"yellow": read(spark, root, "yellow_tripdata"), "green": read(spark, root, "green_tripdata")}


def ingest_raw_trips(spark: SparkSession, root: str) -> DataFrame:
    """Land January to March 2020 (range 2020-01-15..2020-03-10) of both services
    into a fresh landing table, list missing months beside it and return its rows."""
    rows, missing = land_months(_raw_services(spark, root), *INGEST_RANGE, LOAD_TIME)
    out = work_dir(spark, "landing")
    path = f"{out}/trip_extracts"
    append(rows, path)
    overwrite(spark.createDataFrame(missing, "service string, month string"), f"{out}/missing_months")
    return read_table(spark, path)


def _staged_window(spark: SparkSession, root: str) -> DataFrame:
    return stage_rows(read(spark, root, "trip_extracts"), read(spark, root, "payment_lookup"), *WINDOW)


def _window_run(spark: SparkSession, root: str) -> dict[str, str]:
    return run_window(read(spark, root, "trip_extracts"), read(spark, root, "payment_lookup"), *WINDOW,
                      work_dir(spark, "trip-window"))


def stage_trip_window(spark: SparkSession, root: str) -> DataFrame:
    """Check and merge the first quarter of 2020 of the landing table; returns the
    staged rows, those quarantined for lack of a trip id included."""
    paths = _window_run(spark, root)
    merged, quarantined = (read_table(spark, paths[name], STAGED_BY_MONTH).select(*STAGED_COLUMNS)
                           for name in ["staged_trips", "quarantine"])
    return merged.unionByName(quarantined)


def daily_trip_report(spark: SparkSession, root: str) -> DataFrame:
    """The daily report table after its first quarter of 2020 was replaced."""
    return read_table(spark, _window_run(spark, root)["daily_report"], REPORT_BY_MONTH).select(*REPORT_COLUMNS)


def top_payment_types_report(spark: SparkSession, root: str) -> DataFrame:
    """The ten payment types with most trips in the first quarter of 2020."""
    return top_payment_types(daily_report(_staged_window(spark, root)))


def window_checks(spark: SparkSession, root: str) -> DataFrame:
    """The sixteen staged-trip checks over the first quarter of 2020."""
    return check_window(_staged_window(spark, root))


def failing_trip_rows(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows of the first quarter of 2020 failing a row check, written to
    a quarantine table and read back."""
    path = f"{work_dir(spark, 'failing-rows')}/quarantine"
    overwrite(failing_window_rows(_staged_window(spark, root)), path)
    return read_table(spark, path)


def windowed_trip_run(spark: SparkSession, root: str) -> DataFrame:
    """One scheduled run for 2020-01-01..2020-04-01 from empty targets: land the
    raw monthly files, stage, check, merge and refresh the report. Returns the
    staged trips table."""
    out = work_dir(spark, "window-run")
    rows, _missing = land_months(_raw_services(spark, root), *WINDOW, LOAD_TIME)
    landing = f"{out}/trip_extracts"
    append(rows, landing)
    paths = run_window(read_table(spark, landing), read(spark, root, "payment_lookup"), *WINDOW, out)
    return read_table(spark, paths["staged_trips"], STAGED_BY_MONTH).select(*STAGED_COLUMNS)


def backfill_trip_windows(spark: SparkSession, root: str) -> DataFrame:
    """Backfill January, February and March 2020 one month window at a time
    into one staged table; returns the staged table."""
    out = work_dir(spark, "backfill")
    landed, lookup_df = read(spark, root, "trip_extracts"), read(spark, root, "payment_lookup")
    paths = {}
    for lo, hi in month_windows(*WINDOW):
        paths = run_window(landed, lookup_df, lo, hi, out)
    return read_table(spark, paths["staged_trips"], STAGED_BY_MONTH).select(*STAGED_COLUMNS)


def merge_staged_months(spark: SparkSession, root: str) -> DataFrame:
    """Merge the staged window of February and March 2020 over that of January
    and February; the later window's rows win on equal ``trip_id``."""
    path = f"{work_dir(spark, 'merge')}/staged_trips"
    landed, names = read(spark, root, "trip_extracts"), read(spark, root, "payment_lookup")
    merge_staged(stage_rows(landed, names, "2020-01-01", "2020-03-01"), path)
    merge_staged(stage_rows(landed, names, "2020-02-01", "2020-04-01"), path)
    return read_table(spark, path, STAGED_BY_MONTH).select(*STAGED_COLUMNS)


def delete_insert_green_february(spark: SparkSession, root: str) -> DataFrame:
    """Staged first-quarter trips with the trip ids of February's green extracts
    deleted and those extracts, undeduplicated, inserted."""
    path = f"{work_dir(spark, 'delete-insert')}/staged_trips"
    landed, names = read(spark, root, "trip_extracts"), read(spark, root, "payment_lookup")
    overwrite(stage_rows(landed, names, *WINDOW), path, STAGED_BY_MONTH)
    green = landed.where(F.col("taxi_type") == "green")
    batch = stage_rows(green, names, "2020-02-01 00:00:00", "2020-03-01 00:00:00", dedup=False)
    delete_insert(batch, path, ["trip_id"], STAGED_BY_MONTH)
    return read_table(spark, path, STAGED_BY_MONTH).select(*STAGED_COLUMNS)
