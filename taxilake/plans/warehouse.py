"""Table layouts in the catalog: external, managed, date-partitioned and views.

* An external table points at landed files in place: nothing is copied and
  files added to the location later show up on the next read.
* A managed table is a stored copy inside a namespace; later changes to the
  source files do not reach it.
* The date-partitioned copy stores one folder per dropoff date, rows sorted
  by vendor inside it, so a date-range read lists and opens only the folders
  of those dates.
* A stored view holds only its definition and always reflects the current
  table it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.functions import months_touched
from taxilake.operators import quality as q
from taxilake.operators.tables import load_after_high_water, merge, overwrite, read_table
from taxilake.plans import star
from taxilake.plans.analytics import closed_range
from taxilake.plans.windowed import files_of_months
from taxilake.session import work_dir
from taxilake.sources.files import load_seed
from taxilake.sources.schemas import SEEDS
from taxilake.sources.tables import read


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def external_table(spark: SparkSession, name: str, location: str, file_glob: str | None = None) -> DataFrame:
    """Create or replace a catalog table over Parquet files at ``location``.

    ``file_glob`` limits it to matching file names (e.g. one service's files
    in a shared landing folder). Dropping the old definition leaves files alone.
    """
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    options = {"pathGlobFilter": file_glob} if file_glob else {}
    spark.catalog.createTable(name, path=location, source="parquet", **options)
    return read_external(spark, name)


def read_external(spark: SparkSession, name: str) -> DataFrame:
    """Read an external table, listing its location anew so that files landed
    since the last read are included."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def managed_table(df: DataFrame, namespace: str, name: str, namespace_location: str | None = None) -> DataFrame:
    """Replace ``namespace.name`` with a stored copy of ``df``, creating the namespace."""
    spark = df.sparkSession
    where = f" LOCATION '{namespace_location}'" if namespace_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`{where}")
    full = f"{namespace}.{name}"
    df.write.mode("overwrite").format("parquet").saveAsTable(full)
    return spark.table(full)


def write_by_date(df: DataFrame, path: str, ts: str, date_column: str, cluster_by: list[str]) -> None:
    """Store ``df`` with one partition per calendar date of ``ts``, ordered by
    ``cluster_by`` inside each partition so row-group statistics skip data too.

    Rows are range-partitioned on (date, ``cluster_by``, ``ts``): each task
    holds a contiguous, sorted run, so a date's files taken in name order are
    in ``cluster_by`` order, and a hot date (or a hot vendor on it) is split
    over several tasks by time instead of landing in one.
    """
    order = [date_column, *cluster_by, ts]
    (df.withColumn(date_column, F.to_date(ts))
     .repartitionByRange(*order)
     .sortWithinPartitions(*order)
     .write.mode("overwrite").partitionBy(date_column).parquet(path))


def read_date_range(spark: SparkSession, path: str, ts: str, date_column: str, lo, hi) -> DataFrame:
    """Rows of a date-partitioned table with ``ts`` in the closed range ``[lo, hi]``.

    The date predicate is stated next to the time predicate, since the
    optimizer cannot derive one from the other; it prunes partitions.
    """
    lo_date = F.to_date(F.lit(str(lo)[:10]))
    hi_date = F.to_date(F.lit(str(hi)[:10]))
    return (spark.read.parquet(path)
            .where(F.col(date_column).between(lo_date, hi_date))
            .where(closed_range(ts, lo, hi)))


# Spark SQL of the monthly revenue mart over a fact table, for stored views.
MONTHLY_ZONE_REVENUE_VIEW_SQL = """
SELECT coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone,
       trunc(to_date(pickup_datetime), 'month') AS revenue_month,
       service_type,
       sum(fare_amount) AS revenue_monthly_fare,
       sum(extra) AS revenue_monthly_extra,
       sum(mta_tax) AS revenue_monthly_mta_tax,
       sum(tip_amount) AS revenue_monthly_tip_amount,
       sum(tolls_amount) AS revenue_monthly_tolls_amount,
       sum(ehail_fee) AS revenue_monthly_ehail_fee,
       sum(improvement_surcharge) AS revenue_monthly_improvement_surcharge,
       sum(total_amount) AS revenue_monthly_total_amount,
       count(trip_id) AS total_monthly_trips,
       avg(passenger_count) AS avg_monthly_passenger_count,
       try_divide(CAST(sum(trip_distance) AS DOUBLE), CAST(count(trip_distance) AS DOUBLE))
           AS avg_monthly_trip_distance
FROM {facts}
GROUP BY 1, 2, 3
"""


def create_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Create or replace a stored view: only the SQL ``query`` is kept, and every
    read plans it anew against the current data."""
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} AS {query}")
    return spark.table(name)


def revenue_view(spark: SparkSession, name: str, fact_path: str) -> DataFrame:
    """A stored view of the monthly revenue mart over the fact table at ``fact_path``."""
    return create_view(spark, name, MONTHLY_ZONE_REVENUE_VIEW_SQL.format(facts=f"parquet.`{fact_path}`"))


# ---------------------------------------------------------------------------
# Jobs over a data folder: each takes (spark, root).

def external_trip_table(spark: SparkSession, root: str) -> DataFrame:
    """A catalog table over the yellow trips of ``root`` (a file or a folder of files), read whole."""
    return external_table(spark, "yellow_tripdata_external", f"{root.rstrip('/')}/yellow_tripdata.parquet")


def native_trip_table(spark: SparkSession, root: str) -> DataFrame:
    """A managed copy of the yellow trips in the ``trips`` namespace."""
    return managed_table(read(spark, root, "yellow_tripdata"), "trips", "yellow_tripdata",
                         f"{work_dir(spark, 'warehouse')}/trips.db")


def partitioned_trip_table(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips stored by dropoff date, vendor-ordered, read back."""
    path = f"{work_dir(spark, 'by-date')}/yellow_tripdata"
    write_by_date(read(spark, root, "yellow_tripdata"), path, "tpep_dropoff_datetime", "dropoff_date", ["VendorID"])
    return spark.read.parquet(path)


def vendors_in_range(spark: SparkSession, root: str) -> DataFrame:
    """Distinct yellow vendors with dropoffs from 2020-03-01 to 2020-03-15
    (midnight), read from the date-partitioned copy with partition pruning."""
    path = f"{work_dir(spark, 'by-date')}/yellow_tripdata"
    write_by_date(read(spark, root, "yellow_tripdata"), path, "tpep_dropoff_datetime", "dropoff_date", ["VendorID"])
    rows = read_date_range(spark, path, "tpep_dropoff_datetime", "dropoff_date", "2020-03-01", "2020-03-15")
    return rows.select("VendorID").distinct()


def distinct_pickup_locations(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct yellow pickup locations through the external and the managed table."""
    ext = external_trip_table(spark, root)
    nat = native_trip_table(spark, root)

    def count(kind: str, df: DataFrame) -> DataFrame:
        return df.select("PULocationID").agg(F.count_distinct("PULocationID").cast("bigint").alias("distinct_locations")) \
            .select(F.lit(kind).alias("table_kind"), "distinct_locations")
    return count("external", ext).unionByName(count("native", nat))


def current_revenue_view(spark: SparkSession, root: str) -> DataFrame:
    """The revenue view defined while the fact table holds pickups before July
    2020, read after the remaining facts are merged in."""
    facts = star.facts_from_raw(*star.raw_inputs(spark, root))
    path = f"{work_dir(spark, 'view')}/trip_facts"
    early = F.col("pickup_datetime") < F.lit("2020-07-01 00:00:00").cast("timestamp_ntz")
    merge(facts.where(early), path, ["trip_id"], star.PICKUP_MONTH, arranged=True)
    revenue_view(spark, "monthly_zone_revenue_view", path)
    merge(facts.where(~early), path, ["trip_id"], star.PICKUP_MONTH, arranged=True)
    return spark.table("monthly_zone_revenue_view")


def load_after_high_water_job(spark: SparkSession, root: str) -> DataFrame:
    """Facts picked up before July 2020, then an incremental load of the facts
    picked up from 15 June 2020 on: only rows after the table's newest pickup load."""
    facts = star.facts_from_raw(*star.raw_inputs(spark, root))
    path = f"{work_dir(spark, 'high-water')}/trip_facts"
    ts = F.col("pickup_datetime")
    merge(facts.where(ts < F.lit("2020-07-01 00:00:00").cast("timestamp_ntz")), path, ["trip_id"], star.PICKUP_MONTH, arranged=True)
    batch = facts.where(ts >= F.lit("2020-06-15 00:00:00").cast("timestamp_ntz"))
    load_after_high_water(batch, path, "pickup_datetime", ["trip_id"], star.PICKUP_MONTH, arranged=True)
    return star.read_fact_table(spark, path)


def monthly_fact_loads(spark: SparkSession, root: str) -> DataFrame:
    """Load the fact table file month by month, 2019-01 to 2021-06, with the
    strict high-water rule; returns the table at the end.

    Each month is a real incremental load (read the mark, merge the newer
    rows). ``star.high_water_losses`` derives what these loads keep and lose
    in a single plan, without running them.
    """
    green, yellow, payments, zones = star.raw_inputs(spark, root)
    path = f"{work_dir(spark, 'monthly-loads')}/trip_facts"
    for month in months_touched("2019-01-01", "2021-06-30"):
        batch = star.facts_from_raw(green.where(files_of_months("green", [month])),
                                    yellow.where(files_of_months("yellow", [month])), payments, zones)
        star.load_fact_table(batch, path)
    return star.read_fact_table(spark, path)


def load_seeds(spark: SparkSession, csv_by_name: dict[str, str], out_dir: str) -> DataFrame:
    """Load lookup CSV files with their declared types as tables under ``out_dir``.

    Returns one row per table: ``table_name, row_count, null_codes,
    repeated_codes`` (rows with a NULL code, the first column; distinct codes
    used more than once). A check report, including the windowed payment
    name not being NULL, is written beside the tables as ``seed_checks``.
    """
    out, reports = None, []
    for name, path in csv_by_name.items():
        table_path = f"{out_dir.rstrip('/')}/{name}"
        overwrite(load_seed(spark, path, SEEDS[name]), table_path)
        table = read_table(spark, table_path)
        code = table.columns[0]
        per_code = table.groupBy(code).agg(F.count(F.lit(1)).alias("n"))
        row = per_code.agg(
            F.sum("n").cast("bigint").alias("row_count"),
            F.coalesce(F.sum(F.when(F.col(code).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_codes"),
            F.count_if(F.col(code).isNotNull() & (F.col("n") > 1)).cast("bigint").alias("repeated_codes"),
        ).select(F.lit(name).alias("table_name"), "row_count", "null_codes", "repeated_codes")
        out = row if out is None else out.unionByName(row)
        checks = [q.not_null(code), q.unique(code)]
        if name == "payment_lookup":
            checks.append(q.not_null("payment_type_name"))
        reports.append(q.run_checks(table, name, checks))
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    overwrite(report, f"{out_dir.rstrip('/')}/seed_checks")
    return out
