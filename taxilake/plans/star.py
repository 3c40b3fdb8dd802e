"""The star model: raw green and yellow trips to facts, dimensions and a mart.

    green  -> stage_green  \\                 payments \\    zones -> zone_dimension
    yellow -> stage_yellow -> union_services ----------> clean_trips -> trip_facts
                                                             -> vendor_dimension, monthly_zone_revenue

Every step is a pure function of DataFrames. Raw to mart costs two shuffles:
one for the deduplication window and one for the mart aggregation; the
lookups are broadcast after their size is checked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (DecimalType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from taxilake.functions import (duration_minutes, file_month, month_start, month_text, source_kind,
                                surrogate_key, time_text, to_int, to_money, vendor_name)
from taxilake.operators.dedup import keep_earliest
from taxilake.operators.joins import lookup, lookup_roles
from taxilake.operators import quality as q
from taxilake.operators.contracts import enforce
from taxilake.operators.tables import Partitioning, load_after_high_water, merge, overwrite, read_table
from taxilake.session import work_dir
from taxilake.sources.tables import read

MONEY_COLUMNS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                 "improvement_surcharge", "total_amount"]

YELLOW_COLUMNS = ["vendor_id", "rate_code_id", "pickup_location_id", "dropoff_location_id",
                  "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
                  "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                  "improvement_surcharge", "total_amount", "payment_type"]

GREEN_COLUMNS = ["vendor_id", "rate_code_id", "pickup_location_id", "dropoff_location_id",
                 "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
                 "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount",
                 "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "payment_type"]

UNION_COLUMNS = GREEN_COLUMNS + ["service_type"]

CLEAN_COLUMNS = ["trip_id", "vendor_id", "service_type", "rate_code_id", "pickup_location_id",
                 "dropoff_location_id", "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag",
                 "passenger_count", "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax",
                 "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount",
                 "payment_type", "payment_type_description"]

TRIP_KEY = ["vendor_id", "pickup_datetime", "pickup_location_id", "service_type"]

_MONEY = DecimalType(18, 3)

# The 27 declared columns of the trip fact table, in order.
FACT_SCHEMA = StructType([
    StructField("trip_id", StringType()), StructField("vendor_id", IntegerType()),
    StructField("service_type", StringType()), StructField("rate_code_id", IntegerType()),
    StructField("pickup_location_id", IntegerType()), StructField("pickup_borough", StringType()),
    StructField("pickup_zone", StringType()), StructField("dropoff_location_id", IntegerType()),
    StructField("dropoff_borough", StringType()), StructField("dropoff_zone", StringType()),
    StructField("pickup_datetime", TimestampNTZType()), StructField("dropoff_datetime", TimestampNTZType()),
    StructField("store_and_fwd_flag", StringType()), StructField("passenger_count", IntegerType()),
    StructField("trip_distance", _MONEY), StructField("trip_type", IntegerType()),
    StructField("trip_duration_minutes", LongType()),
    StructField("fare_amount", _MONEY), StructField("extra", _MONEY), StructField("mta_tax", _MONEY),
    StructField("tip_amount", _MONEY), StructField("tolls_amount", _MONEY), StructField("ehail_fee", _MONEY),
    StructField("improvement_surcharge", _MONEY), StructField("total_amount", _MONEY),
    StructField("payment_type", IntegerType()), StructField("payment_type_description", StringType()),
])

FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

# Fact and staged-trip tables are stored by pickup month; a trip's key holds
# its pickup time, so a key never moves between partitions.
PICKUP_MONTH = Partitioning("pickup_month", lambda: month_text("pickup_datetime"), "pickup_datetime", month_text)

SERVICE_GREEN = "Green"
SERVICE_YELLOW = "Yellow"
UNKNOWN_ZONE = "Unknown Zone"
UNKNOWN_PAYMENT = "Unknown"
DEV_SAMPLE_RANGE = ("2019-01-01 00:00:00", "2019-02-01 00:00:00")


def _code(raw: DataFrame, src: str, name: str, strict: bool = True):
    """Integer code ``name`` from raw column ``src``, read according to its type."""
    return to_int(src, strict=strict, source=source_kind(raw.schema[src].dataType)).alias(name)


def _common_staging(raw: DataFrame, pickup: str, dropoff: str, lenient: set[str]) -> dict:
    def code(src: str, name: str):
        return _code(raw, src, name, strict=name not in lenient)
    cols = {
        "vendor_id": code("VendorID", "vendor_id"),
        "rate_code_id": code("RatecodeID", "rate_code_id"),
        "pickup_location_id": code("PULocationID", "pickup_location_id"),
        "dropoff_location_id": code("DOLocationID", "dropoff_location_id"),
        "pickup_datetime": F.col(pickup).cast("timestamp_ntz").alias("pickup_datetime"),
        "dropoff_datetime": F.col(dropoff).cast("timestamp_ntz").alias("dropoff_datetime"),
        "store_and_fwd_flag": F.col("store_and_fwd_flag").cast("string").alias("store_and_fwd_flag"),
        "passenger_count": code("passenger_count", "passenger_count"),
        "trip_distance": to_money("trip_distance").alias("trip_distance"),
        "payment_type": code("payment_type", "payment_type"),
    }
    for m in MONEY_COLUMNS:
        cols[m] = to_money(m).alias(m)
    return cols


def stage_yellow(raw: DataFrame, env: str = "prod", carry: Sequence[str] = ()) -> DataFrame:
    """Raw yellow trips typed and renamed to the 17 staged columns.

    Rows without a vendor are dropped; nothing else is filtered. Every cast
    is strict, so a value that cannot be represented fails the job. Columns
    named in ``carry`` are passed through unchanged after the staged ones.
    """
    cols = _common_staging(raw, "tpep_pickup_datetime", "tpep_dropoff_datetime", lenient=set())
    staged = raw.where(F.col("VendorID").isNotNull()).select(*[cols[c] for c in YELLOW_COLUMNS], *carry)
    return dev_sample(staged, env)


def stage_green(raw: DataFrame, env: str = "prod", carry: Sequence[str] = ()) -> DataFrame:
    """Raw green trips typed and renamed to the 19 staged columns.

    Rate code, trip type and payment type are cast leniently (a value that
    cannot be an integer gives NULL); every other cast is strict. Columns
    named in ``carry`` are passed through unchanged after the staged ones.
    """
    lenient = {"rate_code_id", "trip_type", "payment_type"}
    cols = _common_staging(raw, "lpep_pickup_datetime", "lpep_dropoff_datetime", lenient)
    cols["trip_type"] = _code(raw, "trip_type", "trip_type", strict=False)
    cols["ehail_fee"] = to_money("ehail_fee").alias("ehail_fee")
    staged = raw.where(F.col("VendorID").isNotNull()).select(*[cols[c] for c in GREEN_COLUMNS], *carry)
    return dev_sample(staged, env)


def dev_sample(staged: DataFrame, env: str) -> DataFrame:
    """In the ``dev`` environment keep only trips picked up in January 2019."""
    if env != "dev":
        return staged
    lo, hi = DEV_SAMPLE_RANGE
    ts = F.col("pickup_datetime")
    return staged.where((ts >= F.lit(lo).cast("timestamp_ntz")) & (ts < F.lit(hi).cast("timestamp_ntz")))


def stage_fhv(raw: DataFrame) -> DataFrame:
    """Raw for-hire trips typed to 16 staged columns; request time is the pickup.

    Rows without a dispatching base are dropped; the base code is kept as
    text exactly, so case and spacing variants stay distinct.
    """
    return raw.where(F.col("dispatching_base_num").isNotNull()).select(
        F.col("dispatching_base_num").cast("string").alias("dispatching_base_num"),
        F.col("request_datetime").cast("timestamp_ntz").alias("pickup_datetime"),
        F.col("dropoff_datetime").cast("timestamp_ntz").alias("dropoff_datetime"),
        _code(raw, "pickup_location_id", "pickup_location_id"),
        _code(raw, "dropoff_location_id", "dropoff_location_id"),
        F.col("pickup_census_tract").cast("string").alias("pickup_census_tract"),
        F.col("dropoff_census_tract").cast("string").alias("dropoff_census_tract"),
        _code(raw, "pickup_community_area", "pickup_community_area"),
        _code(raw, "dropoff_community_area", "dropoff_community_area"),
        to_money("trip_miles").alias("trip_distance"),
        _code(raw, "trip_seconds", "trip_duration_seconds"),
        to_money("fare").alias("fare_amount"),
        to_money("tip").alias("tip_amount"),
        to_money("tolls").alias("tolls_amount"),
        to_money("extras").alias("extra"),
        _code(raw, "payment_type", "payment_type"),
    )


def service_trips(staged: DataFrame, service: str, carry: Sequence[str] = ()) -> DataFrame:
    """Staged trips of one service in the columns of both.

    Yellow rows get trip type 1 (street hail) and an e-hail fee of 0.
    """
    if service == SERVICE_YELLOW:
        staged = staged.withColumns({"trip_type": F.lit(1).cast("int"), "ehail_fee": F.lit(0).cast(_MONEY)})
    return staged.select(*GREEN_COLUMNS, F.lit(service).alias("service_type"), *carry)


def union_services(green: DataFrame, yellow: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Staged green and yellow trips stacked and tagged ``Green`` / ``Yellow``."""
    return service_trips(green, SERVICE_GREEN, carry).unionByName(service_trips(yellow, SERVICE_YELLOW, carry))


def clean_trips(unioned: DataFrame, payment_types: DataFrame, batch_keys: Sequence[str] = ()) -> DataFrame:
    """One row per (vendor, pickup second, pickup zone, service), labelled and keyed.

    The survivor of a key is the trip with the earliest dropoff (NULL last);
    remaining ties go to the smallest row in output order. A NULL payment
    code becomes 0 and is labelled from the lookup, ``Unknown`` when absent.
    With ``batch_keys`` (columns carried through staging, e.g. the file
    month) each batch is deduplicated on its own and those columns are kept.

    Trips are dealt to tasks by ranges of pickup time, which is part of the key:
    the same shuffle serves the deduplication and a later write by pickup month.
    """
    payments = payment_types.select(F.col("payment_type").cast("int").alias("payment_type"),
                                    F.col("description").alias("payment_type_description"))
    coded = unioned.withColumn("payment_type", F.coalesce(F.col("payment_type"), F.lit(0)))
    # Id and label follow from other columns, so they break no ties and are added to the survivors only.
    ties = [c for c in CLEAN_COLUMNS if c in UNION_COLUMNS]
    kept = keep_earliest(coded.repartitionByRange("pickup_datetime"), [*TRIP_KEY, *batch_keys], "dropoff_datetime", tiebreak_columns=ties)
    return lookup(kept, payments, "payment_type", "left").withColumns({
        "payment_type_description": F.coalesce(F.col("payment_type_description"), F.lit(UNKNOWN_PAYMENT)),
        "trip_id": surrogate_key(F.col("vendor_id"), time_text("pickup_datetime"),
                                 F.col("pickup_location_id"), F.col("service_type")),
    }).select(*CLEAN_COLUMNS, *batch_keys)


def zone_dimension(zones: DataFrame) -> DataFrame:
    """The zone lookup with ``locationid`` renamed; texts are kept byte for byte."""
    return zones.select(F.col("locationid").cast("int").alias("location_id"),
                        F.col("borough").cast("string"), F.col("zone").cast("string"),
                        F.col("service_zone").cast("string"))


def trip_facts(clean: DataFrame, zone_dim: DataFrame, batch_keys: Sequence[str] = ()) -> DataFrame:
    """Cleaned trips with pickup and dropoff borough and zone and the duration.

    Trips whose zone is unknown keep NULL names. The duration counts minute
    boundaries crossed and is negative when the dropoff is earlier.
    """
    enriched = lookup_roles(clean, zone_dim, "location_id",
                            {"pickup": "pickup_location_id", "dropoff": "dropoff_location_id"},
                            {"borough": "borough", "zone": "zone"})
    enriched = enriched.withColumn("trip_duration_minutes",
                                   duration_minutes("pickup_datetime", "dropoff_datetime"))
    return enriched.select(*FACT_COLUMNS, *batch_keys)


def vendor_dimension(trips: DataFrame) -> DataFrame:
    """Distinct vendors of staged, cleaned or fact trips with their names (NULL for unnamed codes)."""
    return trips.select("vendor_id").distinct().select("vendor_id", vendor_name("vendor_id").alias("vendor_name"))


def monthly_zone_revenue(facts: DataFrame) -> DataFrame:
    """The flagship mart: per pickup zone name, calendar month and service.

    Exact decimal sums of the eight money columns, the trip count and means
    of passengers and distance over non-NULL values. Zone ids sharing a name
    form one group; trips with no zone fall under ``Unknown Zone``.
    """
    money = {"fare": "fare_amount", "extra": "extra", "mta_tax": "mta_tax", "tip_amount": "tip_amount",
             "tolls_amount": "tolls_amount", "ehail_fee": "ehail_fee",
             "improvement_surcharge": "improvement_surcharge", "total_amount": "total_amount"}
    return (facts
            .groupBy(F.coalesce(F.col("pickup_zone"), F.lit(UNKNOWN_ZONE)).alias("pickup_zone"),
                     month_start("pickup_datetime").alias("revenue_month"),
                     F.col("service_type"))
            .agg(*[F.sum(src).alias(f"revenue_monthly_{name}") for name, src in money.items()],
                 F.count("trip_id").alias("total_monthly_trips"),
                 F.avg("passenger_count").alias("avg_monthly_passenger_count"),
                 F.try_divide(F.sum("trip_distance").cast("double"),
                              F.count("trip_distance").cast("double")).alias("avg_monthly_trip_distance")))


def facts_from_raw(green_raw: DataFrame, yellow_raw: DataFrame, payment_types: DataFrame,
                   zones: DataFrame, env: str = "prod", batch_keys: Sequence[str] = ()) -> DataFrame:
    """The whole star chain from raw trips to fact rows, as one plan.

    ``batch_keys`` names raw columns (present in both services) that split
    the input into batches deduplicated separately; they are kept.
    """
    unioned = union_services(stage_green(green_raw, env, batch_keys), stage_yellow(yellow_raw, env, batch_keys),
                             batch_keys)
    return trip_facts(clean_trips(unioned, payment_types, batch_keys), zone_dimension(zones), batch_keys)


def high_water_losses(green_raw: DataFrame, yellow_raw: DataFrame, payment_types: DataFrame,
                      zones: DataFrame) -> DataFrame:
    """What loading the fact table file month by month with the strict
    high-water rule keeps and loses, computed in one plan.

    Each file month is a batch deduplicated on its own. The mark a batch
    meets is the newest pickup of all earlier batches (the newest pickup of a
    batch always loads unless it is at or before the mark, so the table's
    maximum is the running maximum of batch maxima). Rows at or before the
    mark are lost. One row per file month: ``file_month``,
    ``high_water_mark`` (NULL for the first batch), ``batch_rows``,
    ``loaded_rows``, ``lost_rows`` and the pickup range of the lost rows.
    The running maximum is a window over one row per month, never over trips.
    """
    tag = {"file_month": file_month(F.col("filename"))}
    facts = facts_from_raw(green_raw.withColumns(tag), yellow_raw.withColumns(tag), payment_types, zones,
                           batch_keys=["file_month"])
    newest = facts.groupBy("file_month").agg(F.max("pickup_datetime").alias("newest"))
    earlier = Window.orderBy("file_month").rowsBetween(Window.unboundedPreceding, -1)
    marks = newest.select("file_month", F.max("newest").over(earlier).alias("high_water_mark"))
    ts = F.col("pickup_datetime")
    lost = F.col("high_water_mark").isNotNull() & (ts <= F.col("high_water_mark"))
    return (facts.join(marks, "file_month")
            .groupBy("file_month", "high_water_mark")
            .agg(F.count(F.lit(1)).alias("batch_rows"), F.count_if(~lost).alias("loaded_rows"),
                 F.count_if(lost).alias("lost_rows"),
                 F.min(F.when(lost, ts)).alias("first_lost_pickup"),
                 F.max(F.when(lost, ts)).alias("last_lost_pickup")))


# ---------------------------------------------------------------------------
# Loading the star tables


def load_fact_table(facts: DataFrame, path: str, schema: StructType = FACT_SCHEMA) -> None:
    """Load fact rows incrementally: enforce the declared columns, then merge
    on ``trip_id`` only the rows picked up after the table's newest pickup.

    An empty or missing table counts as a first load. A ``schema`` with further
    columns lets the table grow by them; any other difference is refused.
    """
    load_after_high_water(enforce(facts, schema), path, "pickup_datetime", ["trip_id"], PICKUP_MONTH, arranged=True)


def rebuild_fact_table(facts: DataFrame, path: str) -> None:
    """Full refresh: replace the fact table's rows and schema, no high-water rule."""
    overwrite(enforce(facts, FACT_SCHEMA), path, PICKUP_MONTH, arranged=True)


def read_fact_table(spark, path: str) -> DataFrame:
    """The stored fact table in its declared column order."""
    return read_table(spark, path, PICKUP_MONTH).select(*FACT_COLUMNS)


SERVICES = [SERVICE_GREEN, SERVICE_YELLOW]


def trip_checks() -> list[q.Check]:
    """The seven checks that both the cleaned trips and the facts must pass."""
    return [q.unique("trip_id"), q.not_null("trip_id"), q.not_null("vendor_id"), q.not_null("service_type"),
            q.not_null("pickup_datetime"), q.not_null("total_amount"), q.accepted_values("service_type", SERVICES)]


def star_checks_suite(payment_types: DataFrame, staged_green: DataFrame,
                      staged_yellow: DataFrame, clean: DataFrame, zone_dim: DataFrame, facts: DataFrame,
                      vendors: DataFrame, mart: DataFrame) -> DataFrame:
    """The star model's declared checks, one report row per check.

    Payment lookup: code not NULL and unique. Staging: vendor and pickup time not
    NULL. Cleaned trips: id unique and not NULL, vendor, service, pickup time
    and total not NULL, service in Green/Yellow. Facts: the same plus both
    locations present in the zone dimension. Dimensions: id unique and not
    NULL. Mart: keys and totals not NULL, service accepted, keys unique
    together. ``clean`` and ``facts`` are read from stored tables.
    """
    reports = [
        q.run_checks(payment_types, "payment_types", [q.not_null("payment_type"), q.unique("payment_type")]),
        q.run_checks(staged_green, "stg_green_tripdata", [q.not_null("vendor_id"), q.not_null("pickup_datetime")]),
        q.run_checks(staged_yellow, "stg_yellow_tripdata", [q.not_null("vendor_id"), q.not_null("pickup_datetime")]),
        q.run_checks(clean, "int_trips", trip_checks(), stored=True),
        q.run_checks(zone_dim, "dim_zones", [q.unique("location_id"), q.not_null("location_id")]),
        q.run_checks(vendors, "dim_vendors", [q.unique("vendor_id"), q.not_null("vendor_id")]),
        q.run_checks(facts, "fct_trips", trip_checks() + [
            q.relationship("pickup_location_id", zone_dim, "location_id"),
            q.relationship("dropoff_location_id", zone_dim, "location_id")], stored=True),
        q.run_checks(mart, "fct_monthly_zone_revenue", [
            q.not_null("pickup_zone"), q.not_null("revenue_month"), q.not_null("service_type"),
            q.not_null("revenue_monthly_total_amount"), q.not_null("total_monthly_trips"),
            q.accepted_values("service_type", SERVICES),
            q.unique_combination(["pickup_zone", "revenue_month", "service_type"])]),
    ]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def build_star(green_raw: DataFrame, yellow_raw: DataFrame, payment_types: DataFrame, zones: DataFrame,
               out_dir: str, env: str = "prod") -> dict[str, str]:
    """Run the star model end to end into ``out_dir``.

    Writes the zone dimension, the cleaned trips, the fact table (contract-checked, merged on
    ``trip_id`` after the high-water mark), the vendor dimension, the monthly
    revenue mart and the check report. Failing checks are reported, not
    fatal. Rerunning with unchanged input leaves every table's rows as they
    were. Returns the table paths by name.
    """
    spark = green_raw.sparkSession
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in
             ["zone_dimension", "clean_trips", "trip_facts", "vendor_dimension", "monthly_zone_revenue", "star_checks"]}
    zone_dim = zone_dimension(zones)
    overwrite(zone_dim, paths["zone_dimension"])
    zone_dim = read_table(spark, paths["zone_dimension"])
    staged_green, staged_yellow = stage_green(green_raw, env), stage_yellow(yellow_raw, env)
    # Stored once, the cleaned trips serve the fact load and their own checks.
    overwrite(clean_trips(union_services(staged_green, staged_yellow), payment_types), paths["clean_trips"])
    clean = read_table(spark, paths["clean_trips"])
    load_fact_table(trip_facts(clean, zone_dim), paths["trip_facts"])
    facts = read_fact_table(spark, paths["trip_facts"])
    overwrite(vendor_dimension(facts), paths["vendor_dimension"])
    overwrite(monthly_zone_revenue(facts), paths["monthly_zone_revenue"])
    vendors = read_table(spark, paths["vendor_dimension"])
    mart = read_table(spark, paths["monthly_zone_revenue"])
    report = star_checks_suite(payment_types, staged_green, staged_yellow, clean, zone_dim, facts, vendors, mart)
    overwrite(report, paths["star_checks"])
    return paths


# ---------------------------------------------------------------------------
# Jobs over a data folder holding the raw tables: each takes (spark, root).


def raw_inputs(spark, root: str):
    return (read(spark, root, "green_tripdata"), read(spark, root, "yellow_tripdata"),
            read(spark, root, "payment_types"), read(spark, root, "taxi_zones"))


def stage_yellow_trips(spark, root: str) -> DataFrame:
    """Staged yellow trips of ``root``."""
    return stage_yellow(read(spark, root, "yellow_tripdata"))


def stage_green_trips(spark, root: str) -> DataFrame:
    """Staged green trips of ``root``."""
    return stage_green(read(spark, root, "green_tripdata"))


def stage_fhv_trips(spark, root: str) -> DataFrame:
    """Staged for-hire trips of ``root``."""
    return stage_fhv(read(spark, root, "fhv_tripdata"))


def dev_sample_trips(spark, root: str) -> DataFrame:
    """Staged green trips as the ``dev`` environment sees them (January 2019)."""
    return stage_green(read(spark, root, "green_tripdata"), env="dev")


def union_service_trips(spark, root: str) -> DataFrame:
    """Staged green and yellow trips of ``root``, stacked."""
    green, yellow, _, _ = raw_inputs(spark, root)
    return union_services(stage_green(green), stage_yellow(yellow))


def clean_service_trips(spark, root: str) -> DataFrame:
    """Deduplicated, labelled and keyed trips of ``root``."""
    green, yellow, payments, _ = raw_inputs(spark, root)
    return clean_trips(union_services(stage_green(green), stage_yellow(yellow)), payments)


def zone_dimension_table(spark, root: str) -> DataFrame:
    """The zone dimension of ``root``."""
    return zone_dimension(read(spark, root, "taxi_zones"))


def _fresh_fact_table(spark, root: str) -> str:
    path = f"{work_dir(spark, 'trip_facts')}/trip_facts"
    load_fact_table(facts_from_raw(*raw_inputs(spark, root)), path)
    return path


def trip_fact_table(spark, root: str) -> DataFrame:
    """The fact table after a first incremental load over the whole input."""
    return read_fact_table(spark, _fresh_fact_table(spark, root))


def vendor_dimension_table(spark, root: str) -> DataFrame:
    """Vendors seen in the facts of ``root``'s trips.

    The vendor is part of a trip's key, so deduplication loses none and is left out.
    """
    return vendor_dimension(union_service_trips(spark, root))


def monthly_zone_revenue_mart(spark, root: str, months: tuple[str, str] | None = None) -> DataFrame:
    """The monthly revenue mart over the facts of ``root``'s trips, as one plan.

    ``months`` (first day of the first month, first day after the last) builds
    those months alone. The pickup time is part of a trip's key, so the range
    holds before deduplication and reaches the scans.
    """
    facts = facts_from_raw(*raw_inputs(spark, root))
    if months is not None:
        first, after = (F.lit(day).cast("timestamp_ntz") for day in months)
        facts = facts.where((F.col("pickup_datetime") >= first) & (F.col("pickup_datetime") < after))
    return monthly_zone_revenue(facts)


def star_schema_build(spark, root: str) -> DataFrame:
    """Run the whole star model into a fresh folder and return its mart table."""
    paths = build_star(*raw_inputs(spark, root), out_dir=work_dir(spark, "star"))
    return read_table(spark, paths["monthly_zone_revenue"])


def high_water_losses_report(spark, root: str) -> DataFrame:
    """Per file month of ``root``, the fact rows a month-by-month strict
    high-water load keeps and loses."""
    return high_water_losses(*raw_inputs(spark, root))


def table_fingerprint(df: DataFrame) -> tuple:
    """``(rows, hash sum)`` of a table: an order-insensitive content digest
    from one pass (row hashes summed exactly as decimals)."""
    row = df.agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).cast("decimal(38,0)")).alias("digest")
                 ).first()
    return row["rows"], row["digest"]


def star_rerun_audit(spark, root: str) -> DataFrame:
    """Build the star model, rebuild it on the same input into the same folder,
    and report per table whether any row changed (it should not)."""
    inputs = raw_inputs(spark, root)
    out = work_dir(spark, "star-rerun")
    paths = build_star(*inputs, out_dir=out)
    tables = [name for name in paths if name != "star_checks"]
    before = {name: table_fingerprint(read_table(spark, paths[name])) for name in tables}
    build_star(*inputs, out_dir=out)
    after = {name: table_fingerprint(read_table(spark, paths[name])) for name in tables}
    rows = [(name, before[name][0], after[name][0], before[name] != after[name]) for name in tables]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint, changed boolean")


def grow_fact_table(spark, root: str) -> DataFrame:
    """Merge three loads of ``root``'s facts into a new table that gains a column on the way.

    Trips before July 2020 come first. The yellow trips since June 2020 then
    bring ``pickup_service_zone``, and the green ones of the same months, which
    lack it, leave its values alone. Each load must match the columns declared for it.
    """
    path = f"{work_dir(spark, 'growing_facts')}/trip_facts"
    facts, zones = facts_from_raw(*raw_inputs(spark, root)), read(spark, root, "taxi_zones")
    wider = StructType([*FACT_SCHEMA.fields, StructField("pickup_service_zone", StringType())])
    service_zones = zones.select(F.col("locationid").cast("int").alias("pickup_location_id"),
                                 F.col("service_zone").alias("pickup_service_zone"))
    june, july = (F.lit(day).cast("timestamp_ntz") for day in ("2020-06-01", "2020-07-01"))
    recent = facts.where(F.col("pickup_datetime") >= june)
    yellow = lookup(recent.where(F.col("service_type") == SERVICE_YELLOW), service_zones, "pickup_location_id")
    loads = [(facts.where(F.col("pickup_datetime") < july), FACT_SCHEMA),
             (yellow.select(*wider.names), wider),
             (recent.where(F.col("service_type") == SERVICE_GREEN), FACT_SCHEMA)]
    for load, declared in loads:
        merge(enforce(load, declared), path, ["trip_id"], PICKUP_MONTH, arranged=True)
    stored = StructType([*wider.fields, StructField(PICKUP_MONTH.column, StringType())])
    return read_table(spark, path, PICKUP_MONTH, schema=stored).select(*wider.names)


def clean_trip_checks(spark, root: str) -> DataFrame:
    """The declared checks of the cleaned trips of ``root``, before any of them is loaded."""
    report = q.run_checks(clean_service_trips(spark, root), "int_trips", trip_checks())
    return report.drop("table_name")


def star_check_report(spark, root: str) -> DataFrame:
    """The star model's check report after a full build."""
    paths = build_star(*raw_inputs(spark, root), out_dir=work_dir(spark, "star"))
    return read_table(spark, paths["star_checks"])
