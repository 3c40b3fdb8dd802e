"""Independent DuckDB statements of what the windowed loader returns.

They read the tables registered as views under their own names; the tests
compare the Spark jobs with them.
"""

_STAGED_ORDER = ["trip_id", "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count",
                 "trip_distance", "rate_code_id", "store_and_fwd_flag", "pickup_location_id",
                 "dropoff_location_id", "payment_type", "payment_type_name", "fare_amount", "extra", "mta_tax",
                 "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge",
                 "airport_fee", "taxi_type"]

_KEY = ["pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id", "fare_amount",
        "taxi_type"]


def staged_sql(source: str, start: str | None, end: str | None, dedup: bool = True, keep_version: bool = False) -> str:
    """Staged rows of ``source`` (a landing-table relation) for pickups in ``[start, end)``."""
    window = "" if start is None else (
        f"and pickup_datetime >= timestamp '{start}' and pickup_datetime < timestamp '{end}'")
    order = ", ".join(["extracted_at desc nulls last"] + [f"{c} nulls last" for c in _STAGED_ORDER if c not in _KEY])
    qualify = (f"qualify row_number() over (partition by {', '.join(_KEY)} order by {order}) = 1"
               if dedup else "")
    cols = ", ".join(_STAGED_ORDER + ["extracted_at"] * keep_version)
    return f"""
with r as (
  select *, coalesce(tpep_pickup_datetime, lpep_pickup_datetime) as pickup_datetime,
            coalesce(tpep_dropoff_datetime, lpep_dropoff_datetime) as dropoff_datetime
  from {source}
),
s as (
  select md5(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S') || '_' || strftime(dropoff_datetime, '%Y-%m-%d %H:%M:%S')
             || '_' || cast("PULocationID" as varchar) || '_' || cast("DOLocationID" as varchar)
             || '_' || cast(cast(fare_amount as decimal(18,2)) as varchar) || '_' || taxi_type) as trip_id,
         "VendorID" as vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
         "RatecodeID" as rate_code_id, store_and_fwd_flag, "PULocationID" as pickup_location_id,
         "DOLocationID" as dropoff_location_id, r.payment_type, l.payment_type_name, fare_amount, extra, mta_tax,
         tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
         taxi_type, extracted_at
  from r left join payment_lookup l on r.payment_type = l.payment_type_id
  where pickup_datetime is not null and dropoff_datetime is not null
    and "PULocationID" is not null and "DOLocationID" is not null {window}
  {qualify}
)
select {cols} from s
"""


STAGE_TRIP_WINDOW_SQL = staged_sql("trip_extracts", "2020-01-01 00:00:00", "2020-04-01 00:00:00")

DAILY_TRIP_REPORT_SQL = f"""
select cast(pickup_datetime as date) as pickup_date, taxi_type, payment_type, count(*) as trip_count,
       sum(fare_amount) as total_fare, sum(tip_amount) as total_tip, sum(total_amount) as total_amount,
       sum(trip_distance) as total_distance
from ({STAGE_TRIP_WINDOW_SQL}) s
group by 1, 2, 3
"""

TOP_PAYMENT_TYPES_SQL = f"""
select payment_type, trip_count, cast(rank as integer) as rank from (
  select payment_type, cast(sum(trip_count) as bigint) as trip_count,
         row_number() over (order by sum(trip_count) desc, payment_type asc nulls last) as rank
  from ({DAILY_TRIP_REPORT_SQL}) r group by payment_type
) where rank <= 10
"""

BACKFILL_TRIP_WINDOWS_SQL = f"select * from ({STAGE_TRIP_WINDOW_SQL}) s where trip_id is not null"

MERGE_STAGED_MONTHS_SQL = f"""
with t as ({staged_sql("trip_extracts", "2020-01-01 00:00:00", "2020-03-01 00:00:00")}),
     b as ({staged_sql("trip_extracts", "2020-02-01 00:00:00", "2020-04-01 00:00:00")})
select * from t where trip_id is not null and trip_id not in (select trip_id from b where trip_id is not null)
union all
select * from b where trip_id is not null
"""

DELETE_INSERT_GREEN_FEBRUARY_SQL = f"""
with t as ({STAGE_TRIP_WINDOW_SQL}),
     b as ({staged_sql("(select * from trip_extracts where taxi_type = 'green')",
                       "2020-02-01 00:00:00", "2020-03-01 00:00:00", dedup=False)})
select * from t where trip_id is null or trip_id not in (select trip_id from b where trip_id is not null)
union all
select * from b
"""

WINDOW_CHECKS_SQL = f"""
with s as ({STAGE_TRIP_WINDOW_SQL})
select 'not_null' as check_name, 'trip_id' as column_name, count(*) filter (where trip_id is null) as failures from s
union all select 'not_null', 'pickup_datetime', count(*) filter (where pickup_datetime is null) from s
union all select 'not_null', 'dropoff_datetime', count(*) filter (where dropoff_datetime is null) from s
union all select 'not_null', 'pickup_location_id', count(*) filter (where pickup_location_id is null) from s
union all select 'not_null', 'dropoff_location_id', count(*) filter (where dropoff_location_id is null) from s
union all select 'not_null', 'payment_type', count(*) filter (where payment_type is null) from s
union all select 'not_null', 'taxi_type', count(*) filter (where taxi_type is null) from s
union all select 'unique', 'trip_id', (select count(*) from (select trip_id from s where trip_id is not null
                                                           group by trip_id having count(*) > 1))
union all select 'positive', 'passenger_count', count(*) filter (where passenger_count <= 0) from s
union all select 'non_negative', 'trip_distance', count(*) filter (where trip_distance < 0) from s
union all select 'non_negative', 'fare_amount', count(*) filter (where fare_amount < 0) from s
union all select 'non_negative', 'tip_amount', count(*) filter (where tip_amount < 0) from s
union all select 'non_negative', 'tolls_amount', count(*) filter (where tolls_amount < 0) from s
union all select 'non_negative', 'total_amount', count(*) filter (where total_amount < 0) from s
union all select 'not_empty', null, case when count(*) = 0 then 1 else 0 end from s
union all select 'dropoff_after_pickup', null, count(*) filter (where dropoff_datetime <= pickup_datetime) from s
"""

WINDOW_CHECKS_REPORT_SQL = f"""
select check_name, column_name, failures, case when failures = 0 then 'pass' else 'fail' end as status
from ({WINDOW_CHECKS_SQL}) c
"""

FAILING_TRIP_ROWS_SQL = f"""
with s as ({STAGE_TRIP_WINDOW_SQL}),
checks(check_name, column_name) as (values
  ('not_null', 'trip_id'), ('not_null', 'pickup_datetime'), ('not_null', 'dropoff_datetime'),
  ('not_null', 'pickup_location_id'), ('not_null', 'dropoff_location_id'), ('not_null', 'payment_type'),
  ('not_null', 'taxi_type'), ('positive', 'passenger_count'), ('non_negative', 'trip_distance'),
  ('non_negative', 'fare_amount'), ('non_negative', 'tip_amount'), ('non_negative', 'tolls_amount'),
  ('non_negative', 'total_amount'), ('dropoff_after_pickup', 'dropoff_datetime'))
select s.pickup_datetime, s.dropoff_datetime, s.pickup_location_id, s.dropoff_location_id, s.fare_amount,
       s.taxi_type, s.trip_id, c.check_name, c.column_name
from s join checks c on (
     (c.check_name = 'not_null' and c.column_name = 'trip_id' and s.trip_id is null)
  or (c.check_name = 'not_null' and c.column_name = 'pickup_datetime' and s.pickup_datetime is null)
  or (c.check_name = 'not_null' and c.column_name = 'dropoff_datetime' and s.dropoff_datetime is null)
  or (c.check_name = 'not_null' and c.column_name = 'pickup_location_id' and s.pickup_location_id is null)
  or (c.check_name = 'not_null' and c.column_name = 'dropoff_location_id' and s.dropoff_location_id is null)
  or (c.check_name = 'not_null' and c.column_name = 'payment_type' and s.payment_type is null)
  or (c.check_name = 'not_null' and c.column_name = 'taxi_type' and s.taxi_type is null)
  or (c.check_name = 'positive' and s.passenger_count <= 0)
  or (c.check_name = 'non_negative' and c.column_name = 'trip_distance' and s.trip_distance < 0)
  or (c.check_name = 'non_negative' and c.column_name = 'fare_amount' and s.fare_amount < 0)
  or (c.check_name = 'non_negative' and c.column_name = 'tip_amount' and s.tip_amount < 0)
  or (c.check_name = 'non_negative' and c.column_name = 'tolls_amount' and s.tolls_amount < 0)
  or (c.check_name = 'non_negative' and c.column_name = 'total_amount' and s.total_amount < 0)
  or (c.check_name = 'dropoff_after_pickup' and s.dropoff_datetime <= s.pickup_datetime))
"""

_LANDING_SELECT = """
  "VendorID", {tp} as tpep_pickup_datetime, {td} as tpep_dropoff_datetime,
  {lp} as lpep_pickup_datetime, {ld} as lpep_dropoff_datetime,
  cast(passenger_count as bigint) as passenger_count, trip_distance, cast("RatecodeID" as bigint) as "RatecodeID",
  store_and_fwd_flag, "PULocationID", "DOLocationID", cast(payment_type as bigint) as payment_type,
  fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
  congestion_surcharge, {af} as airport_fee, '{svc}' as taxi_type,
  timestamp '2021-07-01 00:00:00' as extracted_at, filename
"""


def landed_sql(months: list[str]) -> str:
    """Landing rows of both services' files of ``months`` (``YYYY-MM``)."""
    listed = ", ".join(f"'{m}'" for m in months)
    y = _LANDING_SELECT.format(tp="tpep_pickup_datetime", td="tpep_dropoff_datetime",
                               lp="cast(null as timestamp)", ld="cast(null as timestamp)", af="airport_fee",
                               svc="yellow")
    g = _LANDING_SELECT.format(tp="cast(null as timestamp)", td="cast(null as timestamp)",
                               lp="lpep_pickup_datetime", ld="lpep_dropoff_datetime", af="cast(null as double)",
                               svc="green")
    return f"""
select {y} from yellow_tripdata where regexp_extract(filename, '(\\d{{4}}-\\d{{2}})', 1) in ({listed})
union all
select {g} from green_tripdata where regexp_extract(filename, '(\\d{{4}}-\\d{{2}})', 1) in ({listed})
"""


INGEST_RAW_TRIPS_SQL = landed_sql(["2020-01", "2020-02", "2020-03"])

WINDOWED_TRIP_RUN_SQL = f"""
select * from ({staged_sql("(" + landed_sql(["2020-01", "2020-02", "2020-03", "2020-04"]) + ")",
                          "2020-01-01 00:00:00", "2020-04-01 00:00:00")}) s
where trip_id is not null
"""

STREAM_STAGE_TRIPS_SQL = f"select * from ({staged_sql('trip_extracts', None, None)}) s where trip_id is not null"

STREAM_DAILY_REPORT_SQL = f"""
select cast(pickup_datetime as date) as pickup_date, taxi_type, payment_type, count(*) as trip_count,
       sum(fare_amount) as total_fare, sum(tip_amount) as total_tip, sum(total_amount) as total_amount,
       sum(trip_distance) as total_distance
from ({STREAM_STAGE_TRIPS_SQL}) s
group by 1, 2, 3
"""

_ROW = ", ".join(_STAGED_ORDER)

TRIP_VERSION_HISTORY_SQL = f"""
with s as ({staged_sql("trip_extracts", None, None, dedup=False, keep_version=True)}),
f as (select * from s where trip_id is not null
      qualify row_number() over (partition by trip_id, extracted_at order by {", ".join(c + " nulls last" for c in _STAGED_ORDER)}) = 1),
c as (select * from f
      qualify lag(row({_ROW})) over (partition by trip_id order by extracted_at) is distinct from row({_ROW}))
select trip_id, row_number() over (partition by trip_id order by extracted_at) as version, extracted_at as valid_from,
       lead(extracted_at) over (partition by trip_id order by extracted_at) as valid_to, {", ".join(_STAGED_ORDER[1:])}
from c
"""

LATE_PICKUPS_SQL = """
with r as (
  select coalesce(tpep_pickup_datetime, lpep_pickup_datetime) as a, coalesce(tpep_dropoff_datetime, lpep_dropoff_datetime) as b,
         "PULocationID" as pickup_location_id, "DOLocationID" as z, fare_amount, taxi_type, extracted_at
  from trip_extracts
),
t as (select a, b, pickup_location_id, z, fare_amount, taxi_type, min(extracted_at) as landed_at,
             cast(date_trunc('month', a) as date) as pickup_month
      from r where a is not null and b is not null and pickup_location_id is not null and z is not null group by all)
select taxi_type, pickup_month, pickup_location_id,
       count(*) filter (landed_at < pickup_month + interval 1 month + interval 7 day) as on_time_trips,
       count(*) filter (landed_at >= pickup_month + interval 1 month + interval 7 day) as late_trips
from t group by 1, 2, 3
"""
