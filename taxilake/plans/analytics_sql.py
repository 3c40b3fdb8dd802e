"""Independent DuckDB statements of the analytical questions, the table
layouts and the data-check jobs, over the tables registered as views."""

from taxilake.plans.star_sql import (CLEAN_TRIPS_SQL, MONTHLY_ZONE_REVENUE_SQL, STAGED_FHV_SQL, TRIP_FACTS_SQL,
                                     UNION_SERVICES_SQL)

SHORT_TRIP_COUNT_SQL = """
select count(*) as trip_count from green_tripdata
where lpep_pickup_datetime between timestamp '2019-01-01' and timestamp '2020-12-01' and trip_distance <= 1
"""

LONGEST_TRIP_SQL = """
select lpep_pickup_datetime, trip_distance from green_tripdata where trip_distance < 100
order by trip_distance desc, lpep_pickup_datetime asc limit 1
"""

BUSIEST_PICKUP_ZONE_SQL = """
select count(*) as trip_count, z.zone, cast(z.locationid as bigint) as pickup_location_id
from green_tripdata g join taxi_zones z on g."PULocationID" = z.locationid
group by z.locationid, z.zone order by trip_count desc, z.locationid limit 1
"""

LARGEST_TIP_SQL = """
with target as (select zone from taxi_zones where locationid = 74)
select pz.zone as pickup_zone, dz.zone as dropoff_zone, g.tip_amount, g.lpep_pickup_datetime
from green_tripdata g
join taxi_zones pz on g."PULocationID" = pz.locationid
left join taxi_zones dz on g."DOLocationID" = dz.locationid
where pz.zone = (select zone from target)
  and g.lpep_pickup_datetime >= timestamp '2020-01-01' and g.lpep_pickup_datetime < timestamp '2021-01-01'
order by g.tip_amount desc nulls last, g.lpep_pickup_datetime, g."DOLocationID" limit 1
"""

ROWS_BY_FILE_PATTERN_SQL = """
select 'yellow_tripdata' as table_name, 'yellow_tripdata_2020-%' as pattern, count(*) as row_count
from yellow_tripdata where filename like 'yellow_tripdata_2020-%'
union all
select 'yellow_tripdata', 'yellow_tripdata_2021-03%', count(*) from yellow_tripdata
where filename like 'yellow_tripdata_2021-03%'
union all
select 'green_tripdata', 'green_tripdata_2020-%', count(*) from green_tripdata where filename like 'green_tripdata_2020-%'
"""

ZERO_FARE_COUNT_SQL = "select count(*) as trip_count from yellow_tripdata where fare_amount = 0"

TABLE_ROW_COUNTS_SQL = f"""
select 'yellow_tripdata' as label, count(*) as row_count from yellow_tripdata
union all select 'green_tripdata', count(*) from green_tripdata
union all select 'fhv_tripdata', count(*) from fhv_tripdata
union all select 'trip_extracts', count(*) from trip_extracts
union all select 'stage_fhv_trips', count(*) from ({STAGED_FHV_SQL}) s
union all select 'monthly_zone_revenue', count(*) from ({MONTHLY_ZONE_REVENUE_SQL}) m
union all select 'fhv_2019_raw', count(*) from fhv_tripdata where year(request_datetime) = 2019
union all select 'fhv_2019_staged', count(*) from ({STAGED_FHV_SQL}) s where year(pickup_datetime) = 2019
"""

ZONE_REVENUE_RANKING_SQL = f"""
select pickup_zone, revenue, cast(row_number() over (order by revenue desc nulls last, pickup_zone) as integer) as rank
from (select pickup_zone, sum(revenue_monthly_total_amount) as revenue
      from ({MONTHLY_ZONE_REVENUE_SQL}) m
      where service_type = 'Green' and year(revenue_month) = 2020 group by pickup_zone) r
"""

MONTHLY_TRIP_TOTAL_SQL = f"""
select cast(sum(total_monthly_trips) as bigint) as total_trips from ({MONTHLY_ZONE_REVENUE_SQL}) m
where service_type = 'Green' and revenue_month = date '2019-10-01'
"""

ROWS_PER_SOURCE_FILE_SQL = """
select 'yellow_tripdata' as table_name, filename, count(*) as row_count,
       count(*) filter (where tpep_pickup_datetime is null
                        or strftime(tpep_pickup_datetime, '%Y-%m') <> regexp_extract(filename, '(\\d{4}-\\d{2})', 1))
           as rows_outside_month,
       min(tpep_pickup_datetime) as min_pickup, max(tpep_pickup_datetime) as max_pickup
from yellow_tripdata group by filename
union all
select 'green_tripdata', filename, count(*),
       count(*) filter (where lpep_pickup_datetime is null
                        or strftime(lpep_pickup_datetime, '%Y-%m') <> regexp_extract(filename, '(\\d{4}-\\d{2})', 1)),
       min(lpep_pickup_datetime), max(lpep_pickup_datetime)
from green_tripdata group by filename
"""

EXACT_DISTINCT_PICKUP_LOCATIONS_SQL = """
select 'yellow' as service, cast(date_trunc('month', tpep_pickup_datetime) as date) as pickup_month,
       cast(count(distinct "PULocationID") as double) as approx_locations
from yellow_tripdata group by 1, 2
union all
select 'green', cast(date_trunc('month', lpep_pickup_datetime) as date), cast(count(distinct "PULocationID") as double)
from green_tripdata group by 1, 2
"""

YELLOW_TRIPS_SQL = "select * from yellow_tripdata"

PARTITIONED_TRIP_TABLE_SQL = "select *, cast(tpep_dropoff_datetime as date) as dropoff_date from yellow_tripdata"

VENDORS_IN_RANGE_SQL = """
select distinct "VendorID" from yellow_tripdata
where tpep_dropoff_datetime between timestamp '2020-03-01' and timestamp '2020-03-15'
"""

DISTINCT_PICKUP_LOCATIONS_SQL = """
select 'external' as table_kind, count(distinct "PULocationID") as distinct_locations from yellow_tripdata
union all
select 'native', count(distinct "PULocationID") from yellow_tripdata
"""

CURRENT_REVENUE_VIEW_SQL = MONTHLY_ZONE_REVENUE_SQL

LOAD_AFTER_HIGH_WATER_SQL = f"""
with f as ({TRIP_FACTS_SQL}),
t as (select * from f where pickup_datetime < timestamp '2020-07-01'),
b as (select * from f where pickup_datetime >= timestamp '2020-06-15'
        and pickup_datetime > (select max(pickup_datetime) from t))
select * from t where trip_id not in (select trip_id from b)
union all select * from b
"""

CHECK_UNIQUE_SQL = """
select zone, count(*) as occurrences from taxi_zones where zone is not null group by zone having count(*) > 1
"""

CHECK_UNIQUE_COMBINATION_SQL = """
select "VendorID", tpep_pickup_datetime, "PULocationID", count(*) as occurrences
from yellow_tripdata group by all having count(*) > 1
"""

CHECK_ACCEPTED_VALUES_SQL = f"""
select payment_type, count(*) as rows from ({TRIP_FACTS_SQL}) f
where payment_type is not null and payment_type not in (1, 2, 3, 4, 5) group by payment_type
"""

CHECK_RELATIONSHIP_SQL = f"""
with f as ({TRIP_FACTS_SQL})
select 'pickup_location_id' as column_name, pickup_location_id as location_id, count(*) as rows from f
where pickup_location_id is not null and pickup_location_id not in (select locationid from taxi_zones)
group by 2
union all
select 'dropoff_location_id', dropoff_location_id, count(*) from f
where dropoff_location_id is not null and dropoff_location_id not in (select locationid from taxi_zones)
group by 2
"""

CHECK_POSITIVE_SQL = " union all ".join(
    f"select '{c}' as column_name, count(*) filter (where {c} <= 0) as failures, "
    f"case when count(*) filter (where {c} <= 0) = 0 then 'pass' else 'fail' end as status from yellow_tripdata"
    for c in ["passenger_count", "trip_distance", "fare_amount", "total_amount"])

CHECK_NON_NEGATIVE_SQL = " union all ".join(
    f"select '{c}' as column_name, count(*) filter (where {c} < 0) as failures, "
    f"case when count(*) filter (where {c} < 0) = 0 then 'pass' else 'fail' end as status from yellow_tripdata"
    for c in ["trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
              "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee"])

CHECK_NOT_EMPTY_SQL = " union all ".join(
    f"select '{t}' as table_name, count(*) as row_count, count(*) > 0 as passed from {t}"
    for t in ["yellow_tripdata", "green_tripdata", "fhv_tripdata", "trip_extracts", "taxi_zones",
              "payment_types", "payment_lookup"])

CHECK_ROW_RULE_SQL = "select * from yellow_tripdata where tpep_dropoff_datetime <= tpep_pickup_datetime"

SOURCE_FRESHNESS_SQL = """
with n as (
  select 'green_tripdata' as source_table, max(lpep_pickup_datetime) as newest_pickup from green_tripdata
  union all select 'yellow_tripdata', max(tpep_pickup_datetime) from yellow_tripdata)
select source_table, newest_pickup,
       epoch_us(timestamp '2021-07-02 12:00:00' - newest_pickup) / 3600000000.0 as age_hours,
       case when newest_pickup is null then 'error'
            when epoch_us(timestamp '2021-07-02 12:00:00' - newest_pickup) / 3600000000.0 > 48 then 'error'
            when epoch_us(timestamp '2021-07-02 12:00:00' - newest_pickup) / 3600000000.0 > 24 then 'warn'
            else 'pass' end as status
from n
"""

_LANDING_COLUMNS = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "lpep_pickup_datetime",
                    "lpep_dropoff_datetime", "passenger_count", "trip_distance", "RatecodeID", "store_and_fwd_flag",
                    "PULocationID", "DOLocationID", "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount",
                    "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee",
                    "taxi_type", "extracted_at", "filename"]

CHECK_NOT_NULL_SQL = " union all ".join(
    f"select '{c}' as column_name, count(*) - count(\"{c}\") as null_count, "
    f"case when count(*) = count(\"{c}\") then 'pass' else 'fail' end as status from trip_extracts"
    for c in _LANDING_COLUMNS)

BOROUGH_FLOWS_SQL = f"""
select service_type, cast(date_trunc('month', pickup_datetime) as date) as pickup_month,
       coalesce(pickup_borough, 'Unknown') as pickup_borough, coalesce(dropoff_borough, 'Unknown') as dropoff_borough,
       count(*) as trips, sum(total_amount) as revenue, avg(trip_duration_minutes) as avg_duration_minutes
from ({TRIP_FACTS_SQL}) f group by 1, 2, 3, 4
"""

FHV_MONTHLY_BASE_TRIPS_SQL = f"""
select dispatching_base_num, cast(date_trunc('month', pickup_datetime) as date) as pickup_month, count(*) as trips,
       sum(trip_distance) as total_miles, avg(trip_duration_seconds) as avg_trip_seconds
from ({STAGED_FHV_SQL}) s group by 1, 2
"""


def _refund_sql(table: str, service: str, pickup: str, dropoff: str) -> str:
    return f"""
select '{service}' as service, cast(date_trunc('month', {pickup}) as date) as pickup_month,
       cast(sum(refunds) as bigint) as refund_rows, cast(sum(least(refunds, originals)) as bigint) as matched,
       cast(sum(refunds - least(refunds, originals)) as bigint) as unmatched, sum(refunded) as refunded_total
from (select "VendorID", {pickup}, {dropoff}, "PULocationID", "DOLocationID", abs(total_amount) as amount,
             count(*) filter (where total_amount < 0 and payment_type in (3, 4)) as refunds,
             count(*) filter (where total_amount > 0) as originals,
             sum(case when total_amount < 0 and payment_type in (3, 4) then total_amount end) as refunded
      from {table} group by all) t
where refunds > 0
group by 1, 2
"""


REFUND_MATCHING_SQL = (_refund_sql("yellow_tripdata", "yellow", "tpep_pickup_datetime", "tpep_dropoff_datetime")
                       + " union all "
                       + _refund_sql("green_tripdata", "green", "lpep_pickup_datetime", "lpep_dropoff_datetime"))

DEDUP_REPORT_SQL = f"""
select service_type, cast(date_trunc('month', pickup_datetime) as date) as pickup_month,
       cast(sum(n) as bigint) as staged_rows, count(*) as kept_rows, cast(sum(n - 1) as bigint) as dropped_rows
from (select vendor_id, pickup_datetime, pickup_location_id, service_type, count(*) as n
      from ({UNION_SERVICES_SQL}) u group by all) k
group by 1, 2
"""

PAYMENT_MIX_SQL = f"""
select service_type, pickup_month, payment_type_description, trips, revenue,
       trips / sum(trips) over (partition by service_type, pickup_month) as trip_share
from (select service_type, cast(date_trunc('month', pickup_datetime) as date) as pickup_month,
             payment_type_description, count(*) as trips, sum(total_amount) as revenue
      from ({TRIP_FACTS_SQL}) f group by 1, 2, 3) p
"""

AIRPORT_TRIPS_SQL = f"""
with f as ({TRIP_FACTS_SQL}),
     a as (select locationid from taxi_zones where service_zone = 'Airport'),
     t as (select f.*, pickup_location_id in (select locationid from a) as from_airport,
                  dropoff_location_id in (select locationid from a) as to_airport from f)
select service_type, cast(date_trunc('month', pickup_datetime) as date) as pickup_month,
       case when from_airport and to_airport then 'between' when from_airport then 'from' else 'to' end as direction,
       count(*) as trips, sum(total_amount) as revenue, avg(trip_duration_minutes) as avg_duration_minutes
from t where coalesce(from_airport, false) or coalesce(to_airport, false)
group by 1, 2, 3
"""

TRIP_QUALITY_SQL = f"""
with flagged as (
  select service_type, cast(date_trunc('month', pickup_datetime) as date) as pickup_month,
    payment_type is null as no_payment,
    coalesce(passenger_count <= 0, false) as empty,
    coalesce(trip_distance < 0, false) or coalesce(fare_amount < 0, false) or coalesce(tip_amount < 0, false)
      or coalesce(tolls_amount < 0, false) or coalesce(total_amount < 0, false) as negative,
    coalesce(dropoff_datetime <= pickup_datetime, false) as backward,
    pickup_location_id not in (select locationid from taxi_zones)
      or dropoff_location_id not in (select locationid from taxi_zones) as nowhere,
    count(*) over (partition by vendor_id, pickup_datetime, pickup_location_id, service_type) > 1 as again
  from ({UNION_SERVICES_SQL}) u
)
select service_type, pickup_month, count(*) as trips,
  count(*) filter (no_payment) as missing_payment_type,
  count(*) filter (empty) as no_passengers,
  count(*) filter (negative) as negative_amount,
  count(*) filter (backward) as dropoff_not_after_pickup,
  count(*) filter (nowhere) as unknown_zone,
  count(*) filter (again) as repeated_trip,
  count(*) filter (not (no_payment or empty or negative or backward or nowhere or again)) as sound_trips
from flagged group by all
"""

DAILY_ZONE_DEMAND_SQL = f"""
with rides as (
  select pickup_location_id as id, cast(pickup_datetime as date) as day, service_type as service from ({CLEAN_TRIPS_SQL}) c
  union all
  select pickup_location_id, cast(pickup_datetime as date), 'Fhv' from ({STAGED_FHV_SQL}) f
),
grid as (
  select locationid, zone, cast(d as date) as day
  from taxi_zones, generate_series(timestamp '2019-01-01', timestamp '2021-06-30', interval 1 day) t(d)
),
counted as (
  select locationid as location_id, zone, grid.day as pickup_date,
    count(*) filter (service = 'Yellow') as yellow_trips,
    count(*) filter (service = 'Green') as green_trips,
    count(*) filter (service = 'Fhv') as fhv_trips,
    count(service) as total_trips
  from grid left join rides on rides.id = locationid and rides.day = grid.day
  group by all
)
select *, avg(total_trips) over (
  partition by location_id order by pickup_date rows between 6 preceding and current row) as avg_trips_7_days
from counted
"""
