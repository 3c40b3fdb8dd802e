"""Independent DuckDB statements of what the star model returns.

They read the raw tables registered as views under their own names and are
used by the tests to check the Spark plans value for value.
"""

STAGED_YELLOW_SQL = """
select
  cast(round_even("VendorID", 0) as integer) as vendor_id,
  cast(round_even("RatecodeID", 0) as integer) as rate_code_id,
  cast(round_even("PULocationID", 0) as integer) as pickup_location_id,
  cast(round_even("DOLocationID", 0) as integer) as dropoff_location_id,
  tpep_pickup_datetime as pickup_datetime,
  tpep_dropoff_datetime as dropoff_datetime,
  store_and_fwd_flag,
  cast(round_even(passenger_count, 0) as integer) as passenger_count,
  cast(trip_distance as decimal(18,3)) as trip_distance,
  cast(fare_amount as decimal(18,3)) as fare_amount,
  cast(extra as decimal(18,3)) as extra,
  cast(mta_tax as decimal(18,3)) as mta_tax,
  cast(tip_amount as decimal(18,3)) as tip_amount,
  cast(tolls_amount as decimal(18,3)) as tolls_amount,
  cast(improvement_surcharge as decimal(18,3)) as improvement_surcharge,
  cast(total_amount as decimal(18,3)) as total_amount,
  cast(round_even(payment_type, 0) as integer) as payment_type
from yellow_tripdata
where "VendorID" is not null
"""

STAGED_GREEN_SQL = """
select
  cast(round_even("VendorID", 0) as integer) as vendor_id,
  try_cast(round_even("RatecodeID", 0) as integer) as rate_code_id,
  cast(round_even("PULocationID", 0) as integer) as pickup_location_id,
  cast(round_even("DOLocationID", 0) as integer) as dropoff_location_id,
  lpep_pickup_datetime as pickup_datetime,
  lpep_dropoff_datetime as dropoff_datetime,
  store_and_fwd_flag,
  cast(round_even(passenger_count, 0) as integer) as passenger_count,
  cast(trip_distance as decimal(18,3)) as trip_distance,
  try_cast(round_even(trip_type, 0) as integer) as trip_type,
  cast(fare_amount as decimal(18,3)) as fare_amount,
  cast(extra as decimal(18,3)) as extra,
  cast(mta_tax as decimal(18,3)) as mta_tax,
  cast(tip_amount as decimal(18,3)) as tip_amount,
  cast(tolls_amount as decimal(18,3)) as tolls_amount,
  cast(ehail_fee as decimal(18,3)) as ehail_fee,
  cast(improvement_surcharge as decimal(18,3)) as improvement_surcharge,
  cast(total_amount as decimal(18,3)) as total_amount,
  try_cast(round_even(payment_type, 0) as integer) as payment_type
from green_tripdata
where "VendorID" is not null
"""

STAGED_FHV_SQL = """
select
  dispatching_base_num,
  request_datetime as pickup_datetime,
  dropoff_datetime,
  cast(pickup_location_id as integer) as pickup_location_id,
  cast(dropoff_location_id as integer) as dropoff_location_id,
  pickup_census_tract,
  dropoff_census_tract,
  cast(pickup_community_area as integer) as pickup_community_area,
  cast(dropoff_community_area as integer) as dropoff_community_area,
  cast(trip_miles as decimal(18,3)) as trip_distance,
  cast(trip_seconds as integer) as trip_duration_seconds,
  cast(fare as decimal(18,3)) as fare_amount,
  cast(tip as decimal(18,3)) as tip_amount,
  cast(tolls as decimal(18,3)) as tolls_amount,
  cast(extras as decimal(18,3)) as extra,
  cast(payment_type as integer) as payment_type
from fhv_tripdata
where dispatching_base_num is not null
"""

DEV_SAMPLE_SQL = f"""
select * from ({STAGED_GREEN_SQL}) s
where pickup_datetime >= timestamp '2019-01-01 00:00:00' and pickup_datetime < timestamp '2019-02-01 00:00:00'
"""

UNION_SERVICES_SQL = f"""
select *, 'Green' as service_type from ({STAGED_GREEN_SQL}) g
union all
select vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime, dropoff_datetime,
       store_and_fwd_flag, passenger_count, trip_distance, 1 as trip_type, fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, cast(0 as decimal(18,3)) as ehail_fee, improvement_surcharge, total_amount,
       payment_type, 'Yellow' as service_type
from ({STAGED_YELLOW_SQL}) y
"""

CLEAN_TRIPS_SQL = f"""
with u as ({UNION_SERVICES_SQL}),
labelled as (
  select
    md5(concat_ws('-',
        coalesce(cast(u.vendor_id as varchar), '_dbt_utils_surrogate_key_null_'),
        coalesce(strftime(u.pickup_datetime, '%Y-%m-%d %H:%M:%S'), '_dbt_utils_surrogate_key_null_'),
        coalesce(cast(u.pickup_location_id as varchar), '_dbt_utils_surrogate_key_null_'),
        coalesce(u.service_type, '_dbt_utils_surrogate_key_null_'))) as trip_id,
    u.vendor_id, u.service_type, u.rate_code_id, u.pickup_location_id, u.dropoff_location_id,
    u.pickup_datetime, u.dropoff_datetime, u.store_and_fwd_flag, u.passenger_count, u.trip_distance,
    u.trip_type, u.fare_amount, u.extra, u.mta_tax, u.tip_amount, u.tolls_amount, u.ehail_fee,
    u.improvement_surcharge, u.total_amount,
    coalesce(u.payment_type, 0) as payment_type,
    coalesce(p.description, 'Unknown') as payment_type_description
  from u left join payment_types p on coalesce(u.payment_type, 0) = p.payment_type
)
select * from labelled
qualify row_number() over (
  partition by vendor_id, pickup_datetime, pickup_location_id, service_type
  order by dropoff_datetime nulls last, trip_id nulls last, rate_code_id nulls last,
           dropoff_location_id nulls last, store_and_fwd_flag nulls last, passenger_count nulls last,
           trip_distance nulls last, trip_type nulls last, fare_amount nulls last, extra nulls last,
           mta_tax nulls last, tip_amount nulls last, tolls_amount nulls last, ehail_fee nulls last,
           improvement_surcharge nulls last, total_amount nulls last, payment_type nulls last,
           payment_type_description nulls last) = 1
"""

ZONE_DIMENSION_SQL = """
select cast(locationid as integer) as location_id, borough, zone, service_zone from taxi_zones
"""

TRIP_FACTS_SQL = f"""
with t as ({CLEAN_TRIPS_SQL}), z as ({ZONE_DIMENSION_SQL})
select t.trip_id, t.vendor_id, t.service_type, t.rate_code_id,
       t.pickup_location_id, pz.borough as pickup_borough, pz.zone as pickup_zone,
       t.dropoff_location_id, dz.borough as dropoff_borough, dz.zone as dropoff_zone,
       t.pickup_datetime, t.dropoff_datetime, t.store_and_fwd_flag, t.passenger_count, t.trip_distance,
       t.trip_type, datediff('minute', t.pickup_datetime, t.dropoff_datetime) as trip_duration_minutes,
       t.fare_amount, t.extra, t.mta_tax, t.tip_amount, t.tolls_amount, t.ehail_fee,
       t.improvement_surcharge, t.total_amount, t.payment_type, t.payment_type_description
from t
left join z as pz on t.pickup_location_id = pz.location_id
left join z as dz on t.dropoff_location_id = dz.location_id
"""

VENDOR_DIMENSION_SQL = f"""
select distinct vendor_id,
  case vendor_id when 1 then 'Creative Mobile Technologies' when 2 then 'VeriFone Inc.'
                 when 4 then 'Unknown/Other' end as vendor_name
from ({TRIP_FACTS_SQL}) f
"""

MONTHLY_ZONE_REVENUE_SQL = f"""
select coalesce(pickup_zone, 'Unknown Zone') as pickup_zone,
       cast(date_trunc('month', pickup_datetime) as date) as revenue_month,
       service_type,
       sum(fare_amount) as revenue_monthly_fare,
       sum(extra) as revenue_monthly_extra,
       sum(mta_tax) as revenue_monthly_mta_tax,
       sum(tip_amount) as revenue_monthly_tip_amount,
       sum(tolls_amount) as revenue_monthly_tolls_amount,
       sum(ehail_fee) as revenue_monthly_ehail_fee,
       sum(improvement_surcharge) as revenue_monthly_improvement_surcharge,
       sum(total_amount) as revenue_monthly_total_amount,
       count(trip_id) as total_monthly_trips,
       avg(passenger_count) as avg_monthly_passenger_count,
       avg(trip_distance) as avg_monthly_trip_distance
from ({TRIP_FACTS_SQL}) f
group by 1, 2, 3
"""

GROWN_FACTS_SQL = f"""
select f.*, case when f.service_type = 'Yellow' and f.pickup_datetime >= timestamp '2020-06-01'
                 then z.service_zone end as pickup_service_zone
from ({TRIP_FACTS_SQL}) f left join taxi_zones z on f.pickup_location_id = z.locationid
"""

CLEAN_TRIP_CHECKS_SQL = f"""
with c as ({CLEAN_TRIPS_SQL}),
failures as (
  select 'not_null' as check_name, 'trip_id' as column_name, count(*) filter (trip_id is null) as failures from c
  union all select 'not_null', 'vendor_id', count(*) filter (vendor_id is null) from c
  union all select 'not_null', 'service_type', count(*) filter (service_type is null) from c
  union all select 'not_null', 'pickup_datetime', count(*) filter (pickup_datetime is null) from c
  union all select 'not_null', 'total_amount', count(*) filter (total_amount is null) from c
  union all select 'unique', 'trip_id', count(*) from (
    select trip_id from c where trip_id is not null group by trip_id having count(*) > 1) r
  union all select 'accepted_values', 'service_type',
    count(distinct service_type) filter (service_type not in ('Green', 'Yellow')) from c
)
select *, case when failures = 0 then 'pass' else 'fail' end as status from failures
"""
