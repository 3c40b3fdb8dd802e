"""Independent DuckDB statements of what the usage jobs return."""

from taxilake.plans.star_sql import CLEAN_TRIPS_SQL, TRIP_FACTS_SQL, UNION_SERVICES_SQL
from taxilake.plans.windowed_sql import staged_sql

PREVIOUS_PICKUP_SQL = f"""
with f as ({TRIP_FACTS_SQL}),
m as (select pickup_location_id, pickup_datetime, min(trip_id) as id from f group by all),
p as (select *, lag(pickup_datetime) over w as previous_pickup, lag(id) over w as previous_trip_id
      from m window w as (partition by pickup_location_id order by pickup_datetime))
select f.trip_id, f.pickup_location_id, f.pickup_datetime, p.previous_trip_id, p.previous_pickup,
       datediff('second', p.previous_pickup, f.pickup_datetime) as seconds_since_previous
from f join p on f.pickup_location_id is not distinct from p.pickup_location_id and f.pickup_datetime = p.pickup_datetime
"""

# At the peak some trip has just begun or it is midnight, so these moments suffice.
TRIPS_UNDER_WAY_SQL = f"""
with f as (select pickup_location_id as z, pickup_datetime as a, dropoff_datetime as b from ({TRIP_FACTS_SQL}) where dropoff_datetime > pickup_datetime),
d as (select z, a, b, cast(unnest(generate_series(date_trunc('day', a), b - interval 1 microsecond, interval 1 day)) as date) as day from f),
m as (select distinct z, day, greatest(a, cast(day as timestamp)) as t from d),
c as (select m.z, m.day, m.t, count(*) as n from m join d on m.z is not distinct from d.z and m.day = d.day and d.a <= m.t and d.b > m.t group by all),
p as (select z, day, n, t from c qualify row_number() over (partition by z, day order by n desc, t) = 1)
select p.z as pickup_location_id, p.day as trip_date, k.trips, p.n as peak_trips, p.t as peak_at
from p join (select z, day, count(*) as trips from d group by all) k on p.z is not distinct from k.z and p.day = k.day
"""

FEED_OUTAGES_SQL = f"""
with p as (select distinct service_type, vendor_id, pickup_datetime from ({UNION_SERVICES_SQL})),
g as (select service_type, vendor_id, pickup_datetime as last_pickup,
             lead(pickup_datetime) over (partition by service_type, vendor_id order by pickup_datetime) as next_pickup from p),
h as (select *, datediff('microsecond', last_pickup, next_pickup) / 3600000000.0 as gap_hours from g)
select *, case when gap_hours > 48 then 'error' else 'warn' end as status from h where gap_hours > 24
"""

REVENUE_CUBE_SQL = f"""
with f as (select *, cast(date_trunc('month', pickup_datetime) as date) as pickup_month from ({TRIP_FACTS_SQL}))
select coalesce(nullif(concat_ws(',', case when grouping(service_type) = 0 then 'service_type' end,
           case when grouping(pickup_borough) = 0 then 'pickup_borough' end,
           case when grouping(payment_type_description) = 0 then 'payment_type_description' end,
           case when grouping(pickup_month) = 0 then 'pickup_month' end), ''), 'total') as grouped_by,
       service_type, pickup_borough, payment_type_description, pickup_month,
       count(*) as trips, sum(total_amount) as revenue, sum(tip_amount) as tips
from f group by cube (service_type, pickup_borough, payment_type_description, pickup_month)
"""

ODD_FARES_SQL = f"""
with f as (select *, cast(trip_distance as double) as x, cast(trip_duration_minutes as double) as z, cast(fare_amount as double) as y
           from ({TRIP_FACTS_SQL}) where rate_code_id = 1 and trip_distance > 0 and trip_distance < 100
             and trip_duration_minutes > 0 and fare_amount > 0),
-- Distance is fitted on duration first; what duration leaves of it then explains the fare.
s as (select service_type, regr_slope(x, z) as k, regr_intercept(x, z) as k0, regr_slope(y, z) as m, regr_intercept(y, z) as m0 from f group by 1),
r as (select f.service_type, regr_slope(y - m0 - m * z, x - k0 - k * z) as b from f join s using (service_type) group by 1),
e as (select f.*, m0 + m * z + b * (x - k0 - k * z) as expected_fare from f join s using (service_type) join r using (service_type)),
d as (select *, y - expected_fare as deviation, sqrt(avg((y - expected_fare) ** 2) over (partition by service_type)) as spread from e)
select trip_id, service_type, pickup_datetime, trip_distance, trip_duration_minutes, fare_amount, expected_fare, deviation
from d where abs(deviation) > 3 * spread
"""

_LANDED = """(
  select *, null::timestamp as lpep_pickup_datetime, null::timestamp as lpep_dropoff_datetime, 'yellow' as taxi_type,
         timestamp '2021-07-01' as extracted_at from yellow_tripdata
  union all by name
  select *, 'green' as taxi_type, timestamp '2021-07-01' as extracted_at from green_tripdata)"""

RECONCILE_TRIP_MODELS_SQL = f"""
with s as (select pickup_datetime as a, dropoff_datetime as b, pickup_location_id as p, dropoff_location_id as d,
                  fare_amount as f, service_type as t, total_amount as total from ({CLEAN_TRIPS_SQL})),
w as (select pickup_datetime as a, dropoff_datetime as b, pickup_location_id as p, dropoff_location_id as d,
             cast(fare_amount as decimal(18,3)) as f, case taxi_type when 'green' then 'Green' else 'Yellow' end as t,
             cast(total_amount as decimal(18,3)) as total, vendor_id
      from ({staged_sql(_LANDED, None, None)})),
u as (
  select t, a, case when exists (select 1 from w where (w.a, w.b, w.p, w.d, w.t) = (s.a, s.b, s.p, s.d, s.t)
                                 and w.f is not distinct from s.f) then 'both' else 'star_only' end as status,
         1 as n, 0 as m, total as x, null as y from s
  union all
  select t, a, case when exists (select 1 from s where (w.a, w.b, w.p, w.d, w.t) = (s.a, s.b, s.p, s.d, s.t)
                                 and w.f is not distinct from s.f) then 'both'
                    when vendor_id is null then 'no_vendor' else 'windowed_only' end, 0, 1, null, total from w)
select t as service_type, cast(date_trunc('month', a) as date) as pickup_month, status,
       cast(sum(n) as bigint) as star_trips, cast(sum(m) as bigint) as windowed_trips, sum(x) as star_revenue, sum(y) as windowed_revenue
from u group by 1, 2, 3
"""
